from kithspark.cli import main

main()
