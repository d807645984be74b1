"""The library's core operators, implemented as DataFrame-to-DataFrame transformations."""
