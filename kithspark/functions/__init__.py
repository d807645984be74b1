"""Column expressions: text cleaning, id parsing and number formatting."""
