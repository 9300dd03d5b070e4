"""Data quality checks for the exports and the tables built from them."""
