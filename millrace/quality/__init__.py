"""Data contracts and the data quality checks that validate tables against them."""
