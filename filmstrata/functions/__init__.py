"""Native Spark column expressions for cleaning and parsing values."""
