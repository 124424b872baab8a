"""Spark ETL that loads movie catalog and ratings ZIP archives into analytics tables."""
