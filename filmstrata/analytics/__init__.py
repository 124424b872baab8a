"""Reports on the movie fact table and on the people credited in the catalog."""
