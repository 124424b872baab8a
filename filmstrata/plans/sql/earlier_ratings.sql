-- The raw ratings without their newest year folder.
SELECT * FROM ratings_merged WHERE file_year < (SELECT max(file_year) FROM ratings_merged)
