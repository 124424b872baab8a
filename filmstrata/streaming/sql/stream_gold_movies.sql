FROM ${gold_movies}
