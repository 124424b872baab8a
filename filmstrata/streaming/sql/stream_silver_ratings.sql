FROM ${silver_ratings}
