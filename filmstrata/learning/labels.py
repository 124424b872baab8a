"""Naive Bayes prediction of a movie's genre or age certification from its description.

The model is a DataFrame of word-label co-occurrence counts and is applied with a join, so there is
no limit on the vocabulary size or the number of labels.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    size,
)

from filmstrata.functions.aggregates import row_count
from filmstrata.functions.text import list_items, words
from filmstrata.learning.splits import rows_to_predict, training_rows, with_split
from filmstrata.operators.cleaning import filter_not_null
from filmstrata.operators.dedup import Preference, best_per_key
from filmstrata.operators.joins import splittable_join
from filmstrata.operators.ordering import top_k
from filmstrata.plans.silver import MOVIE_KEY, NOT_RATED
from filmstrata.scratch import materialize

# Certification values that mark a movie as unrated.
UNRATED = (NOT_RATED, "NOTRATED", "UNRATED")

_LABEL_RANKING = Preference(highest=("score",), lowest=("label",))
_SMOOTHING = 2.0


def predict_genres(catalog: DataFrame) -> DataFrame:
    """Predict a genre for unlabelled and holdout movies that have a description."""
    described = filter_not_null(catalog, "description").withColumn(
        "labels", list_items("genres")
    )
    movies = with_split(described, size("labels") > 0)
    return _predict(movies, [*MOVIE_KEY, "split", "genres"], "predictedGenre")


def predict_certifications(catalog: DataFrame) -> DataFrame:
    """Predict an age certification for unrated and holdout movies."""
    labelled = catalog.withColumn("labels", array("ageCertification"))
    movies = with_split(labelled, ~col("ageCertification").isin(*UNRATED))
    return _predict(
        movies, [*MOVIE_KEY, "split", "ageCertification"], "predictedCertification"
    )


def _predict(
    movies: DataFrame, passthrough_cols: list[str], prediction_col: str
) -> DataFrame:
    """Train and apply a classifier on `description`, with one example per entry in `labels`.

    Predicts the top-scoring label seen with any of a movie's words, or else the majority label.
    """
    tokens = array_distinct(words("description")).alias("tokens")
    row_id = monotonically_increasing_id().alias("row")
    movies = materialize(movies.select(row_id, *passthrough_cols, "labels", tokens))
    # Append an empty sentinel token to every example to count the examples per label.
    counts = materialize(
        training_rows(movies)
        .withColumn("label", explode("labels"))
        .withColumn("word", explode(array_append("tokens", "")))
        .groupBy("word", "label")
        .agg(row_count("n"))
    )
    vocab_size = counts.select("word").distinct().count()
    label_stats = counts.groupBy("label").agg(
        expr("ln(max(n)) AS prior"),
        expr(f"-ln(sum(n) / {_SMOOTHING}D + {vocab_size}) AS unseenWord"),
    )
    majority_label = (
        top_k(label_stats, [desc("prior"), "label"], 1).select("label").scalar()
    )

    to_predict = rows_to_predict(movies)
    movie_words = to_predict.select("row", explode("tokens").alias("word"))
    in_vocab = splittable_join(
        movie_words, counts.select("word").distinct(), ["word"], "left_semi"
    )
    weights = counts.selectExpr("word", "label", f"log1p(n / {_SMOOTHING}D) AS weight")
    evidence = (
        splittable_join(movie_words, weights, ["word"])
        .groupBy("row", "label")
        .agg(F.sum("weight").alias("evidence"))
        .join(in_vocab.groupBy("row").agg(row_count("knownWords")), "row")
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    score = expr("round(prior + knownWords * unseenWord + evidence, 9)")
    scored = splittable_join(evidence, label_stats, ["label"]).withColumn(
        "score", score
    )
    top_labels = best_per_key(scored, ["row"], _LABEL_RANKING).select("row", "label")
    prediction = coalesce("label", majority_label).alias(prediction_col)
    return to_predict.join(top_labels, "row", "left").select(
        *passthrough_cols, prediction
    )
