"""Ridge regression that predicts a movie's score from its numeric features, genres and director."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
)

from filmstrata.functions.text import list_items
from filmstrata.learning.splits import (
    IS_TRAINING,
    rows_to_predict,
    training_rows,
    with_split,
)
from filmstrata.operators.joins import left_enrich
from filmstrata.plans.silver import MOVIE_KEY
from filmstrata.scratch import materialize, materialize_with_count

LOWEST_SCORE, HIGHEST_SCORE = 0.0, 10.0

# SQL for the numeric features. Out-of-range values become null so that they cannot skew the fit.
_MEASURES = {
    "otherScore": f"if(tmdbScore BETWEEN {LOWEST_SCORE} AND {HIGHEST_SCORE}, tmdbScore, NULL)",
    "logVotes": "log1p(imdbVotes)",
    "logPopularity": "if(tmdbPopularity BETWEEN 0 AND 1e9, log1p(tmdbPopularity), NULL)",
    "logRuntime": "log1p(runtimeMinutes)",
}

_RIDGE_PENALTY = 0.01

# Target encoding smoothing: the mean score of a director or genre is shrunk toward the global mean,
# which is weighted as this many movies.
_PRIOR_WEIGHT = 2


def predict_scores(catalog: DataFrame, directors: DataFrame) -> DataFrame:
    """Predict scores for holdout movies and those without a valid score.

    `directors` is the result of `silver.first_directors`.
    """
    split_catalog = with_split(
        catalog, col("imdbScore").between(LOWEST_SCORE, HIGHEST_SCORE)
    )
    enriched = left_enrich(
        split_catalog, directors.withColumnRenamed("id", "catalogId"), ["catalogId"]
    )
    passthrough_cols = [*MOVIE_KEY, "split", "imdbScore"]
    movies, training_count = materialize_with_count(
        enriched.select(
            *passthrough_cols,
            monotonically_increasing_id().alias("row"),
            array_compact(array("personId")).alias("directors"),
            expr(f"if({IS_TRAINING}, imdbScore, NULL) AS label"),
            list_items("genres").alias("genres"),
            *(expr(f"{sql} AS {name}") for name, sql in _MEASURES.items()),
        ),
        count("label"),
    )
    if not training_count:
        midpoint = lit((LOWEST_SCORE + HIGHEST_SCORE) / 2)
        return rows_to_predict(movies).select(
            *passthrough_cols, midpoint.alias("predictedScore")
        )

    numeric_features = _measure_features()
    features = movies.withColumns(numeric_features)
    feature_cols = list(numeric_features)
    for array_col in ("directors", "genres"):
        encoded = _target_encode(movies, array_col)
        features = features.join(encoded, "row", "left").fillna(
            0.0, encoded.columns[1:]
        )
        feature_cols += encoded.columns[1:]
    features = materialize(features)
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LinearRegression(regParam=_RIDGE_PENALTY),
    ]
    model = Pipeline(stages=stages).fit(training_rows(features))
    score = least(greatest("prediction", lit(LOWEST_SCORE)), lit(HIGHEST_SCORE))
    return model.transform(rows_to_predict(features)).select(
        *passthrough_cols, score.alias("predictedScore")
    )


def _measure_features() -> dict[str, Column]:
    imputed = {name: expr(f"coalesce({name}, 0)") for name in _MEASURES}
    return imputed | {f"{name}Unknown": isnull(name) for name in _MEASURES}


def _target_encode(movies: DataFrame, array_col: str) -> DataFrame:
    """Compute leave-one-out target encodings of the items in `array_col`, averaged per `row`."""
    exploded = movies.select("row", "label", explode(array_col).alias("item"))
    stats = exploded.groupBy("item").agg(
        expr("count(label) AS n"), expr("sum(label) AS sum")
    )
    loo_count = "(n - nvl2(label, 1, 0))"
    loo_sum = "(zeroifnull(sum) - zeroifnull(label))"
    # The regression learns the global mean term through the coefficient of the weight feature.
    return (
        left_enrich(exploded, stats, ["item"])
        .groupBy("row")
        .agg(
            expr(
                f"avg({loo_sum} / ({loo_count} + {_PRIOR_WEIGHT})) AS {array_col}Score"
            ),
            expr(
                f"avg({loo_count} / ({loo_count} + {_PRIOR_WEIGHT})) AS {array_col}Weight"
            ),
        )
    )
