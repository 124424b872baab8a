"""Split movies into training, holdout and unlabelled sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

# Hold out whole release years so that duplicate listings of a movie rarely leak across splits.
HOLDOUT_EVERY_NTH_YEAR = 5

IS_TRAINING = "split = 'training'"


def with_split(movies: DataFrame, has_label: Column) -> DataFrame:
    """Add a `split` column: 'holdout' or 'training' where `has_label` is true, else 'missing'."""
    by_year = expr(
        f"if(releaseYear % {HOLDOUT_EVERY_NTH_YEAR} = 0, 'holdout', 'training')"
    )
    return movies.withColumn("split", when(has_label, by_year).otherwise("missing"))


def training_rows(movies: DataFrame) -> DataFrame:
    """Return the training split, the only rows whose labels may be used to fit a model."""
    return movies.filter(IS_TRAINING)


def rows_to_predict(movies: DataFrame) -> DataFrame:
    """Return the holdout and unlabelled rows."""
    return movies.filter(f"NOT {IS_TRAINING}")
