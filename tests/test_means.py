import random
from fractions import Fraction

from pyspark.sql.functions import col

from filmstrata.functions.aggregates import rounded_mean
from tests.support import create_df, collect_tuples


def plain_mean(values):
    mean = Fraction(sum(values), len(values))
    return int(mean * 100 + Fraction(1 if mean > 0 else -1, 2)) / 100


def test_rounded_mean_is_exact_across_bigint_range(spark):
    rng, max_bigint = random.Random(1), 2**63 - 1
    groups = [
        [max_bigint, 1, -max_bigint],
        [max_bigint] * 3,
        [-max_bigint - 1],
        [1] + [0] * 7,
        [-1] + [0] * 7,
    ]
    groups += [
        [rng.randint(-(2**bits), 2**bits) for _ in range(7)] for bits in range(63)
    ]
    rows = [
        (key, value) for key, values in enumerate(groups) for value in [*values, None]
    ]
    df = create_df(spark, "key int, value bigint", [*rows, (-1, None)])
    actual = dict(collect_tuples(df.groupBy("key").agg(rounded_mean(col("value")))))
    assert actual == {-1: None} | dict(enumerate(map(plain_mean, groups)))
