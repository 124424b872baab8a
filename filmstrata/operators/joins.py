"""Equi-joins that stay parallel when join keys are skewed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, isnotnull, isnull, lit

from filmstrata.functions.names import quoted

LINK_KEY = "_link"
MATCHED_PREFIX = "matched_"


def splittable_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `on` so that adaptive query execution (AQE) can split skewed partitions.

    AQE splits a skewed join only if both inputs come directly from a shuffle and nothing downstream
    relies on the join's partitioning. An aggregate on the same key, before or after the join,
    silently prevents this. Adding the key's hash as a join key forces dedicated shuffles. Inner
    joins can be split on both sides; left outer, semi and anti joins only on the left.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [
        name for name in on if left_types[name] != right_types[name]
    ]:
        raise TypeError(
            f"Join keys need one type to hash alike, but these have two: {mismatched_keys}"
        )
    key_hash = F.hash(*on)
    left = left.withColumn("_hash", key_hash)
    right = right.withColumn("_hash", key_hash)
    return left.join(right, ["_hash", *on], how).drop("_hash")


def left_enrich(df: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join `lookup`, which must be unique by `on`. Unmatched rows get nulls."""
    return splittable_join(df, lookup, on, "left")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Inner or left join using null-safe equality on the join keys.

    Spark derives its own keys for a null-safe join, so AQE can already split it.
    """
    renamed = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"{quoted(left_key)} <=> {quoted(right_key)}"
        for left_key, right_key in renamed.items()
    )
    return left.join(right.withColumnsRenamed(renamed), F.expr(condition), how).drop(
        *renamed.values()
    )


@dataclass(frozen=True)
class FallbackKey:
    """A join key that uses `identifier`, or all `fallback` columns if the left identifier is null.

    An OR condition would force a nested loop join. Instead, each left row gets one link key and
    each right row gets up to two, which allows an equi-join.
    """

    identifier: str
    fallback: tuple[str, ...]

    def by_identifier(self) -> Column:
        """Return the link key for the identifier, or null if the identifier is null."""
        return _encode_link_key("id", [self.identifier])

    def by_fallback(self) -> Column:
        """Return the link key for the fallback columns, or null if any of them is null."""
        return _encode_link_key("or", self.fallback)

    def sought(self, df: DataFrame) -> DataFrame:
        """Add the left-side `LINK_KEY` column: the identifier key, else the fallback key, else ''.

        The key is never null, so inner and outer joins on it can share one shuffle.
        """
        return df.withColumn(
            LINK_KEY, coalesce(self.by_identifier(), self.by_fallback(), lit(""))
        )

    def offered(self, df: DataFrame) -> DataFrame:
        """Add the right-side `LINK_KEY` column, exploding to one row per non-null link key."""
        link_keys = array(self.by_identifier(), self.by_fallback())
        return df.withColumn(LINK_KEY, explode(link_keys)).filter(isnotnull(LINK_KEY))


def _encode_link_key(prefix: str, columns: Sequence[str]) -> Column:
    """Encode `columns` as one string key, length-prefixing each value to prevent collisions."""
    string_exprs = [f"string({quoted(column)})" for column in columns]
    concat_args = ", ".join(
        f"octet_length({expr}), ':', {expr}" for expr in string_exprs
    )
    return F.expr(f"concat('{prefix}', {concat_args})")


def fallback_inner_join(
    left: DataFrame, right: DataFrame, key: FallbackKey
) -> DataFrame:
    """Inner join on `key`, prefixing the columns of `right` with `MATCHED_PREFIX`."""
    return join_on_link_key(key.sought(left), key.offered(right))


def fallback_anti_join(
    left: DataFrame, right: DataFrame, key: FallbackKey
) -> DataFrame:
    """Return the rows of `left` that have no match in `right`."""
    return _anti_join_on_link_key(key.sought(left), key.offered(right))


def fallback_right_semi_join(
    left: DataFrame, right: DataFrame, key: FallbackKey
) -> DataFrame:
    """Return the distinct rows of `right` matched by at least one row of `left`."""
    matched = splittable_join(
        key.offered(right), key.sought(left).select(LINK_KEY).distinct(), [LINK_KEY]
    )
    return matched.drop(LINK_KEY).distinct()


def fallback_join(left: DataFrame, right: DataFrame, key: FallbackKey) -> DataFrame:
    """Left outer join on `key`. Unmatched rows get nulls in the right-side columns.

    Matched and unmatched rows are computed separately because Spark cannot split the right side
    of a left outer join, and `right` may be heavily skewed on one identifier.
    """
    keyed_left = key.sought(left)
    keyed_right = key.offered(right)
    matched = join_on_link_key(keyed_left, keyed_right)
    unmatched = _anti_join_on_link_key(keyed_left, keyed_right)
    # A union takes its columns from its first input. Re-aliasing them keeps the underlying plans
    # identical, so both branches reuse the same scans and shuffles.
    return matched.toDF(*matched.columns).unionByName(
        unmatched, allowMissingColumns=True
    )


def join_on_link_key(left: DataFrame, right: DataFrame) -> DataFrame:
    """Like `fallback_inner_join`, for inputs that already have a `LINK_KEY` column."""
    prefixed = right.toDF(
        *(name if name == LINK_KEY else MATCHED_PREFIX + name for name in right.columns)
    )
    return splittable_join(left, prefixed, [LINK_KEY]).drop(LINK_KEY)


def _anti_join_on_link_key(left: DataFrame, right: DataFrame) -> DataFrame:
    # Spark would push a native anti join down into `left`, which prevents reusing its shuffle.
    right_keys = right.select(LINK_KEY).distinct().withColumn("_found", lit(True))
    return (
        left_enrich(left, right_keys, [LINK_KEY])
        .filter(isnull("_found"))
        .drop(LINK_KEY, "_found")
    )


def coalesce_matched(right_column: str, left_column: str) -> Column:
    """Return the matched right value after a fallback join, or the left value if that is null."""
    return coalesce(MATCHED_PREFIX + right_column, left_column)


def match_flag(key: FallbackKey) -> Column:
    """Return whether a fallback join matched a right row that has an identifier. Never null."""
    return isnotnull(MATCHED_PREFIX + key.identifier)
