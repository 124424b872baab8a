"""An exact Jaccard similarity join for sets of any size.

With members ordered by ascending frequency, two similar sets must share a member in their prefixes
(prefix filtering; Xiao et al., 2008), so frequent members outside the prefixes generate no
candidate pairs. Sets are kept as one row per member, and identical sets are compared only once.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from filmstrata.functions.aggregates import row_count
from filmstrata.operators.joins import splittable_join
from filmstrata.scratch import materialize

# Members whose frequencies have the same bit length are hashed into this many tiers.
_TIERS_PER_MAGNITUDE = 64


def jaccard_pairs(
    memberships: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least `threshold`.

    `memberships` has two columns, a set id and a member. Sets smaller than `min_size` are
    excluded. The result is (idA, idB, shared, similarity), with the smaller id first.
    """
    members = materialize(
        _with_fingerprints(memberships.toDF("id", "member"), min_size)
    )
    shared_members = materialize(
        _filter_shared_members(
            members.select("fingerprint", "size", "member").distinct()
        )
    )
    ids = members.filter("isFirst").select("id", "fingerprint", "size")

    overlaps = _count_overlaps(
        _generate_candidates(shared_members, threshold), shared_members
    )
    duplicate_sets = ids.groupBy("fingerprint", "size").count().filter("count > 1")
    identical_pairs = duplicate_sets.selectExpr(
        "fingerprint AS setA",
        "fingerprint AS setB",
        "2 * size AS sizes",
        "size AS shared",
    )
    pairs = overlaps.filter(
        _meets_threshold_sql("shared", "sizes", threshold)
    ).unionByName(identical_pairs)
    for side in "AB":
        id_lookup = ids.selectExpr(f"fingerprint AS set{side}", f"id AS id{side}")
        pairs = splittable_join(pairs, id_lookup, [f"set{side}"])
    return pairs.filter("setA <> setB OR idA < idB").selectExpr(
        "least(idA, idB) AS idA",
        "greatest(idA, idB) AS idB",
        "shared",
        "shared / (sizes - shared) AS similarity",
    )


def _meets_threshold_sql(overlap: str, total_size: str, threshold: Fraction) -> str:
    """Build a SQL predicate for Jaccard similarity >= `threshold`, using integer arithmetic."""
    return f"{overlap} * {threshold.denominator} >= ({total_size} - {overlap}) * {threshold.numerator}"


def _with_fingerprints(memberships: DataFrame, min_size: int) -> DataFrame:
    """Add each set's `size` and 128-bit content hash (`fingerprint`) to its member rows."""
    members = memberships.dropna().distinct()
    set_stats = members.groupBy("id").agg(
        row_count("size"),
        expr(
            "array(bit_xor(xxhash64(0, member)), bit_xor(xxhash64(1, member))) AS fingerprint"
        ),
        F.min("member").alias("first"),
    )
    enriched = splittable_join(
        members, set_stats.filter(col("size") >= min_size), ["id"]
    )
    return enriched.withColumn("isFirst", expr("member = first")).drop("first")


def _filter_shared_members(members: DataFrame) -> DataFrame:
    """Keep members that occur in multiple sets and add a frequency `tier` (rarest is lowest)."""
    tier = expr(
        f"int(log2(sets)) * {_TIERS_PER_MAGNITUDE} + pmod(hash(member), {_TIERS_PER_MAGNITUDE})"
    )
    frequencies = members.groupBy("member").agg(row_count("sets")).filter("sets > 1")
    return splittable_join(
        members, frequencies.select("member", tier.alias("tier")), ["member"]
    )


def _generate_candidates(shared_members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs of distinct sets whose prefixes overlap: (setA, setB, sizes).

    A pair's overlap is bounded by each set's `reach`: its member count at or above the tier of the
    rarest shared member. The number of tiers per set is bounded regardless of set size.
    """
    tier_window = Window.partitionBy("fingerprint").orderBy(desc("tier"))
    prefix_tiers = (
        shared_members.groupBy("fingerprint", "size", "tier")
        .agg(row_count("members"))
        .withColumn("reach", F.sum("members").over(tier_window))
        .filter(_meets_threshold_sql("reach", "size + reach", threshold))
        .select("fingerprint", "tier", "reach")
    )
    prefixes = materialize(
        splittable_join(shared_members, prefix_tiers, ["fingerprint", "tier"])
    )
    smaller = prefixes.filter(
        _meets_threshold_sql("reach", "2 * size", threshold)
    ).selectExpr("member", "fingerprint AS setA", "size AS sizeA", "reach AS reachA")
    larger = prefixes.selectExpr(
        "member", "fingerprint AS setB", "size AS sizeB", "reach AS reachB"
    )
    return (
        splittable_join(smaller, larger, ["member"])
        .filter("sizeA < sizeB OR (sizeA = sizeB AND setA < setB)")
        .filter(
            _meets_threshold_sql("least(reachA, reachB)", "sizeA + sizeB", threshold)
        )
        .selectExpr("setA", "setB", "sizeA + sizeB AS sizes")
        .distinct()
    )


def _count_overlaps(candidates: DataFrame, shared_members: DataFrame) -> DataFrame:
    """Compute the intersection size of each candidate pair."""
    members_a = shared_members.selectExpr("fingerprint AS setA", "member")
    members_b = shared_members.selectExpr("fingerprint AS setB", "member")
    intersections = splittable_join(
        splittable_join(candidates, members_a, ["setA"]), members_b, ["setB", "member"]
    )
    return intersections.groupBy("setA", "setB", "sizes").agg(row_count("shared"))
