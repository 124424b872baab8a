"""Analytics on the bipartite person-title graph built from `silver.person_credits`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, desc

from filmstrata.functions.aggregates import row_count
from filmstrata.functions.text import is_category
from filmstrata.operators.graph import membership_distances, membership_pagerank
from filmstrata.operators.ordering import top_k
from filmstrata.scratch import materialize


def person_influence(
    credits: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each person's title count and PageRank score."""
    edges = materialize(
        credits.select("personId", "id").distinct().toDF("member", "group")
    )
    return membership_pagerank(edges, iterations, damping).toDF(
        "personId", "titles", "score"
    )


def collaboration_distance(credits: DataFrame) -> DataFrame:
    """Compute each person's hop count, via shared titles, to the director with the most titles."""
    edges = materialize(
        credits.groupBy("personId", "id")
        .agg(bool_or(is_category("role", "DIRECTOR")))
        .toDF("member", "group", "directs")
    )
    directors = edges.filter("directs").groupBy("member").agg(row_count("titles"))
    source_vertex = top_k(directors, [desc("titles"), "member"], 1)
    return membership_distances(edges, source_vertex).toDF("personId", "distance")
