"""Detection of duplicate movie records whose titles or release years differ."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from filmstrata.functions.aggregates import row_count
from filmstrata.operators.cleaning import filter_not_null
from filmstrata.operators.graph import connected_components
from filmstrata.operators.joins import left_enrich, splittable_join
from filmstrata.operators.schema import union_by_name
from filmstrata.operators.set_join import jaccard_pairs
from filmstrata.plans import silver
from filmstrata.plans.silver import MOVIE_KEY
from filmstrata.scratch import materialize


def build_identity_clusters(titles: DataFrame, merged: DataFrame) -> DataFrame:
    """Cluster (title, year) keys from both raw sources that are transitively linked by IMDb ID.

    The cluster ID is the smallest IMDb ID in the cluster. A title with no IMDb ID forms a
    singleton cluster with a null cluster ID.
    """
    candidates = (silver.catalog_candidates(titles), silver.ratings_candidates(merged))
    records = union_by_name(
        df.selectExpr(*MOVIE_KEY, "nullif(imdbId, '') AS imdbId") for df in candidates
    )
    ids = filter_not_null(materialize(records.distinct()), "releaseYear")
    # Link each of a title's IDs to its smallest ID, so the graph only needs IDs as nodes.
    keys = ids.groupBy(*MOVIE_KEY).agg(F.min("imdbId").alias("node"))
    components = connected_components(
        left_enrich(ids, keys, MOVIE_KEY).select("imdbId", "node")
    )

    nodes = left_enrich(
        keys.groupBy("node").agg(row_count("keys")), components, ["node"]
    )
    clustered = nodes.selectExpr(
        "node", "keys", "coalesce(component, node) AS clusterId"
    )
    cluster_sizes = clustered.groupBy("clusterId").agg(
        F.sum("keys").alias("clusterSize")
    )
    return (
        splittable_join(
            keys, left_enrich(clustered, cluster_sizes, ["clusterId"]), ["node"]
        )
        .unionByName(keys.filter(isnull("node")), allowMissingColumns=True)
        .select(*MOVIE_KEY, "clusterId", "clusterSize")
        .fillna({"clusterSize": 1})
    )


def find_similar_casts(
    credits: DataFrame, threshold: Fraction = Fraction(4, 5), min_people: int = 5
) -> DataFrame:
    """Return all title pairs whose people in the cleaned credits meet the Jaccard `threshold`."""
    pairs = jaccard_pairs(credits.select("id", "personId"), threshold, min_people)
    return pairs.withColumnRenamed("shared", "sharedPeople")
