"""Standard reports. Each depends only on the fact table, whether stored or computed."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, rank

from filmstrata.functions.aggregates import rounded_mean, row_count
from filmstrata.operators.cleaning import filter_not_null
from filmstrata.operators.ordering import preview, sort_rows, top_k
from filmstrata.operators.schema import union_labelled
from filmstrata.plans.gold import GOLD_TABLE
from filmstrata.session import run_concurrently
from filmstrata.sources.warehouse import Warehouse


def titles_per_year(gold: DataFrame) -> DataFrame:
    """Count movies by release year, sorted by year with nulls first."""
    return sort_rows(
        gold.groupBy("releaseYear").agg(row_count("titleCount")), ["releaseYear"]
    )


def top_directors(gold: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` director names by movie count, with the mean rating of their movies."""
    director_stats = (
        filter_not_null(gold, "director")
        .groupBy("director")
        .agg(
            row_count("titleCount"),
            rounded_mean(col("imdbRating")).alias("avgImdbRating"),
        )
    )
    return top_k(
        director_stats, [desc("titleCount"), desc("avgImdbRating"), "director"], k
    )


def certification_counts(gold: DataFrame) -> DataFrame:
    """Count movies by age certification, sorted by descending count."""
    counts = gold.groupBy("ageCertification").agg(row_count("titleCount"))
    return sort_rows(counts, [desc("titleCount"), "ageCertification"])


STANDARD_REPORTS = {
    "titles_per_year": titles_per_year,
    "top_directors": top_directors,
    "certification_counts": certification_counts,
}
REPORTS = STANDARD_REPORTS | {"preview": preview}


def build_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Build the named report in `REPORTS`, reading only the stored fact table."""
    return REPORTS[name](warehouse.read(GOLD_TABLE))


def run_reports(warehouse: Warehouse, output_dir: str | None = None) -> DataFrame:
    """Run all `REPORTS` against one snapshot of the stored fact table, without modifying any table.

    If `output_dir` is given, each report is written there as Parquet under its name. Returns the
    union of the standard reports: (report, label, place, titleCount, avgImdbRating). `place` is
    the rank within a report, and tied rows share a rank.
    """
    spark = warehouse.spark
    gold = warehouse.read(GOLD_TABLE)
    results = {name: report_fn(gold) for name, report_fn in REPORTS.items()}
    if output_dir:
        paths = {name: f"{output_dir}/{name}" for name in results}
        run_concurrently(
            spark,
            [partial(results[n].write.parquet, path) for n, path in paths.items()],
        )
        results = {
            n: spark.read.schema(results[n].schema).parquet(paths[n]) for n in paths
        }
    combined_df = union_labelled(
        {name: results[name] for name in STANDARD_REPORTS}, "report"
    )
    count_desc = expr("if(report = 'titles_per_year', 0, titleCount)").desc()
    rank_window = Window.partitionBy("report").orderBy(
        count_desc, desc("avgImdbRating"), "director", "releaseYear"
    )
    return combined_df.select(
        "report",
        expr("coalesce(string(releaseYear), director, ageCertification) AS label"),
        rank().over(rank_window).cast("bigint").alias("place"),
        "titleCount",
        "avgImdbRating",
    )
