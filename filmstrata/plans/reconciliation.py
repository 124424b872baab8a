"""Load reconciliation: recount source file records and compare them with the loaded rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    size,
    substring_index,
    zeroifnull,
)

from filmstrata.functions.csv_text import data_records
from filmstrata.operators.counts import reconcile_counts, table_row_counts
from filmstrata.operators.schema import union_by_name, union_labelled
from filmstrata.plans.bronze import REJECTIONS_TABLE
from filmstrata.plans.layout import LAYOUT, FileFamily, filter_by_family
from filmstrata.sources.warehouse import Warehouse

DELIVERIES_TABLE = "audit.delivery_reconciliation"


def reconcile(
    warehouse: Warehouse,
    files: DataFrame,
    families: Sequence[FileFamily] = LAYOUT.catalog,
) -> DataFrame:
    """Return (dataset, rawRows, storedRows, removedRows) per file family, across all deliveries."""
    record_count = F.sum(size(data_records("content")))
    raw_counts = filter_by_family(files, families).groupBy("family").agg(record_count)
    stored_counts = table_row_counts(
        {family.name: warehouse.read(family.table) for family in families}
    )
    return reconcile_counts(raw_counts, stored_counts)


def reconcile_deliveries(
    warehouse: Warehouse, files: DataFrame, families: Sequence[FileFamily] = LAYOUT
) -> DataFrame:
    """Reconcile row counts per delivery and family, adding the `files` count and load outcome.

    The `outcome` is 'incomplete' if a yearly file is missing, 'clash' if a file's headers collide,
    'too_wide' if the delivery has too many extra columns, and 'loaded' otherwise.
    """
    raw_counts = filter_by_family(files, families).select(
        "delivery", "family", "path", size(data_records("content")).alias("records")
    )
    delivery = substring_index("fileName", "/", 1).alias("delivery")
    stored_counts = {
        f.name: warehouse.read(f.table).groupBy(delivery).count() for f in families
    }
    rejections = warehouse.read(REJECTIONS_TABLE).select("delivery", "family", "reason")
    outcome_sql = """CASE
        WHEN bool_or(reason = 'missing_file') THEN 'incomplete'
        WHEN bool_or(reason = 'clashing_headers') THEN 'clash'
        WHEN count(reason) > 0 THEN 'too_wide'
        ELSE 'loaded' END"""
    raw_rows, stored_rows = (zeroifnull(F.sum(name)) for name in ("records", "count"))
    return (
        union_by_name([raw_counts, union_labelled(stored_counts, "family"), rejections])
        .groupBy("delivery", col("family").alias("dataset"))
        .agg(
            size(collect_set("path")).cast("bigint").alias("files"),
            raw_rows.alias("rawRows"),
            stored_rows.alias("storedRows"),
            (raw_rows - stored_rows).alias("removedRows"),
            expr(outcome_sql).alias("outcome"),
        )
    )
