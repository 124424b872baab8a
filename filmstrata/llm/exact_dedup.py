"""Exact deduplication using an extendible hash index (Fagin et al., 1979) in shared storage.

Each text is keyed by its hash. The directory maps the leading bits of a key to a bucket (a key
range) and doubles while any bucket overflows. Each bucket is processed by a single task, which
resolves hash collisions by chaining, compares texts byte for byte and writes the index entries.
Documents are then joined to their entry. A text is shuffled only if its key occurs more than once,
and duplicates are aggregated first, so even a very large group reaches the bucket's task as one
row. No Python runs on the executors.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    sha2,
    shiftright,
    shiftrightunsigned,
    to_json,
    translate,
    when,
    xxhash64,
)

from filmstrata.functions.aggregates import row_count
from filmstrata.llm.frames import nest_row, join_lookup, null_to_empty, select_texts
from filmstrata.llm.spans import let
from filmstrata.operators.joins import splittable_join
from filmstrata.scratch import materialize, materialize_with_count

BUCKET_BYTES = 4 * 2**20
KEY_BITS = 62

_ENTRY_BYTES = 48


@dataclass(frozen=True)
class Directory:
    """Hash directory. `slots` has one row (slot, local_depth) per `depth`-bit key prefix."""

    slots: DataFrame
    depth: int
    key_bits: int

    def doubled(self, overflow_slots: DataFrame) -> "Directory":
        """Return a directory with twice the slots, splitting only buckets in `overflow_slots`."""
        flagged = self.slots.join(
            overflow_slots.withColumn("split", lit(1)), "slot", "left"
        )
        child_slots = flagged.selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            "local_depth + coalesce(split, 0) AS local_depth",
        )
        return Directory(materialize(child_slots), self.depth + 1, self.key_bits)

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add the `bucket` for each row's `key`. A bucket's ID is the first slot of its range."""
        unused_bits = f"{self.depth} - local_depth"
        buckets = self.slots.selectExpr(
            "slot",
            f"shiftleft(shiftright(slot, {unused_bits}), {unused_bits}) AS bucket",
        )
        rows = df.withColumn("slot", shiftright("key", self.key_bits - self.depth))
        return join_lookup(rows, buckets, ["slot"], "inner").drop("slot")


def exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = KEY_BITS
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) for every row of `docs`.

    Texts are hashed and compared byte for byte after lowercasing A-Z. The largest doc_id in each
    duplicate group is kept. `bucket_bytes` and `key_bits` tune the index without affecting the
    result.

    Null text is treated as empty. Duplicate rows each count towards the group size and get the
    same result. Rows with a null doc_id also count but are never `kept`. Other columns are
    ignored, and empty input produces an empty result.
    """
    keyed = _with_hash_key(docs, key_bits)
    key_count = count(lit(1))
    load_bytes = _ENTRY_BYTES + when(
        key_count > 1, F.max(octet_length("text"))
    ).otherwise(0)
    key_stats, total_load = materialize_with_count(
        keyed.groupBy("key").agg(
            (key_count > 1).alias("contested"), load_bytes.alias("load")
        ),
        F.sum("load"),
    )
    duplicate_keys = key_stats.filter("contested").select("key", "contested")
    records = materialize(
        join_lookup(keyed, duplicate_keys, ["key"], "left").selectExpr(
            "doc_id",
            "key",
            "sha2(text, 256) AS text_sha256",
            "if(contested, text, '') AS bytes",
        )
    )
    index_entries = _write_buckets(
        records, grow_directory(key_stats, total_load, bucket_bytes, key_bits)
    )
    return (
        splittable_join(records, index_entries, ["key"])
        .filter("chained_bytes IS NULL OR chained_bytes = bytes")
        .selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "coalesce(doc_id = keep_id, false) AS kept",
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` by text, keeping the row with the largest doc_id and all its columns.

    A null doc_id sorts lowest. Ties, such as duplicate rows, are broken by keeping the row whose
    JSON sorts first. Rows with the same doc_id but different texts are handled independently. Only
    one row per duplicate group is joined back to the texts, regardless of group size.
    """
    canonical_docs = exact_duplicates(docs).filter(
        "group_size > 1 AND doc_id <=> keep_id"
    )
    groups = canonical_docs.groupBy("text_sha256", "keep_id").agg(
        expr("count(*) > 1 AS tied")
    )
    rows = nest_row(docs).withColumn(
        "text_sha256", sha2(_lowercase_ascii(null_to_empty("row.text")), 256)
    )
    groups, num_ties = materialize_with_count(groups, count_if("tied"))
    retained = join_lookup(rows, groups, ["text_sha256"], "left").filter(
        "tied IS NULL OR bigint(row.doc_id) <=> keep_id"
    )
    if not num_ties:
        return retained.select("row.*")
    first_row = min_by("row", to_json("row")).alias("row")
    resolved_ties = retained.filter("tied").groupBy("text_sha256").agg(first_row)
    return (
        retained.filter("tied IS NOT TRUE")
        .select("row.*")
        .union(resolved_ties.select("row.*"))
    )


def grow_directory(
    key_stats: DataFrame, total_load: int, bucket_bytes: int, key_bits: int
) -> Directory:
    """Build a directory, doubling it until no bucket with multiple keys exceeds `bucket_bytes`.

    `key_stats` has columns (key, load). The initial depth is the largest at which the average
    bucket is still full.
    """
    depth = min(key_bits, max(total_load // bucket_bytes, 1).bit_length() - 1)
    slots = key_stats.sparkSession.range(2**depth).selectExpr(
        "id AS slot", f"{depth} AS local_depth"
    )
    directory = Directory(slots, depth, key_bits)
    while True:
        # Checking per slot is enough: a bucket spanning several slots already fits, as do they.
        slot = shiftright("key", key_bits - directory.depth).alias("slot")
        slot_loads = key_stats.groupBy(slot).agg(
            F.sum("load").alias("load"), row_count("keys")
        )
        overflow_slots, num_overflows = materialize_with_count(
            slot_loads.filter(f"load > {bucket_bytes} AND keys > 1").select("slot"),
            count("slot"),
        )
        if not num_overflows:
            return directory
        directory = directory.doubled(overflow_slots)


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    """Return (doc_id, text, key), with the text normalised and the key derived from its hash."""
    key = shiftrightunsigned(xxhash64("text"), 64 - key_bits)
    return (
        select_texts(docs)
        .withColumn("text", _lowercase_ascii(col("text")))
        .withColumn("key", key)
    )


def _lowercase_ascii(column: Column) -> Column:
    """Lowercase only A-Z. `lower` is faster, but is equivalent only for pure ASCII text."""
    return let(
        column,
        lambda text: when(length(text) == octet_length(text), lower(text)).otherwise(
            translate(text, ascii_uppercase, ascii_lowercase)
        ),
    )


def _write_buckets(records: DataFrame, directory: Directory) -> DataFrame:
    """Write one index entry per distinct text, storing its bytes only on a hash collision."""
    grouped = directory.with_bucket(records).groupBy("bucket", "key", "bytes")
    distinct_texts = grouped.agg(
        F.max("doc_id").alias("keep_id"), row_count("group_size")
    )
    chain_length = count(lit(1)).over(Window.partitionBy("bucket", "key"))
    partitioned = distinct_texts.repartition("bucket")
    index_entries = partitioned.withColumn(
        "chained_bytes", when(chain_length > 1, col("bytes"))
    )
    return materialize(index_entries.drop("bytes"))
