import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmstrata.llm import arrays
from filmstrata.llm.census import map_with_hash_counts
from tests.support import collect_tuples


def test_skewed_rows_are_balanced_across_chunks_and_counted_correctly(spark):
    def extract_hashes(chunk):
        hashes = arrays.mix64(
            pc.binary_length(chunk["text"]).to_numpy().astype(np.uint64)
        )
        return hashes, np.zeros(len(hashes), np.uint8)

    def summarize_chunk(chunk, hash_lookup):
        _, hash_stats = hash_lookup.about(extract_hashes(chunk)[0])
        return pa.table(
            {"rows": [len(chunk)], "counts": [np.unique(hash_stats.counts).tolist()]}
        )

    duplicates_df = spark.range(6000).selectExpr(
        "bigint(NULL) AS doc_id", "repeat('x', 1000) AS text"
    )
    input_df = duplicates_df.union(spark.range(300).selectExpr("id", "'short'"))
    chunks = collect_tuples(
        map_with_hash_counts(
            input_df,
            1 / 1000,
            extract_hashes,
            summarize_chunk,
            "rows bigint, counts array<bigint>",
        )
    )
    sizes = [size for size, _ in chunks]
    assert (
        sum(sizes) == 6300 and max(sizes) < 1.5 * 6300 / len(chunks) and len(chunks) > 1
    )
    assert {count for _, counts in chunks for count in counts} == {300, 6000}
