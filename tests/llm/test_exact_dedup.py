import hashlib
import random
from collections import Counter

import pytest

from filmstrata.llm import exact_dedup, queries, statements
from filmstrata.llm.frames import BROADCAST_SETTING
from tests.llm.brute_force import ascii_lower
from tests.llm.support import documents, run_reference_sql
from tests.support import bag, create_df, sample_dir, settings, collect_tuples


def test_distinguishes_edge_case_rows_despite_hash_collisions(spark):
    rng = random.Random(4)
    texts = [
        None,
        "",
        " ",
        "Éa",
        "éa",
        "ÉA",
        "İ",
        "i̇",
        "x" * 300_000,
        "X" * 300_000,
        *"abcABC123",
    ]
    rows = [(n, rng.choice(texts)) for n in range(60)] + [(None, "a"), (None, "lone")]
    rows += [(99, "twice")] * 2
    expected = Counter()
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if ascii_lower(other_text) == ascii_lower(text)
        ]
        canonical_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256(ascii_lower(text).encode()).hexdigest()
        expected[
            doc_id,
            canonical_id,
            len(group_ids),
            doc_id is not None and doc_id == canonical_id,
            digest,
        ] += 1
    with settings(spark, {BROADCAST_SETTING: 0}):
        result_df = exact_dedup.exact_duplicates(documents(spark, rows), key_bits=2)
    assert bag(result_df) == expected


@pytest.mark.parametrize("broadcast_values", [0, 1000])
def test_drop_exact_duplicates_keeps_one_row_per_text(spark, broadcast_values):
    expected_rows = [
        (2, "a"),
        (1, "shares an id"),
        (3, "twice"),
        (4, "TIE"),
        (None, "lone"),
        (6, None),
    ]
    duplicate_rows = [
        (1, "A"),
        (None, "a"),
        (3, "twice"),
        (4, "tie"),
        (None, "lone"),
        (5, ""),
    ]
    with settings(spark, {BROADCAST_SETTING: broadcast_values}):
        deduped_df = exact_dedup.drop_exact_duplicates(
            documents(spark, duplicate_rows + expected_rows)
        )
    assert bag(deduped_df) == bag(documents(spark, expected_rows))


def test_query_matches_reference_sql(spark):
    actual = sorted(
        collect_tuples(queries.exact_duplicates(spark, sample_dir("sf0.01")))
    )
    assert actual == run_reference_sql(
        statements.EXACT_DUPLICATES, sample_dir("sf0.01")
    )


def test_grow_directory_splits_only_overflowing_buckets(spark):
    keys_df = create_df(
        spark, "key bigint, load bigint", [(0, 6), (2, 6), (5, 1), (9, 1), (15, 1)]
    )
    directory = exact_dedup.grow_directory(
        keys_df, total_load=15, bucket_bytes=8, key_bits=4
    )
    assert [depth for _, depth in sorted(collect_tuples(directory.slots))] == [
        3,
        3,
        2,
        2,
        1,
        1,
        1,
        1,
    ]
    buckets = dict(
        collect_tuples(directory.with_bucket(keys_df).select("key", "bucket"))
    )
    assert buckets == {0: 0, 2: 1, 5: 2, 9: 4, 15: 4}
