import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from filmstrata.llm import queries, repeats, suffixes
from tests.llm import brute_force
from tests.llm.support import documents, random_text, read_sample_rows
from tests.support import bag, get_physical_plan, sample_dir, collect_tuples

BYTE_VALUES = strategies.sampled_from([0, 1, 255])


def answers(rows):
    return [
        (doc_id, size, list(map(tuple, spans)), bytes(deduped))
        for doc_id, size, spans, deduped in rows
    ]


@pytest.mark.parametrize(("length", "crowd"), [(100, 64), (7, 3)])
def test_remove_repeats_matches_brute_force_on_edge_cases(spark, length, crowd):
    rng = random.Random(length)
    source = random_text(rng, 300) + "é😀" * 40
    long_text = random_text(rng, 50_000)

    def random_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([length - 1, length, length + 1, 300])]

    texts = [
        random_excerpt() + rng.choice(["", "|"]) + random_excerpt() for _ in range(200)
    ]
    texts += [
        None,
        "",
        "a" * 500,
        "ab" * 200,
        "\0" * 150,
        long_text,
        long_text[261_000:263_000],
    ]
    texts += [source] * 70
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-100))
    actual = repeats.remove_repeats(documents(spark, rows), length, crowd).collect()
    assert sorted(answers(actual)) == brute_force.remove_repeated_spans(rows, length)


def test_duplicate_rows_count_as_one_document_and_null_ids_rank_last(spark):
    docs = documents(spark, [(None, "abcdex"), (9, "abcde"), (9, "abcde")])
    actual = repeats.remove_repeats(docs, min_length=4).orderBy("doc_id").collect()
    assert answers(actual) == [(None, 6, [(0, 5)], b"x"), *[(9, 5, [], b"abcde")] * 2]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_repeated_passages_matches_brute_force_on_sample_data(spark):
    expected = brute_force.remove_repeated_spans(
        read_sample_rows("documents", "doc_id", "text"), 100
    )
    assert sorted(
        collect_tuples(queries.repeated_passages(spark, sample_dir("sf0.01")))
    ) == [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in expected
    ]


@settings(max_examples=300)
@given(strategies.lists(BYTE_VALUES, max_size=200), strategies.integers(1, 9))
def test_lcp_array_returns_common_prefix_lengths_up_to_limit(values, limit):
    symbols = suffixes.bytes_to_symbols(np.array(values, np.uint8))
    suffix_array = suffixes.suffix_array(symbols, limit)
    prefixes = [values[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(
            len(os.path.commonprefix(prefixes[i - 1 : i + 1]))
            for i in range(1, len(prefixes))
        ),
    ]
    assert suffixes.lcp_array(symbols[suffix_array - 1], limit).tolist() == expected


def test_strip_repeated_text_preserves_columns_and_character_boundaries(spark):
    # In UTF-8, the characters before the passage share a last byte, and those after it a first byte.
    cases = [
        (1, "é passage ä", "é passage ä"),
        (2, "© passage ö", "©ö"),
        (3, "é passage ä", ""),
        (4, None, None),
        (None, "my passage", "my"),
    ]

    def create_docs_df(rows):
        return documents(spark, rows).selectExpr("*", "length(text) AS n_chars")

    stripped_df = repeats.strip_repeated_text(
        create_docs_df([(i, text) for i, text, _ in cases]), min_length=6
    )
    assert bag(stripped_df) == bag(
        create_docs_df([(i, expected) for i, _, expected in cases])
    )


def test_repeated_passages_prunes_unused_columns(spark):
    plan = get_physical_plan(queries.repeated_passages(spark, sample_dir("sf0.001")))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
