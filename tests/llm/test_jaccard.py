import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from filmstrata.llm import jaccard, queries, statements
from filmstrata.scratch import materialize
from tests.llm import brute_force
from tests.llm.support import documents, random_text, run_reference_sql
from tests.support import bag, sample_dir, collect_tuples


def generate_near_duplicate_chains(rng, count):
    """Generate near-duplicate chains by replacing, inserting or deleting words in earlier texts."""
    texts = [random_text(rng, rng.randint(3, 60)).split() for _ in range(8)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                "aAbÉé", k=rng.randint(0, 1)
            )
        texts.append(words)
    return [rng.choice(" \t\n\v").join(words) for words in texts]


@pytest.mark.parametrize(("words", "percent"), [(1, 90), (5, 80)])
def test_edge_case_rows_match_brute_force(spark, words, percent):
    rng = random.Random(words)
    long_text = random_text(rng, 30_000)
    texts = [
        None,
        "",
        " \n",
        " ",
        "a",
        "A",
        "a\xa0b",
        "a b",
        "a\0",
        long_text,
        long_text + " end",
    ]
    rows = list(enumerate(texts + generate_near_duplicate_chains(rng, 400)))
    rows += rows[-2:]
    result_df = jaccard.near_duplicates(
        documents(spark, [*rows, (None, "a")]), words, percent / 100
    )
    expected = brute_force.find_near_duplicates(rows, words, percent)
    assert bag(result_df) == Counter([*expected, (None, 1, None)])


def test_pairs_and_degrees_match_brute_force(spark):
    rng = random.Random(7)
    long_text = random_text(rng, 30_000)
    texts = [
        None,
        "",
        " ",
        "a",
        "A",
        long_text,
        long_text + " end",
        *generate_near_duplicate_chains(rng, 300),
    ]
    rows = list(enumerate(texts))
    rows += [rows[1], rows[-1]]
    result = jaccard.find_links(
        documents(spark, [*rows, (None, "a")]), 2, 0.8, tile_sets=4
    )

    shingles, pairs = brute_force.find_jaccard_pairs(rows, 2, 80)
    set_ids = {
        i: min(j for j in shingles if shingles[j] == shingles[i]) if shingles[i] else i
        for i in shingles
    }
    set_pairs = {
        tuple(sorted((set_ids[a], set_ids[b])))
        for a, b in pairs
        if set_ids[a] != set_ids[b]
    }
    assert len(set_pairs) > 100 and bag(result.pairs) == Counter(set_pairs)

    row_counts = Counter(doc_id for doc_id, _ in rows)
    degrees = Counter({i: row_counts[i] - 1 for i in shingles if shingles[i]})
    for a, b in pairs:
        degrees.update({a: row_counts[b], b: row_counts[a]})
    expected = [(i, len(shingles[i]), set_ids[i], degrees[i]) for i, _ in rows]
    assert bag(result.per_document()) == Counter([*expected, (None, 1, None, 0)])


def test_empty_input_returns_no_links(spark):
    result = jaccard.find_links(documents(spark, []))
    assert result.pairs.count() == result.per_document().count() == 0


def test_large_near_duplicate_cluster_avoids_pair_explosion(spark, monkeypatch):
    text = random_text(random.Random(5), 100)
    original_verify = jaccard._verified
    verified_dfs = []

    def verify_spy(*args):
        verified_dfs.append(materialize(original_verify(*args)))
        return verified_dfs[-1]

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    docs_df = documents(spark, [(n, f"{text} {n}") for n in range(1000)])
    assert collect_tuples(jaccard.drop_near_duplicates(docs_df)) == collect_tuples(
        docs_df.filter("doc_id = 0")
    )
    pairs = [row[:2] for df in verified_dfs for row in df.collect()]
    assert len(set(pairs)) == len(pairs) <= 2000


def test_query_matches_reference_sql(spark):
    actual = sorted(
        collect_tuples(queries.near_duplicates(spark, sample_dir("sf0.01")))
    )
    assert actual == run_reference_sql(statements.NEAR_DUPLICATES, sample_dir("sf0.01"))


@settings(max_examples=300)
@given(*[strategies.sets(strategies.integers(0, 20))] * 2, strategies.integers(1, 12))
def test_suffix_filter_matches_set_intersection(x, y, min_overlap):
    token_arrays = (np.array(sorted(tokens), np.int64) for tokens in (x, y))
    assert jaccard.has_overlap(*token_arrays, min_overlap) == (
        len(x & y) >= min_overlap
    )
