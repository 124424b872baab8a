import math
import random
from collections import Counter
from itertools import accumulate, groupby

from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from filmstrata.llm import bins, packing, queries
from filmstrata.llm.words import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.support import documents, random_text, read_sample_rows
from tests.support import create_df, sample_dir

TOKENIZER_PATH = resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def validate_sequence_lengths(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the lengths."""
    totals = []
    sorted_rows = sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset))
    for _, rows in groupby(sorted_rows, lambda row: row.sequence_id):
        offsets, lengths = zip(*((row.offset, row.length) for row in rows))
        *starts, total = accumulate(lengths, initial=0)
        assert list(offsets) == starts and total <= capacity
        totals.append(total)
    return totals


def test_chunks_and_packs_edge_case_rows(spark):
    rng = random.Random(10)
    fragments = [
        *"aZ'É 7.\t\n\x1c\x85\xa0Σ😀\0",
        "é",
        "'s",
        "<|endoftext|>",
        "word",
        *"ßàÿ,? ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    texts += [None, "", " ", "a " * 15, "a " * 16, random_text(rng, 5000)]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    packed_rows = packing.pack_documents(
        documents(spark, rows), TOKENIZER_PATH, 1, capacity=16
    ).collect()
    assert Counter(row[:5] for row in packed_rows) == brute_force.count_subword_tokens(
        rows, TOKENIZER_PATH, 16
    )
    validate_sequence_lengths(packed_rows, 16)


def test_sequence_token_ids_match_whitespace_preserving_tokenizer(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    text = "Two  Spaces\n"
    docs_df = documents(spark, [(1, text), (1, text), (None, None)])
    [sequence] = packing.training_sequences(docs_df, path, 1, capacity=99).collect()
    ids = [*Tokenizer.from_file(path).encode(text).ids, 1]
    assert (sequence.ids, sequence.offsets) == (
        [*ids, *ids, 1],
        [0, len(ids), 2 * len(ids)],
    )


def test_query_uses_minimum_number_of_sequences(spark):
    packed_rows = queries.packed_sequences(spark, sample_dir("sf0.01")).collect()
    rows = read_sample_rows("documents", "doc_id", "text")
    assert Counter(row[:5] for row in packed_rows) == brute_force.count_subword_tokens(
        rows, TOKENIZER_PATH, 4096
    )
    totals = validate_sequence_lengths(packed_rows, 4096)
    assert len(totals) == math.ceil(sum(totals) / 4096)


def test_packing_across_many_groups_is_near_optimal(spark):
    rng = random.Random(11)
    rows = [(7, 0, 0, rng.randint(1, 40), 0) for _ in range(6000)]
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    packed_rows = packing.pack_pieces(
        create_df(spark, schema, rows), 100, group_size=150
    ).collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(rows)
    totals = validate_sequence_lengths(packed_rows, 100)
    assert len(totals) <= math.ceil(sum(totals) / 100) + 2


def test_local_search_uses_fewer_bins_than_best_fit():
    sizes = [5, 4, 3, 3, 3, 2]
    assert (len(bins.best_fit(sizes, 10)), len(bins.pack(sizes, 10))) == (3, 2)


@settings(max_examples=300)
@given(strategies.lists(strategies.integers(1, 30), max_size=40))
def test_local_search_preserves_items_and_is_no_worse_than_best_fit(sizes):
    baseline = bins.best_fit(sizes, 30)
    improved = bins.pack(sizes, 30)
    before, after = (
        [sum(sizes[i] for i in items) for items in p] for p in (baseline, improved)
    )
    assert sorted(item for items in improved for item in items) == list(
        range(len(sizes))
    )
    assert all(0 < load <= 30 for load in after) and len(after) <= len(before)
    assert math.sumprod(after, after) >= math.sumprod(before, before)
