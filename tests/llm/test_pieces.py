import random

import pytest
from sentencepiece import SentencePieceProcessor

from filmstrata.llm import pieces, queries
from filmstrata.llm.words import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df, sample_dir, collect_tuples

MODEL_PATH = resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_PATH)


def test_edge_case_rows_match_sentencepiece_and_round_trip(spark, library):
    rng = random.Random(9)
    vocab = [
        library.id_to_piece(i).replace("▁", " ")
        for i in range(library.get_piece_size())
    ]
    alphabets = [vocab, vocab[:600], [" ", "  ", "a", "-", "=", "é", "𐍈", "\n", "\0"]]
    texts = ["".join(rng.choices(rng.choice(alphabets), k=15)) for _ in range(2000)]
    texts += [None, "", " ", " " * 70, "a" * 50_000, random_text(rng, 50_000)]
    texts += ["".join(rng.choices("aer", k=2000))]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]

    encoded_df = pieces.encode(documents(spark, rows), MODEL_PATH)
    assert collect_tuples(encoded_df) == [
        (i, library.encode(text or ""), True) for i, text in rows
    ]
    assert collect_tuples(pieces.decode(encoded_df, MODEL_PATH)) == [
        (i, text or "") for i, text in rows
    ]


def test_flags_lossy_encoding_and_handles_invalid_token_ids(spark, library):
    lossy_df = pieces.encode(documents(spark, [(1, "a▁b")]), MODEL_PATH)
    assert collect_tuples(lossy_df) == [(1, library.encode("a b"), False)]
    utf8_lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (1, None),
        (2, [1, None, -5, 10**6, *library.encode("ok"), utf8_lead_byte_id]),
    ]
    invalid_df = create_df(spark, "doc_id bigint, given array<int>", rows)
    encoded_df = (
        with_conflicting_columns(invalid_df)
        .withColumn("ids", invalid_df.given)
        .withColumn("text", invalid_df.doc_id)
    )
    assert collect_tuples(pieces.decode(encoded_df, MODEL_PATH)) == [
        (1, ""),
        (2, "ok\ufffd"),
    ]
    assert pieces.encode(documents(spark, []), MODEL_PATH).count() == 0


def test_query_matches_sentencepiece_on_sample_documents(spark, library):
    expected = {
        i: library.encode(text)
        for i, text in read_sample_rows("documents", "doc_id", "text")
    }
    result_df = queries.sentence_pieces(spark, sample_dir("sf0.01"))
    assert sorted(collect_tuples(result_df)) == sorted(
        (i, ids, True, len(ids)) for i, ids in expected.items()
    )
