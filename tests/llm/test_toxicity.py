"""The insults in the synthetic corpus are made-up words."""

import random
import zlib

import pytest

from filmstrata.llm import queries, tables, toxicity
from tests.llm.support import documents, random_text, read_sample_rows
from tests.support import create_df, sample_dir, collect_tuples

INSULTS = ["grobnik", "Snarfle", "dunderwump!"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_held_out_precision_and_recall_meet_threshold(spark):
    labels = dict(read_sample_rows("labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, sample_dir("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_positives = held_out.count((1, 1))
    assert true_positives >= 0.8 * (true_positives + held_out.count((1, 0)))
    assert true_positives >= 0.8 * (true_positives + held_out.count((0, 1)))

    train_ids = {
        row.doc_id
        for row in tables.training_labels(spark, sample_dir("sf0.01")).collect()
    }
    assert not any(row.held_out and row.doc_id in train_ids for row in rows)


@pytest.mark.parametrize("width", [1, 2])
def test_edge_case_rows_are_scored_on_full_text(spark, width):
    rng = random.Random(6)
    vocabulary = random_text(rng, 60).split()

    def make_text(num_words, num_insults):
        return " ".join(
            rng.choices(vocabulary, k=num_words) + rng.choices(INSULTS, k=num_insults)
        )

    examples = [(n, make_text(40, 4 * (n % 4 == 0))) for n in range(300)] + [
        (300, None),
        (None, "x"),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (300, 0),
        (1, None),
        (None, 1),
        (0, 0),
    ]
    train_dfs = documents(spark, examples * 2), create_df(spark, LABELS_SCHEMA, labels)
    model = toxicity.fit_toxicity(*train_dfs, width)

    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, make_text(30, 0)),
        *[(4, make_text(100_000, 0))] * 2,
    ]
    docs = documents(
        spark, [*clean_rows, (None, make_text(30, 4)), (5, make_text(100_000, 500))]
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_tuples(filtered_df.select("doc_id", "text")) == clean_rows


def test_model_fit_without_labels_scores_all_documents_as_non_toxic(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    model = toxicity.fit_toxicity(docs, create_df(spark, LABELS_SCHEMA, []))
    assert all(
        score < 0.05 for _, score in toxicity.score_toxicity(docs, model).collect()
    )
