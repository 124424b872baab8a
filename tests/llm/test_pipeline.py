from collections import Counter

import pytest

import corpus_pipeline
from filmstrata.llm.queries import PACKING_TOKENIZER
from filmstrata.llm.tables import read_table
from filmstrata.llm.words import resolve_tokenizer_path
from filmstrata.scratch import materialize
from tests.llm import brute_force
from tests.llm.brute_force import secret_spans
from tests.llm.support import documents, read_sample_rows
from tests.support import bag, sample_dir, collect_tuples

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, monkeypatch):
    stage_outputs = []

    def materialize_spy(df):
        stage_outputs.append(materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    packed_rows = corpus_pipeline.run(spark, sample_dir("sf0.01")).collect()
    input_dtypes = read_table(spark, sample_dir("sf0.01"), "documents").dtypes
    assert [df.dtypes for df in stage_outputs[:-1]] == [input_dtypes] * 4
    non_toxic, exact_deduped, near_deduped, masked = (
        dict(collect_tuples(df[["doc_id", "text"]])) for df in stage_outputs[:-1]
    )

    confusion_matrix = Counter(
        (toxic, i in non_toxic)
        for i, toxic in read_sample_rows("labels", "doc_id", "toxic")
    )
    assert (
        confusion_matrix[1, False] > 5 * confusion_matrix[1, True]
        and confusion_matrix[0, True] > 30 * confusion_matrix[0, False]
    )
    max_id_by_text = {
        brute_force.ascii_lower(text): i for i, text in sorted(non_toxic.items())
    }
    assert exact_deduped == {i: non_toxic[i] for i in max_id_by_text.values()}
    components = brute_force.find_near_duplicates(list(exact_deduped.items()), 5, 80)
    assert near_deduped == {
        min_id: exact_deduped[min_id] for _, _, min_id in components
    }
    assert masked.keys() == near_deduped.keys() and not any(
        map(secret_spans, masked.values())
    )
    assert all(
        (masked[i] != text) == bool(secret_spans(text))
        for i, text in near_deduped.items()
    )
    expected_chunks = brute_force.count_subword_tokens(
        masked.items(), resolve_tokenizer_path(PACKING_TOKENIZER), 4096
    )
    assert Counter(row[:5] for row in packed_rows) == expected_chunks


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, name):
    assert STAGES[name](spark, documents(spark, []), sample_dir("sf0.001")).count() == 0


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", []),
        ("exact_dedup", [1, 3, 4, 6]),
        ("near_dedup", [2]),
        ("secret_scan", []),
    ],
)
def test_stage_preserves_schema_and_drops_expected_edge_case_rows(spark, name, dropped):
    rows = [(-1, None), (-2, ""), (-3, "same"), (-4, "SAME"), (None, "same")]
    docs_df = documents(spark, rows + [(-5, "x " * 9999)] * 2)
    result_df = STAGES[name](spark, docs_df, sample_dir("sf0.001"))
    assert result_df.dtypes == docs_df.dtypes
    assert bag(result_df) == Counter(
        row for index, row in enumerate(collect_tuples(docs_df)) if index not in dropped
    )
