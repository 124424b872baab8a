"""Tests for PII detection and masking. All personal data here is synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np

from filmstrata.llm import pii, queries
from filmstrata.llm.pii_labelers import BASE_KINDS
from tests.llm.support import documents, read_sample_rows
from tests.support import sample_dir, collect_tuples

FRAGMENTS = [
    "a.b",
    "@",
    "x.org",
    ".",
    " ",
    "-",
    "_",
    "é😀",
    "+1",
    "(55)",
    "256",
    "0",
    "1.2",
    "4111",
]
FRAGMENTS += ["4111 1111 1111 1111", "10.0.0.7", "٣"]


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_digits = [
        d if i % 2 == 0 else 2 * d - 9 * (d > 4)
        for i, d in enumerate(digits(text)[::-1])
    ]
    return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 8 <= len(digits(text)) <= 15),
}


def find_reference_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def test_finds_all_base_spans_in_edge_case_rows(spark):
    rng = random.Random(2)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=25))) for n in range(500)]
    rows += [(-1, None), (-2, ""), (None, "a@b.c"), *[(-3, "me@x.org " * 2000)] * 2]
    expected = Counter((doc_id, find_reference_spans(text)) for doc_id, text in rows)
    adversarial_text = "a" * 300_000 + "@ " + "7" * 300_000
    actual = pii.find_pii(documents(spark, [*rows, (-4, adversarial_text)])).collect()
    base_spans = (
        (i, tuple(tuple(s) for s in spans if s.kind in BASE_KINDS))
        for i, spans in actual
    )
    assert Counter(base_spans) == expected + Counter([(-4, ())])


def test_query_finds_no_extra_spans_in_sample_documents(spark):
    expected = []
    for doc_id, text in read_sample_rows("documents", "doc_id", "text"):
        spans = find_reference_spans(text)
        serialized, kind_counts = ",".join(
            "%s:%d:%d" % span for span in spans
        ), Counter(s[0] for s in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (doc_id, *(kind_counts[kind] for kind in BASE_KINDS), digest, serialized)
        )
    assert sorted(
        collect_tuples(queries.personal_data(spark, sample_dir("sf0.01")))
    ) == sorted(expected)


def test_classifier_masks_additional_pii_kinds_without_false_positives(spark):
    pii_cases = {
        "Dear Jane Example, call 555-010-4477.": "Dear [NAME], call [LOCAL_PHONE].",
        "Write to me [at] example [dot] org": "Write to [SPELLED_EMAIL]",
        "born 1980-02-03, SSN 512-34-5678": "born [BIRTH_DATE], SSN [NATIONAL_ID]",
        "lives at 12 Elm Street, +1 (555) 010-4477": "lives at [ADDRESS], [PHONE]",
    }
    non_pii_texts = [
        "order 5550104477",
        "released 1980-02-03",
        "the General Public License",
        "New York",
    ]
    docs_df = documents(spark, enumerate([*pii_cases, *non_pii_texts]))
    masked_df = pii.mask_pii(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    assert [row.text for row in masked_df.orderBy("doc_id").collect()] == [
        *pii_cases.values(),
        *non_pii_texts,
    ]
    assert pii.find_pii(docs_df.limit(0)).count() == 0


def test_estimates_labeler_accuracy_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = np.where(rng.random((20_000, 1)) < 0.35, 1, -1)
    votes = np.where(rng.random((20_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated, _ = pii.estimate_reliability(
        patterns, counts, np.zeros(len(counts), bool)
    )
    np.testing.assert_allclose(estimated, accuracies, atol=0.02)
