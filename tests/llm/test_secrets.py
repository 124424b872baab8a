"""All credentials in this module are fake test data."""

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings, strategies

from filmstrata.llm import queries, secrets, trigrams
from filmstrata.llm.frames import BROADCAST_SETTING
from filmstrata.scratch import materialize
from tests import support
from tests.llm.brute_force import secret_spans
from tests.llm.support import documents, read_sample_rows
from tests.support import sample_dir, collect_tuples

FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "secret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "é😀",
    ],
    *["AKIA", "ABCDEFG1234567", "0123abcd", "x" * 12, "ghp_", "Bearer ", "\ufeff"],
]


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


def test_materialized_index_search_matches_full_scan_on_edge_cases(spark):
    rng = random.Random(1)
    rows = [(7 * n - 700, "".join(rng.choices(FRAGMENTS, k=30))) for n in range(300)]
    rows += [(1, None), (2, ""), (None, "AKIA" + "Z" * 14)]
    rows += [(3, "é token=abcdefghijkl " * 3000)] * 2
    rows += [
        (2**40 + offset, "." * (4090 + offset) + "AKIA" + "Z" * 14)
        for offset in range(8)
    ]
    docs = documents(spark, rows)
    with support.settings(spark, {BROADCAST_SETTING: 0}):
        secrets_df = secrets.find_secrets(
            docs, index=materialize(trigrams.trigram_index(docs))
        )
    actual = Counter(
        (doc_id, tuple(map(tuple, spans))) for doc_id, spans in secrets_df.collect()
    )
    assert actual == Counter((doc_id, secret_spans(text)) for doc_id, text in rows)


def test_secret_scan_reports_every_sample_document(spark):
    expected = []
    for doc_id, text in read_sample_rows("documents", "doc_id", "text"):
        spans = secret_spans(text)
        spans_text = ",".join("%s:%d:%d" % span for span in spans)
        counts = Counter(s[0] for s in spans)
        digest = hashlib.sha256(spans_text.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                digest,
                spans_text,
            )
        )
    assert sorted(
        collect_tuples(queries.secret_scan(spark, sample_dir("sf0.01")))
    ) == sorted(expected)


def test_mask_secrets_replaces_overlapping_spans_once_and_preserves_other_data(spark):
    rows = [
        (1, "😀 token=0123456789abcdef\ufeff AKIA" + "Z" * 14),
        (2, "clean"),
        (None, None),
    ]
    docs = documents(spark, rows).selectExpr("*", "-1L AS n_chars")
    masked_df = secrets.mask_secrets(docs)
    assert masked_df.dtypes == docs.dtypes
    assert set(collect_tuples(masked_df.select("doc_id", "text", "n_chars"))) == {
        (1, "😀 [ASSIGN]\ufeff [ACCESS]", 20),
        (2, "clean", -1),
        (None, None, -1),
    }
    assert secrets.find_secrets(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("pattern", "needed"),
    [
        ("AKIA[A-Z]+", {"aki", "kia"}),
        ("(abc)+x*", {"abc"}),
        ("[0-9]{9}", None),
        ("abc|d", None),
    ],
)
def test_trigram_query_extracts_required_trigrams(pattern, needed):
    query = trigrams.trigram_query(pattern)
    assert (query and query.trigrams()) == needed


@settings(max_examples=150)
@given(data=strategies.data())
def test_trigram_query_has_no_false_negatives(data):
    extra_patterns = [
        r"ab[^c]de(fg)?h",
        r"(foo|ba[rz]+)qux",
        r"\bone[1-3]?(two)*six",
        r"x(yz|)wé.abc",
    ]
    pattern = data.draw(
        strategies.sampled_from([r.pattern for r in secrets.RULES] + extra_patterns)
    )
    text = data.draw(
        strategies.from_regex(re.compile(pattern, re.ASCII), fullmatch=True)
    )
    query = trigrams.trigram_query(pattern)
    assert query is None or matches_query(query, text)


def test_find_secrets_supports_java_regex_syntax(spark):
    matches = {
        r"\p{Lu}key": "Akey",
        r"[a-c&&[^b]]xyz": "cxyz",
        r"[a[0-3]]pin": "2pin",
        r"end\vnext": "end\nnext",
        r"\0101bcd": "Abcd",
        r"(?>code)(?:word)++": "codeword",
    }
    rules = [secrets.Rule(str(n), pattern) for n, pattern in enumerate(matches)]
    secrets_df = secrets.find_secrets(
        documents(spark, enumerate(matches.values())), rules
    )
    expected = {n: [(str(n), 0, len(text))] for n, text in enumerate(matches.values())}
    assert dict(collect_tuples(secrets_df)) == expected
