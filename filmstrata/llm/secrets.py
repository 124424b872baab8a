"""Credential detection and masking, using a trigram index to prefilter regex matching.

Each rule's pattern is compiled to a Boolean trigram query and runs only on the candidate documents
returned by the index. Rules with no required trigrams run on every document. No Python code runs
on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_sort, col, concat, when

from filmstrata.llm import trigrams
from filmstrata.llm.frames import nest_row, join_lookup, null_to_empty
from filmstrata.llm.spans import mask_documents, regex_spans


@dataclass(frozen=True)
class Rule:
    """Flags an entire `pattern` match as a secret if `group` has at least `min_length` chars."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# The base rules, plus credentials identified by a fixed prefix.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    Rule("service_token", r"(?:gh[pousr]_|xox[abpr]-|sk_live_)[A-Za-z0-9-]{20,}"),
    Rule(
        "web_token", r"eyJ[A-Za-z0-9_-]{8,512}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    Rule("bearer", r"Bearer [A-Za-z0-9._~+/-]{24,}=*"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return (doc_id, spans) for each row of `docs`, with spans sorted by start, then by rule.

    Each rule finds its leftmost non-overlapping matches in the full text. `index` is a precomputed
    `trigram_index` of these documents; if omitted, it is built on the fly.

    Null text is treated as empty. Each row is matched on its own text, including duplicate rows and
    rows with a null doc_id. Other columns are ignored, and empty input returns an empty result.
    """
    return _with_spans(docs, rules, index).select("row.doc_id", "spans")


def mask_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Replace each span found by `find_secrets` with `[KIND]`, preserving all rows and columns."""
    return mask_documents(_with_spans(docs, rules, index))


def _with_spans(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    doc_id = col("row.doc_id")
    text = null_to_empty("row.text")
    queries = {
        rule: query for rule in rules if (query := trigrams.trigram_query(rule.pattern))
    }
    df = nest_row(docs).withColumn("block", trigrams.posting_block_id(doc_id))
    if queries:
        index = trigrams.trigram_index(docs) if index is None else index
        df = join_lookup(
            df, trigrams.search(index, list(queries.values())), ["block"], "left"
        )

    def match_rule(rule: Rule) -> Column:
        spans = regex_spans(text, rule.kind, rule.pattern, rule.group, rule.min_length)
        if rule not in queries:
            return spans
        candidate_bit = col("candidates")[list(queries).index(rule)].bitwiseAND(
            trigrams.doc_bitmask(doc_id)
        )
        return when(candidate_bit != 0, spans).otherwise(array())

    # The sort is stable, so spans with the same start stay in rule order.
    spans = array_sort(
        concat(*map(match_rule, rules)), lambda a, b: a["start"] - b["start"]
    )
    return df.select("row", spans.alias("spans"))
