"""Queries that run each corpus operator on its full table, given a session and a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, sha2, size

from filmstrata.llm import (
    exact_dedup,
    jaccard,
    packing,
    page_diff,
    pieces,
    pii,
    range_join,
    repeats,
    secrets,
    toxicity,
)
from filmstrata.llm.pii_labelers import BASE_KINDS
from filmstrata.llm.spans import listed
from filmstrata.llm.tables import HELD_OUT, read_table, training_labels
from filmstrata.llm.words import resolve_tokenizer_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report password, key and token spans in each document, with counts per base kind."""
    spans_df = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(spans_df, [rule.kind for rule in secrets.BASE_RULES])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII spans in each document, with counts per base kind."""
    return _build_span_report(
        pii.find_pii(read_table(spark, data_dir, "documents")), BASE_KINDS
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, removing site boilerplate."""
    extracted_df = page_diff.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_shared_lines")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many documents share each document's text and which one deduplication keeps."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.85 over four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.near_duplicates(docs, words=4, threshold=0.85)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(spark, data_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        expr(HELD_OUT).alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity >= 0.93; report link counts and components."""
    return range_join.similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's previously seen passages of 100+ bytes and hash the remainder."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count and lossless round-trip flag."""
    encoded_df = pieces.encode(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(PIECE_MODEL)
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents, chunking long ones, into 4,096-token sequences and return their positions."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return spans_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(listed(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        listed(col("spans")).alias("spans"),
    )
