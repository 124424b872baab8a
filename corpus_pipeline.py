"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every
stage except the last preserves the input columns. All stages treat null text as empty, ignore
extra columns and return no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from filmstrata.llm import exact_dedup, jaccard, packing, secrets, toxicity
from filmstrata.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from filmstrata.llm.tables import read_table, training_labels
from filmstrata.llm.words import resolve_tokenizer_path
from filmstrata.scratch import materialize
from filmstrata.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a toxicity model trained on the labelled documents in `sf_dir`."""
    training_data = read_table(spark, sf_dir, "documents"), training_labels(
        spark, sf_dir
    )
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(*training_data))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, including identical rows, keeping the largest doc_id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the rows with the smallest doc_id in each cluster.

    Documents are clustered at 80% Jaccard similarity over five-word shingles.
    """
    return jaccard.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential in the text with a placeholder. No rows are dropped."""
    return secrets.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document and pack its chunks into 4,096-token sequences."""
    return packing.pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("tables", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the placed pieces, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
