"""Prepares training text: filters, removes duplicates, mixes sources and encodes pieces.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; its
result is written as Parquet and is the next stage's input. All but the last
keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airepi.llm import encoding, exact, mixing, quality, simhash
from airepi.llm.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules and the perplexity band of their language."""
    return quality.keep_good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in an order in which the sources come at their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's id, ``position`` in the mix and pieces, in the order of the mix.

    Stored rows come back in any order, so the positions are worked out again;
    they depend on the documents' ids and sources alone.
    """
    placed = mixing.mix_sources(docs.select("doc_id", "source", "text")).orderBy("position")
    return encoding.encode_documents(placed.select("doc.doc_id", "position", "doc.text"), carried=["position"])


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("source mixing", mix),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, data_dir)
