"""The operators applied to a folder of landed tables; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airepi.llm import (
    encoding,
    exact,
    language,
    markov,
    merges,
    mixing,
    privacy,
    quality,
    repetition,
    search,
    simhash,
    toxicity,
)
from airepi.llm.tables import read_table


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one of its group of equal texts that stays."""
    return exact.exact_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a training order that meets the sources' target weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs).select("doc.doc_id", "source", "block", "release", "deadline", "slot", "position")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures, perplexity and quality verdict."""
    return quality.quality_verdicts(read_table(spark, data_dir, "documents"))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and credentials in every document: counts by kind, spans and a digest."""
    found = privacy.private_spans(read_table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(privacy.span_list("base"), 256).alias("base_sha256"),
        privacy.span_list("spans").alias("spans"),
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as vocabulary piece ids, and whether they restore its text."""
    return encoding.encode_documents(read_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language; a quarter of the documents, by a hash of the id, is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under language models of four fifths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = markov.score_documents(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, judged by its words and by how much it is like each of three kinds of toxic text."""
    docs = read_table(spark, data_dir, "documents")
    found = toxicity.toxic_categories(docs, read_table(spark, data_dir, "labels"), ["toxic"], kinds=3)
    return found.select("doc_id", (F.col("p_toxic") >= 0.5).alias("toxic"), "p_toxic", "p_kind_1", "p_kind_2", "p_kind_3")


def merge_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in byte-pair tokens: their number, and digests of the ids and of the text that they give."""
    encoded = merges.encode_documents(read_table(spark, data_dir, "documents"))
    return merges.decode_documents(encoded).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the longest one, and digests of all and of the text without repeats."""
    found = repetition.repeated_runs(docs)
    rank = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("length")))
    longest = found.select("*", F.array_min(rank).alias("longest"))
    entry = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(entry, lambda line: F.concat(line, F.lit("\n"))), "")
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
