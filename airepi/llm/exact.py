"""Exact duplicates by composable polynomial fingerprints.

A text is reduced to its characters other than white space and cut into
chunks. Each chunk is hashed on its own as a polynomial over its bytes;
``join`` combines the hashes of neighbouring parts by shifting the left one by
the length of the right one, so the parts of a huge document can be hashed
anywhere and in any order. Only texts with equal fingerprints are candidates;
they are then compared chunk by chunk through the chunks' SHA-256 digests, so no
text is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airepi.llm.tables import keyed_rows, stored, text_slices, without_rows

WHITE_SPACE = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 16

# Two primes below 2**31 and a base for each; together a 62-bit fingerprint.
MODULI = np.array([2147483647, 2147483629], dtype=np.uint64)
BASES = (1000003, 1000033)

Part = tuple[int, int, int]


def _powers(base: int, modulus: int, count: int) -> np.ndarray:
    """``base**(count-1) ... base**0`` modulo ``modulus``, by doubling."""
    out = np.ones(1, dtype=np.uint64)
    while len(out) < count:
        shift = np.uint64(pow(base, len(out), modulus))
        out = np.concatenate([out * shift % np.uint64(modulus), out])
    return out[-count:]


POWERS = np.stack(
    [_powers(b, int(m), CHUNK_BYTES) for b, m in zip(BASES, MODULI, strict=True)]
)


def part_hash(chunk: bytes) -> Part:
    """Hash of at most ``CHUNK_BYTES`` bytes: (length, first residue, second residue)."""
    n = len(chunk)
    if not n:
        return 0, 0, 0
    codes = np.frombuffer(chunk, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    # 9-bit codes times 31-bit powers, 2**16 of them: the sum stays below 2**56.
    first, second = (POWERS[:, CHUNK_BYTES - n:] * codes).sum(axis=1) % MODULI
    return n, int(first), int(second)


def join(left: Part, right: Part) -> Part:
    """Hash of two parts standing side by side, from their hashes alone."""
    shifted = (
        (h * pow(b, right[0], int(m)) + r) % int(m)
        for h, r, b, m in zip(left[1:], right[1:], BASES, MODULI, strict=True)
    )
    return (left[0] + right[0], *shifted)


def fingerprint(data: bytes) -> tuple[Part, list[bytes]]:
    """Fingerprint of ``data`` and the SHA-256 digest of each of its chunks."""
    chunks = [data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
    whole = reduce(join, map(part_hash, chunks), (0, 0, 0))
    return whole, [hashlib.sha256(c).digest() for c in chunks]


def _fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches):
        lengths, marks, digests, names = [], [], [], []
        for text in texts:
            data = text.translate(None, WHITE_SPACE)
            (size, first, second), chunks = fingerprint(data)
            lengths.append(size)
            marks.append(first << 31 | second)
            digests.append(chunks)
            names.append(hashlib.sha256(data).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [
                rows.column(0),
                rows.column(1),
                pa.array(marks, pa.int64()),
                pa.array(lengths, pa.int64()),
                pa.array(digests, pa.list_(pa.binary())),
                pa.array(names, pa.string()),
            ],
            names=["doc_id", "n_chars", "fingerprint", "n_bytes", "chunks", "text_sha256"],
        )


def text_fingerprints(docs: DataFrame) -> DataFrame:
    """One row per document: length, fingerprint, chunk digests and SHA-256 of its text."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"), "text"
    ).mapInArrow(
        _fingerprints,
        f"doc_id {kind}, n_chars long, fingerprint long, n_bytes long, "
        "chunks array<binary>, text_sha256 string",
    )


def _groups(prints: DataFrame) -> DataFrame:
    """``exact_duplicates`` from stored fingerprints with a ``row_key``, which is kept."""
    found_twice = prints.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    candidates = prints.join(stored(found_twice, "candidates"), "fingerprint", "left_semi")
    same = ["fingerprint", "n_bytes", "chunks"]
    rank = F.struct((-F.col("n_chars")).alias("rank"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    groups = (
        candidates.groupBy(*same)
        .agg(F.min(rank).alias("best"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(*same, F.col("best.doc_id").alias("keep_id"), F.col("best.row_key").alias("keep_key"), "group_size")
    )
    # Stored tables have a known size: a small one is sent to all tasks, and Spark splits large groups of a large one.
    return prints.join(stored(groups, "equal-texts"), same, "left").select(
        "row_key",
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | (F.col("row_key") == F.col("keep_key"))).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents whose texts are equal but for white space.

    Returns one row per document: ``doc_id``, ``keep_id`` (the member with the
    longest original text, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the reduced text. A null text counts as empty, and empty
    texts form a group like any other. Rows that repeat a ``doc_id`` or have none
    count as members of their own, and one row of a group is kept. An empty table gives an empty result; columns other
    than ``doc_id`` and ``text`` are not read.

    A group's rows are combined before the shuffle, so its size does not
    matter; only groups of two or more are joined back.
    """
    prints = text_fingerprints(docs).withColumn("row_key", F.monotonically_increasing_id())
    return _groups(stored(prints, "fingerprints")).drop("row_key")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of ``exact_duplicates``."""
    keyed = keyed_rows(docs)
    named = keyed.select(F.struct("row_key", "doc.doc_id").alias("doc_id"), "doc.text")
    prints = text_fingerprints(named).select("*", "doc_id.row_key").withColumn("doc_id", F.col("doc_id.doc_id"))
    return without_rows(keyed, _groups(stored(prints, "fingerprints")).where("NOT kept").select("row_key"))
