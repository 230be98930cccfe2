"""Quality rules: repetition, length, and perplexity under a modified Kneser-Ney model.

The model runs over characters, folded into 64 classes, so its n-grams number
at most ``64 ** ORDER`` however large the corpus is, and it can be sent to
every task. Spark counts the n-grams of all documents. Probabilities and
back-off weights are kept in arrays sorted by n-gram hash. Documents whose
perplexity lies outside the band of their language are rejected: text without
structure lies above it, mechanical repetition below.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airepi.llm.tables import keyed_rows, stored, text_slices, without_rows

ORDER = 4
CLASS_BITS = 6
CLASSES = 1 << CLASS_BITS
WINDOW_WORDS = 5
WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"


def _byte_classes() -> np.ndarray:
    """Class of each UTF-8 byte: letters, digits, marks, and the parts of longer characters."""
    classes = np.full(256, 45, dtype=np.int32)
    classes[ord("a"):ord("z") + 1] = np.arange(1, 27)
    classes[ord("A"):ord("Z") + 1] = 27
    classes[ord("0"):ord("9") + 1] = 28
    for i, mark in enumerate(b" \t.,'\"-!?:;()/@=", start=29):
        classes[mark] = i
    classes[ord("\n")] = 0
    classes[0x80:0xC0] = 46 + np.arange(64) % 14
    classes[0xC0:0xE0] = 61
    classes[0xC3] = 60
    classes[0xE0:0xF0] = 62
    classes[0xF0:] = 63
    return classes


BYTE_CLASSES = _byte_classes()


class Level(NamedTuple):
    """N-grams of one length, sorted, with log probabilities; contexts with log back-off weights."""

    keys: np.ndarray
    log_prob: np.ndarray
    contexts: np.ndarray
    log_backoff: np.ndarray


def ngram_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram ending at every byte of ``texts``, and where each text starts.

    A text begins as if after line ends.
    """
    pad = b"\n" * (ORDER - 1)
    data = np.frombuffer(pad + pad.join(texts), dtype=np.uint8)
    classes = BYTE_CLASSES[data]
    keys = np.zeros(max(len(data) - ORDER + 1, 0), dtype=np.int32)
    for i in range(ORDER):
        keys <<= CLASS_BITS
        keys |= classes[i:len(data) - ORDER + 1 + i]
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + ORDER - 1)[:-1]])
    inside = np.ones(len(keys), dtype=bool)
    for i in range(ORDER - 1):  # n-grams that end in the padding between two texts
        inside[starts[1:] - 1 - i] = False
    return keys[inside], np.concatenate([[0], np.cumsum(sizes)])


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES**ORDER, dtype=np.int64)
    for _, texts in text_slices(batches):
        keys, _ = ngram_keys(texts)
        total += np.bincount(keys, minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["ngram", "n"])


def count_ngrams(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted character n-grams of all documents and their counts; at most ``64 ** ORDER``."""
    counts = docs.select("text").mapInArrow(_count, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    keys, n = (table.column(c).to_numpy() for c in ("ngram", "n"))
    order = np.argsort(keys)
    return keys[order], n[order]


def kneser_ney(keys: np.ndarray, counts: np.ndarray) -> list[Level]:
    """An interpolated modified Kneser-Ney model, longest n-grams first.

    The longest n-grams count as seen; a shorter one counts the different
    characters it follows. Each length has discounts for counts of one, two and
    more, from its counts of counts.
    """
    tables = [(keys, counts)]
    for length in range(ORDER - 1, 0, -1):
        tables.append(np.unique(tables[-1][0] & (CLASSES**length - 1), return_counts=True))
    levels: list[Level] = []
    lower_keys, lower = np.zeros(1, dtype=np.int64), np.array([1 / CLASSES])
    for length, (grams, n) in enumerate(reversed(tables), start=1):
        n1, n2, n3, n4 = (max(int((n == k).sum()), 1) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        discounts = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [1, 0.95, 1.9, 2.85])
        discounts[0] = 0
        taken = discounts[np.minimum(n, 3)]
        contexts, at = np.unique(grams >> CLASS_BITS, return_inverse=True)
        total = np.bincount(at, weights=n)
        backoff = np.bincount(at, weights=taken) / total
        suffix = np.searchsorted(lower_keys, grams & (CLASSES ** (length - 1) - 1))
        prob = (n - taken) / total[at] + backoff[at] * lower[suffix]
        levels.insert(0, Level(grams.astype(np.int32), np.log(prob), contexts.astype(np.int32), np.log(backoff)))
        lower_keys, lower = grams, prob
    return levels


def log_probabilities(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """Natural log probability of the last character of each n-gram after the others."""
    out, open_ = np.zeros(len(keys)), np.arange(len(keys))
    for length, level in zip(range(ORDER, 0, -1), levels, strict=True):
        if not len(level.keys):
            continue
        grams = keys[open_] & (CLASSES**length - 1)
        at = np.minimum(np.searchsorted(level.keys, grams), len(level.keys) - 1)
        seen = level.keys[at] == grams
        out[open_[seen]] += level.log_prob[at[seen]]
        open_, contexts = open_[~seen], grams[~seen] >> CLASS_BITS
        at = np.minimum(np.searchsorted(level.contexts, contexts), len(level.contexts) - 1)
        out[open_] += np.where(level.contexts[at] == contexts, level.log_backoff[at], 0)
    out[open_] -= np.log(CLASSES)
    return out


MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], dtype=np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of ``WINDOW_WORDS`` words that occur at least twice."""
    count = len(words) - WINDOW_WORDS + 1
    if count < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(count, dtype=np.uint64)
    for i, factor in enumerate(MIX):
        windows += (ids[i:i + count] ^ (ids[i:i + count] >> np.uint64(29))) * factor
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(windows, twice)
    covered = np.zeros(len(words), dtype=bool)
    for i in range(WINDOW_WORDS):
        covered[i:i + count] |= starts
    return int(covered.sum())


def measures(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words of a text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    letters = text.translate(None, WHITE_SPACE)
    return (
        len(words),
        len(letters.decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measured(docs: DataFrame, levels: list[Level]) -> DataFrame:
    """One row per document: ``doc_id``, ``lang``, its measures, ``n_bytes`` and summed ``log_prob``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            keys, starts = ngram_keys(texts)
            sums = np.concatenate([[0.0], np.cumsum(log_probabilities(levels, keys))])
            columns = zip(*map(measures, texts), strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    rows.column(1),
                    *[pa.array(c, pa.int64()) for c in columns],
                    pa.array(np.diff(starts)),
                    pa.array(sums[starts[1:]] - sums[starts[:-1]]),
                ],
                names=["doc_id", "lang", *MEASURES, "n_bytes", "log_prob"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = ", ".join(f"{name} long" for name in [*MEASURES, "n_bytes"])
    return docs.select("doc_id", F.col("lang").cast("string").alias("lang"), "text").mapInArrow(
        run, f"doc_id {kind}, lang string, {fields}, log_prob double"
    )


def quality_verdicts(
    docs: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    band_width: float = 2.0,
    least_spread: float = 0.02,
    settled_bytes: int = 1000,
) -> DataFrame:
    """Measures and verdict of every document.

    Returns ``doc_id``, the measures, ``base_failed`` (fewer than ``min_words``
    words, or more than ``max_repeat_percent`` of them in repeated windows),
    ``kept``, ``perplexity`` per character and the band of its language:
    ``band_width`` times the quartile distance (at least ``least_spread``) below
    the first and above the third quartile of log perplexity. The perplexity of
    a short text says little, so its distance from the median is scaled by
    ``sqrt(n / (n + settled_bytes))`` for n bytes.

    Null texts count as empty and fail; a null language is a language of its
    own. Repeated rows are judged one by one. An empty table gives an empty
    result.
    """
    rows = stored(measured(docs, kneser_ney(*count_ngrams(docs))), "quality")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).withColumn(
        "level", F.when(F.col("n_bytes") > 0, -F.col("log_prob") / F.col("n_bytes"))
    )
    quartiles = (
        rows.where("NOT base_failed")
        .groupBy(F.col("lang").alias("band_lang"))
        .agg(F.percentile_approx("level", [0.25, 0.5, 0.75], 1000).alias("q"))
    )
    spread = F.greatest(F.col("q")[2] - F.col("q")[0], F.lit(least_spread)) * band_width
    bands = quartiles.select(
        "band_lang", F.col("q")[1].alias("middle"), (F.col("q")[0] - spread).alias("low"), (F.col("q")[2] + spread).alias("high")
    )
    settled = F.sqrt(F.col("n_bytes") / (F.col("n_bytes") + settled_bytes))
    judged = F.col("middle") + (F.col("level") - F.col("middle")) * settled
    return rows.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left").select(
        "doc_id",
        *MEASURES,
        "base_failed",
        (~F.col("base_failed") & F.coalesce(judged.between(F.col("low"), F.col("high")), F.lit(False))).alias("kept"),
        F.exp(judged).alias("perplexity"),
        F.exp("low").alias("lower_band"),
        F.exp("high").alias("upper_band"),
    )


def keep_good_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that ``quality_verdicts`` rejects."""
    keyed = keyed_rows(docs)
    verdicts = quality_verdicts(keyed.select(F.col("row_key").alias("doc_id"), "doc.lang", "doc.text"), **options)
    return without_rows(keyed, verdicts.where("NOT kept").select(F.col("doc_id").alias("row_key")))
