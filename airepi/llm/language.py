"""Language identification by unigram piece models that sum over all segmentations.

Every language has a probability for each piece of one fixed public vocabulary.
A word's probability in a language is the sum over all ways to write it in
pieces, found by the forward algorithm; a text's is the product over its words.
The probabilities come from expected piece counts (forward-backward) in texts
of known language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airepi.llm.pieces import BREAK, SPACE, Edges, Vocabulary, lattice, load_vocabulary, numbered, word_slices
from airepi.llm.tables import text_slices

#: Words up to this many bytes are worked out together in plain numbers, longer ones in logarithms.
WORD_BYTES = 256

#: Every byte's share of a probability is multiplied by this, so that plain numbers stay within range.
BYTE_SCALE = 8.0

#: Plain numbers below this have lost digits; their words are worked out again in logarithms.
LEAST = 1e-290

#: Bytes of each long word whose pieces are looked up at a time.
WINDOW = 1 << 14

UNKNOWN = "und"


def lower_words(text: bytes) -> list[bytes]:
    """The words of a text in lower case, each behind a space marker."""
    words = text.decode("utf-8", "replace").lower().encode().split()
    return (SPACE + (BREAK + SPACE).join(words)).split(BREAK) if words else []


def scaled_pieces(vocabulary: Vocabulary, probs: np.ndarray) -> np.ndarray:
    """``probs`` (by piece and model), each times ``BYTE_SCALE`` for every byte of the piece."""
    sizes = np.fromiter(map(len, vocabulary.texts), np.int64, len(vocabulary.texts))
    return probs * BYTE_SCALE ** sizes[:, None]


def forward(edges: Edges, first: np.ndarray, size: int, scaled: np.ndarray) -> np.ndarray:
    """Scaled sum over all segmentations up to each position."""
    alpha = np.zeros((size, scaled.shape[1]))
    alpha[first] = 1
    for step in edges.slices():
        more = alpha.take(edges.start[step], axis=0)
        more *= scaled.take(edges.piece[step], axis=0)
        more += alpha.take(edges.end[step], axis=0)
        alpha[edges.end[step]] = more
    return alpha


def least(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The smallest value at any position of each word."""
    return np.minimum.reduceat(values.ravel(), first * (values.size // len(values)))


def windows(
    vocabulary: Vocabulary, words: list[bytes], first: np.ndarray, backwards: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Start, end, piece and word of all pieces that fit into ``words``, ``WINDOW`` bytes of each word at a time."""
    reach = max(map(len, vocabulary.texts))
    offsets = range(0, max(map(len, words)), WINDOW)
    for offset in reversed(offsets) if backwards else offsets:
        own = np.array([i for i, w in enumerate(words) if len(w) > offset])
        begin, end, edges = lattice(vocabulary, [words[i][offset:offset + WINDOW + reach] for i in own])
        part = np.searchsorted(end, edges.start)
        inside = edges.start - begin[part] < WINDOW
        part, shift = own[part[inside]], (first[own] + offset - begin)[part[inside]]
        yield edges.start[inside] + shift, edges.end[inside] + shift, edges.piece[inside], part


def add_paths(sums: np.ndarray, source: np.ndarray, target: np.ndarray, depth: np.ndarray, logs: np.ndarray) -> None:
    """Carry the log ``sums`` of positions along edges with these ``logs``, by the target's ``depth``."""
    order = np.lexsort((target, depth))
    source, target, depth, logs = source[order], target[order], depth[order], logs[order]
    group = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
    step = np.append(np.flatnonzero(np.append(True, np.diff(depth[group]) > 0)), len(group))
    bounds = np.append(group, len(target))
    for a, b in pairwise(step.tolist()):
        low, high, to = bounds[a], bounds[b], target[group[a:b]]
        more = np.logaddexp.reduceat(sums[source[low:high]] + logs[low:high], group[a:b] - low, axis=0)
        sums[to] = np.logaddexp(sums[to], more)


def log_forward(vocabulary: Vocabulary, words: list[bytes], logs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last positions of ``words``, and the log of the sum over all segmentations up to each position."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    last = np.cumsum(sizes + 1) - 1
    first = last - sizes
    sums = np.full((int(last[-1]) + 1, logs.shape[1]), -np.inf)
    sums[first] = 0
    for start, end, piece, word in windows(vocabulary, words, first):
        add_paths(sums, start, end, end - first[word], logs[piece])
    return first, last, sums


def word_scores(vocabulary: Vocabulary, words: list[bytes], scaled: np.ndarray) -> np.ndarray:
    """Log probability of each word under each model of ``scaled_pieces``."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    out, left = np.empty((len(words), scaled.shape[1])), sizes > WORD_BYTES
    short = np.flatnonzero(~left)
    if len(short):
        first, last, edges = lattice(vocabulary, [words[i] for i in short])
        alpha = forward(edges, first, int(last[-1]) + 1, scaled)
        left[short] = least(alpha, first) < LEAST
        out[short] = np.log(np.maximum(alpha[last], LEAST))
    if left.any():
        _, last, sums = log_forward(vocabulary, [words[i] for i in np.flatnonzero(left)], np.log(scaled))
        out[left] = sums[last]
    return out - sizes[:, None] * np.log(BYTE_SCALE)


def expected_pieces(vocabulary: Vocabulary, words: list[bytes], counts: np.ndarray, scaled: np.ndarray) -> np.ndarray:
    """Expected uses of each piece, by group, for words seen ``counts`` (word, group) times."""
    uses = np.zeros((len(vocabulary.texts), counts.shape[1]))

    def add(piece: np.ndarray, share: np.ndarray, seen: np.ndarray) -> None:
        for g in range(counts.shape[1]):
            uses[:, g] += np.bincount(piece, weights=share * seen[:, g], minlength=len(uses))

    left = np.fromiter(map(len, words), np.int64, len(words)) > WORD_BYTES
    short = np.flatnonzero(~left)
    if len(short):
        first, last, edges = lattice(vocabulary, [words[i] for i in short])
        size = int(last[-1]) + 1
        alpha = forward(edges, first, size, scaled)[:, 0]
        beta = np.zeros(size)
        beta[last] = 1
        used = scaled[edges.piece, 0]
        for step in reversed(edges.slices()):
            beta[edges.start[step]] += beta[edges.end[step]] * used[step]
        lost = np.minimum(least(alpha, first), least(beta, first)) < LEAST
        left[short] = lost
        word = np.searchsorted(last, edges.start)
        share = alpha[edges.start] * used * beta[edges.end] / np.maximum(alpha[last], LEAST)[word]
        add(edges.piece, share, np.where(lost[:, None], 0, counts[short])[word])
    if left.any():
        some, seen, logs = [words[i] for i in np.flatnonzero(left)], counts[left], np.log(scaled[:, :1])
        first, last, alpha = log_forward(vocabulary, some, logs)
        beta = np.full_like(alpha, -np.inf)
        beta[last] = 0
        for start, end, piece, word in windows(vocabulary, some, first, backwards=True):
            add_paths(beta, end, start, last[word] - start, logs[piece])
            add(piece, np.exp(alpha[start] + logs[piece] + beta[end] - alpha[last[word]])[:, 0], seen[word])
    return uses


def train(docs: DataFrame, vocabulary: Vocabulary, smoothing: float = 0.1) -> tuple[list[str], np.ndarray]:
    """The languages in ``docs`` and the probability of every piece in each of them."""
    known = docs.where("lang IS NOT NULL")
    langs = sorted(r[0] for r in known.select("lang").distinct().collect())  # a row per language
    if not langs:
        return [], np.zeros((len(vocabulary.texts), 0))
    number = {lang: i for i, lang in enumerate(langs)}
    start = scaled_pieces(vocabulary, np.exp(vocabulary.scores)[:, None])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros((len(vocabulary.texts), len(langs)))
        for rows, texts in text_slices(batches, limit=8 << 20):
            split = [lower_words(t) for t in texts]
            at, words = numbered([w for text in split for w in text])
            if not words:
                continue
            group = np.repeat([number[x] for x in rows.column(0).to_pylist()], [len(t) for t in split])
            seen = np.bincount(at * len(langs) + group, minlength=len(words) * len(langs)).reshape(-1, len(langs))
            done = 0
            for some in word_slices(words):
                uses += expected_pieces(vocabulary, some, seen[done:done + len(some)], start)
                done += len(some)
        piece, group = np.nonzero(uses)
        yield pa.RecordBatch.from_arrays(
            [pa.array(piece), pa.array(group), pa.array(uses[piece, group])], names=["piece", "lang", "n"]
        )

    table = (
        known.select("lang", "text")
        .mapInArrow(run, "piece long, lang long, n double")
        .groupBy("piece", "lang")
        .agg(F.sum("n").alias("n"))
        .toPandas()  # pieces of the vocabulary by language
    )
    uses = np.full((len(vocabulary.texts), len(langs)), smoothing)
    uses[table["piece"], table["lang"]] += table["n"]
    return langs, uses / uses.sum(axis=0)


def identify_languages(docs: DataFrame, training: DataFrame, model_path: str | None = None) -> DataFrame:
    """The most probable language of every document.

    ``training`` has ``text`` and ``lang``; rows without a language are left
    out. Returns ``doc_id``, ``lang_pred`` and ``score``, the language's
    probability among all known ones, taken as equally frequent. A null text and
    one without a letter get ``und`` and 0, as does every text if no language is
    known. Only ``doc_id`` and ``text`` of ``docs`` are read; repeated rows are
    judged one by one.
    """
    vocabulary = load_vocabulary(model_path)
    langs, probs = train(training, vocabulary)
    scaled = scaled_pieces(vocabulary, probs)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, limit=8 << 20):
            lettered = [any(map(str.isalpha, t.decode("utf-8", "replace"))) for t in texts]
            split = [lower_words(t) if ok and langs else [] for t, ok in zip(texts, lettered, strict=True)]
            at, words = numbered([w for text in split for w in text])
            names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            if words:
                by_word = np.concatenate([word_scores(vocabulary, some, scaled) for some in word_slices(words)])
                sizes = np.array([len(t) for t in split])
                judged = np.flatnonzero(sizes)
                sums = np.add.reduceat(by_word[at], (np.cumsum(sizes) - sizes)[judged], axis=0)
                best = sums.argmax(axis=1)
                names[judged] = np.array(langs, dtype=object)[best]
                scores[judged] = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(names, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
