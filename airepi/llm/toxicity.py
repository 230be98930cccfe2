"""Toxicity by a chain of linear classifiers.

Categories are predicted one after another. Each model sees which telling words
a text has, and the probabilities of the categories before it. For training
these come from models that have not seen the row (out-of-fold), as they will
be for new texts. The last category is the verdict. Where labels name no kinds
of toxic text, they are found as groups of labelled texts that share telling
words, and come first in the chain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airepi.llm.pieces import numbered
from airepi.llm.tables import stored, text_slices

#: Words are hashed into this many groups.
WORD_GROUPS = 1 << 18

#: Lengths in bytes of the beginnings that count besides the word itself.
BEGINNINGS = (4, 5)

PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)

def word_groups(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash groups of every word and its beginnings, without case and punctuation, and their number by text.

    The first bytes of a word stand for its other forms.
    """
    split = [t.translate(PUNCTUATION).lower().split() for t in texts]
    at, words = numbered([w for text in split for w in text])
    forms = [words, *([w[:n] + b"*" for w in words] for n in BEGINNINGS)]
    groups = np.stack([np.fromiter(map(xxhash.xxh32_intdigest, f), np.int64, len(f)) for f in forms], axis=1) % WORD_GROUPS
    return groups[at].ravel(), np.fromiter(map(len, split), np.int64, len(split)) * len(forms)


def with_words(labelled: DataFrame, categories: Sequence[str]) -> DataFrame:
    """``row``, the 0/1 ``categories`` and the distinct word ``groups`` of every labelled text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            groups, sizes = word_groups(texts)
            own = [np.unique(g) for g in np.split(groups, np.cumsum(sizes)[:-1])]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], pa.array(own, pa.list_(pa.int64()))], names=[*rows.schema.names[:-1], "groups"]
            )

    fields = ", ".join(f"{c} int" for c in categories)
    return labelled.select("row", *[F.col(c).cast("int").alias(c) for c in categories], "text").mapInArrow(
        run, f"row long, {fields}, groups array<long>"
    )


def telling_groups(rows: DataFrame, categories: Sequence[str], count: int) -> np.ndarray:
    """The ``count`` word groups that differ most between members and others of any category (chi-squared)."""
    sums = [F.sum(c).alias(c) for c in categories]
    totals = rows.agg(F.count("*").alias("n"), *sums).first()
    seen = rows.select(*categories, F.explode("groups").alias("group")).groupBy("group").agg(F.count("*").alias("n"), *sums)
    n, score = float(totals["n"]), F.lit(0.0)
    for c in categories:
        members = float(totals[c] or 0)
        if 0 < members < n:
            gap = F.col(c) * n - F.col("n") * members
            score = F.greatest(score, gap * gap / (F.col("n") * (n - F.col("n") + 1) * members * (n - members)))
    return np.array(sorted(r[0] for r in seen.orderBy(score.desc(), "group").limit(count).collect()), dtype=np.int64)


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(12):
        p = predict(x, weights)
        slope = x.T @ (p - y) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1])
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def predict(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def fit_chain(x: np.ndarray, labels: np.ndarray, folds: int = 5) -> list[np.ndarray]:
    """One model per column of ``labels``; each has an input more than the one before."""
    fold = np.arange(len(x)) % folds
    models = []
    for y in labels.T:
        models.append(fit_linear(x, y))
        unseen = np.zeros(len(x))
        for k in range(folds):
            unseen[fold == k] = predict(x[fold == k], fit_linear(x[fold != k], y[fold != k]))
        x = np.column_stack([x, unseen])
    return models


def predict_chain(x: np.ndarray, models: list[np.ndarray]) -> np.ndarray:
    """Probabilities of all categories, each model fed with the ones before."""
    for weights in models:
        x = np.column_stack([x, predict(x, weights)])
    return x[:, x.shape[1] - len(models):]


def find_kinds(x: np.ndarray, member: np.ndarray, count: int, rounds: int = 50) -> np.ndarray:
    """A 0/1 column for each of ``count`` kinds into which the rows of ``x`` in ``member`` fall, by the words they share.

    Words weigh by how much more frequent they are in members than in others.
    The kinds start from the most different rows and end when no row changes its kind.
    """
    kinds = np.zeros((len(x), count))
    if not member.any() or not count:
        return kinds
    excess = np.maximum(x[member].mean(axis=0) - x[~member].mean(axis=0) if (~member).any() else x.mean(axis=0), 0)
    rows = x[member] * np.sqrt(excess)
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
    centres = rows[[rows.sum(axis=0).dot(rows.T).argmax()]]
    for _ in range(count - 1):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    own = np.full(len(rows), -1)
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        if (nearest == own).all():
            break
        own = nearest
        for k in np.unique(own):
            centres[k] = rows[own == k].sum(axis=0)
            centres[k] /= max(np.linalg.norm(centres[k]), 1e-12)
    kinds[np.flatnonzero(member), own] = 1
    return kinds


def inputs(groups: Iterable[np.ndarray], telling: np.ndarray) -> np.ndarray:
    """A constant and, for each telling group, whether the text has it."""
    groups = list(groups)
    x = np.zeros((len(groups), 1 + len(telling)))
    x[:, 0] = 1
    for i, own in enumerate(groups):
        at = np.minimum(np.searchsorted(telling, own), max(len(telling) - 1, 0))
        if len(telling):
            x[i, 1 + at[telling[at] == own]] = 1
    return x


def train(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], kinds: int, training_rows: int, words: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Telling word groups and the chain's models from at most ``training_rows`` labelled documents."""
    ready = labels.dropna(subset=["doc_id", categories[-1]]).select("doc_id", *categories)
    chosen = ready.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    # No more than ``training_rows`` small rows, so texts need not be shuffled.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = stored(with_words(labelled.withColumn("row", F.xxhash64("doc_id")), categories), "labelled")
    telling = telling_groups(rows, categories, words)
    if not len(telling):
        return telling, []
    table = rows.select(
        "row", *categories, F.array_intersect("groups", F.array(*[F.lit(int(g)) for g in telling])).alias("groups")
    ).toPandas().sort_values("row")
    x, known = inputs(table["groups"], telling), table[list(categories)].fillna(0).to_numpy(float)
    return telling, fit_chain(x, np.column_stack([find_kinds(x, known[:, -1] == 1, kinds), known]))


def toxic_categories(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    kinds: int = 0,
    training_rows: int = 20_000,
    words: int = 256,
) -> DataFrame:
    """``doc_id`` and the probability of each category for every document.

    ``labels`` has ``doc_id`` and a 0/1 column per category, in the order of the
    chain; the last one is the verdict, and rests on the others. Before them come
    as many ``kinds`` of the last category as are asked for, found in the labelled
    texts and returned as ``p_kind_1`` and so on. The models are fitted on at most ``training_rows`` labelled
    documents, chosen by a hash of the id, and look at the ``words`` most
    telling word groups. Rows without an id or without the last label are not
    used; other missing labels count as 0. A null text has no words. Without
    labelled documents all probabilities are 0. Repeated rows are judged one by
    one; an empty table gives an empty result.
    """
    telling, models = train(docs, labels, categories, kinds, training_rows, words)
    names = [*[f"p_kind_{i + 1}" for i in range(kinds)], *[f"p_{c}" for c in categories]]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(WORD_GROUPS, -1)
        place[telling] = np.arange(len(telling)) + 1
        for rows, texts in text_slices(batches):
            groups, sizes = word_groups(texts)
            text, at = np.repeat(np.arange(len(texts)), sizes), place[groups]
            x = np.zeros((len(texts), 1 + len(telling)))
            x[:, 0] = 1
            x[text[at > 0], at[at > 0]] = 1
            p = predict_chain(x, models) if models else np.zeros((len(texts), len(names)))
            yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, p.T.copy())], names=["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = ", ".join(f"{n} double" for n in names)
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {fields}")
