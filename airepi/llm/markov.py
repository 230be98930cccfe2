"""A hidden Markov language model over words, trained by Baum-Welch and scored exactly.

States emit word classes: each of the most frequent words is a class, the others
share classes by their last letters, and a word's share of its class does not
depend on the state. So the recursions run over a vocabulary of bounded size,
and the probability of every word, however rare, comes from its count in the
whole corpus, fetched by a join for the words that are not frequent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airepi.llm.pieces import numbered
from airepi.llm.tables import stored, text_slices

#: Words with a class of their own, and classes shared by the others.
OWN_CLASSES = 1 << 14
SHARED_CLASSES = 251
END_CLASS = OWN_CLASSES
CLASSES = OWN_CLASSES + 1 + SHARED_CLASSES

#: Words whose counts are sent to every task (12 bytes each).
FREQUENT_WORDS = 1 << 18

#: Most uses of a class that are assumed beforehand, so that rare words do not tell states apart.
PRIOR_USES = 4.0

#: Training works on stretches of a text side by side; what lies around each is carried into it.
STRETCH = 512
STRETCH_TOKENS = 1 << 18

#: Steps after which products of probabilities are scaled again, long before they could underflow.
RESCALE = 8


class Frequent(NamedTuple):
    """Hashes of the frequent words in order, with their counts and classes."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray


class Model(NamedTuple):
    """First-state probabilities, transitions, and emissions by class."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def shared_classes(words: list[bytes]) -> np.ndarray:
    """Class of each word by its last two bytes."""
    ends = (int.from_bytes(w[-2:], "big") % SHARED_CLASSES for w in words)
    return np.fromiter(ends, np.int64, len(words)) + END_CLASS + 1


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash), ``class`` (the shared one) and ``n`` of every distinct word."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches, limit=8 << 20):
            at, words = numbered([w for text in texts for w in text.lower().split()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(word_hashes(words)), pa.array(shared_classes(words)), pa.array(np.bincount(at, minlength=len(words)))],
                names=["word", "class", "n"],
            )

    return (
        docs.select("text").mapInArrow(run, "word long, class long, n long").groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n"))
    )


def frequent_words(counts: DataFrame) -> Frequent:
    """The most frequent words, ``FREQUENT_WORDS`` at most; up to ``OWN_CLASSES`` get classes of their own.

    Counts are compared by steps of about one per cent; words of the step that would go
    beyond the limit are left to the join.
    """
    step = F.floor(64 * F.log2("n"))
    sizes = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()  # a few thousand rows at most
    sums = np.cumsum([r["count"] for r in sizes])
    fit = [r["step"] for r, total in zip(sizes, sums, strict=True) if total <= FREQUENT_WORDS]
    top = counts.where(step >= F.lit(fit[-1] if fit else 1 << 20)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    classes = np.where(np.arange(len(top)) < OWN_CLASSES, np.arange(len(top)), top["class"])
    order = np.argsort(top["word"].to_numpy())
    return Frequent(*(x[order] for x in (top["word"].to_numpy(), top["n"].to_numpy(), classes.astype(np.int64))))


def encoded(docs: DataFrame, frequent: Frequent, ends: int, class_logs: np.ndarray) -> DataFrame:
    """Every document's classes and what is known of its words without a join.

    ``count_log`` sums ``log10(count + 0.5)`` of frequent words and the end,
    ``share_log`` the logs of their shares of shared classes; for the words in
    ``rare`` the count's part is missing in both.
    """
    count_logs = np.log10(np.append(frequent.counts, ends) + 0.5)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        for rows, texts in text_slices(batches, limit=8 << 20):
            split = [t.lower().split() for t in texts]
            at, words = numbered([w for text in split for w in text])
            hashes = word_hashes(words)
            place = np.minimum(np.searchsorted(frequent.words, hashes), max(len(frequent.words) - 1, 0))
            known = frequent.words[place] == hashes if len(frequent.words) else np.zeros(len(words), bool)
            classes = shared_classes(words)
            classes[known] = frequent.classes[place[known]]
            logs = np.where(known, count_logs[place], 0.0)
            shares = np.where(classes > END_CLASS, logs - class_logs[classes], 0.0)

            sizes = np.fromiter(map(len, split), np.int64, len(split))
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values[at])])[bounds])
            rare = ~known[at]
            with_end = np.insert(classes[at], bounds[1:], END_CLASS).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row + np.arange(len(texts))),
                    rows.column(0),
                    rows.column(1),
                    pa.array(sizes + 1),
                    pa.array(total(known.astype(np.int64)) + int(ends > 0)),
                    pa.array(total(logs) + count_logs[-1]),
                    pa.array(total(shares)),
                    pa.ListArray.from_arrays(pa.array(bounds + np.arange(len(bounds)), pa.int32()), pa.array(with_end)),
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(rare)])[bounds], pa.int32()), pa.array(hashes[at[rare]])
                    ),
                ],
                names=["row", "doc_id", "learns", "n_tokens", "n_known", "count_log", "share_log", "classes", "rare"],
            )
            row += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "learns", "text").mapInArrow(
        run,
        f"row long, doc_id {kind}, learns boolean, n_tokens long, n_known long, count_log double, "
        "share_log double, classes array<int>, rare array<long>",
    )


def first_model(class_counts: np.ndarray, states: int) -> Model:
    """A model whose lasting states prefer different words, at random but always alike."""
    random = np.random.default_rng(7)
    emit = (class_counts[:, None] + 0.01) * random.gamma(1.0, size=(len(class_counts), states))
    move = np.eye(states) * 9 * states + random.uniform(0.5, 1.5, (states, states))
    return Model(np.full(states, 1 / states), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def by_step(runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The classes of ``runs`` step by step, longest run first; that order, and where each step begins."""
    sizes = np.fromiter(map(len, runs), np.int64, len(runs))
    order = np.argsort(-sizes, kind="stable")
    active = len(runs) - np.searchsorted(np.sort(sizes), np.arange(int(sizes.max())), side="right")
    edges = np.concatenate([[0], np.cumsum(active)])
    place = np.empty(len(runs), np.int64)
    place[order] = np.arange(len(runs))
    step = np.arange(edges[-1]) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    classes = np.empty(edges[-1], np.int64)
    classes[edges[step] + np.repeat(place, sizes)] = np.concatenate(runs)
    return classes, order, edges


def transfers(model: Model, runs: list[np.ndarray], later: np.ndarray) -> np.ndarray:
    """For each stretch, how probable it is with each last state (columns) after each state before it (rows), up to a factor."""
    classes, order, edges = by_step(runs)
    states = len(model.move)
    a = np.where(later[order, None, None], model.move, model.start) * model.emit.take(classes[:edges[1]], axis=0)[:, None]
    for t, (start, end) in enumerate(pairwise(edges.tolist())):
        k = end - start
        if t:
            step = (a[:k].reshape(-1, states) @ model.move).reshape(k, states, states)
            np.multiply(step, model.emit.take(classes[start:end], axis=0)[:, None], out=a[:k])
        if t % RESCALE == 0:
            a[:k] /= a[:k].sum(axis=(1, 2), keepdims=True)
    result = np.empty_like(a)
    result[order] = a
    return result


def surroundings(model: Model, runs: list[np.ndarray], later: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The states before each stretch given all words up to it, and the weights that all words after it give its last states."""
    states = len(model.move)
    before, after = np.full((len(runs), states), 1 / states), np.ones((len(runs), states))
    cut = np.flatnonzero(later | np.append(later[1:], False))
    through = np.concatenate([transfers(model, [runs[i] for i in cut[g]], later[cut[g]]) for g in groups(runs, cut)] or [before])
    for i, m in zip(cut.tolist(), through, strict=False):
        if i + 1 < len(runs) and later[i + 1]:
            ahead = before[i] @ m
            before[i + 1] = ahead / ahead.sum()
    for i, m in zip(reversed(cut.tolist()), through[::-1], strict=False):
        if later[i]:
            back = m @ after[i]
            after[i - 1] = back / (before[i] @ back)
    return before, after


def groups(runs: list[np.ndarray], chosen: np.ndarray) -> list[slice]:
    """Slices of ``chosen`` stretches with about ``STRETCH_TOKENS`` words each."""
    sizes = np.fromiter((len(runs[i]) for i in chosen), np.int64, len(chosen))
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // STRETCH_TOKENS, prepend=0)).tolist()
    return [slice(a, b) for a, b in pairwise(sorted({0, *edges, len(chosen)}))]


def expectations(
    model: Model, runs: list[np.ndarray], later: np.ndarray, before: np.ndarray, after: np.ndarray
) -> tuple[Model, float]:
    """Expected first states, transitions and emissions in stretches with these ``surroundings``, and their log probability."""
    classes, order, edges = by_step(runs)
    steps = list(pairwise(edges.tolist()))
    later, before, ones = later[order], before[order], np.ones(len(model.move))
    emit = model.emit.take(classes, axis=0)
    alpha, scale = np.empty_like(emit), np.empty(len(emit))
    last = 0
    for start, end in steps:
        a = alpha[start:end]
        if start:
            np.matmul(alpha[last:last + end - start], model.move, out=a)
        else:
            a[:] = np.where(later[:, None], before @ model.move, model.start)
        a *= emit[start:end]
        np.matmul(a, ones, out=scale[start:end])
        a /= scale[start:end, None]
        last = start
    emit /= scale[:, None]
    beta, moves, back = after[order], np.zeros_like(model.move), np.ascontiguousarray(model.move.T)
    for t in range(len(steps) - 1, -1, -1):
        start, end = steps[t]
        k = end - start
        ahead = emit[start:end]
        ahead *= beta[:k]
        alpha[start:end] *= beta[:k]
        if t:
            last = steps[t - 1][0]
            moves += alpha[last:last + k].T @ ahead
            np.matmul(ahead, back, out=beta[:k])
    moves += before[later].T @ ahead[later]
    emits = np.stack([np.bincount(classes, weights=s, minlength=len(model.emit)) for s in alpha.T], axis=1)
    return Model(alpha[:len(runs)][~later].sum(axis=0), moves * model.move, emits), float(np.log(scale).sum())


def stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Class sequences cut into stretches, some whole texts at a time; and which are not at a text's start."""
    runs, later, size = [], [], 0
    for batch in batches:
        values, offsets = batch.column(0).flatten().to_numpy(), batch.column(0).offsets.to_numpy()
        offsets = offsets - offsets[0]
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            for i in range(a, b, STRETCH):
                runs.append(values[i:min(i + STRETCH, b)])
                later.append(i > a)
            size += b - a
            if size >= STRETCH_TOKENS:
                yield runs, np.array(later)
                runs, later, size = [], [], 0
    if runs:
        yield runs, np.array(later)


def baum_welch(sequences: DataFrame, model: Model) -> tuple[Model, float]:
    """One round of re-estimation over all ``sequences`` (a column of class arrays), and their log probability before it."""
    states = len(model.move)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES + states + 2, states))
        for runs, later in stretches(batches):
            before, after = surroundings(model, runs, later)
            for g in groups(runs, np.arange(len(runs))):
                part, log_probability = expectations(model, runs[g], later[g], before[g], after[g])
                total[:-1] += np.concatenate([part.emit, part.move, part.start[None]])
                total[-1, 0] += log_probability
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *[pa.array(total[used, k]) for k in range(states)]], names=["at", *[f"s{k}" for k in range(states)]]
        )

    fields = [f"s{k}" for k in range(states)]
    sums = (
        sequences.mapInArrow(run, "at long, " + ", ".join(f"{f} double" for f in fields))
        .groupBy("at")
        .agg(*[F.sum(f).alias(f) for f in fields])
        .toPandas()  # a row per class and state
    )
    total = np.zeros((CLASSES + states + 2, states))
    total[sums["at"]] = sums[fields]
    emit, move, start = np.split(total[:-1] + 1e-6, [CLASSES, CLASSES + states])
    # Some more uses of every class, spread over the states as all words are.
    more = np.minimum(emit.sum(axis=1), PRIOR_USES)
    more[END_CLASS:] += 0.5
    emit += more[:, None] * emit.sum(axis=0) / emit.sum()
    return Model(start[0] / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0)), float(total[-1, 0])


def trained(sequences: DataFrame, model: Model, least_gain: float) -> Model:
    """``model`` re-estimated until a round raises the log probability by less than the share ``least_gain``."""
    last = -np.inf
    while True:
        better, log_probability = baum_welch(sequences, model)
        if log_probability - last <= least_gain * abs(log_probability):
            return better
        model, last = better, log_probability


def sequence_logs(model: Model, runs: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each class sequence, by the scaled forward recursion.

    All sequences take a step together, the longest first, so those that have ended
    drop out at the back; one very long text needs no more memory than its classes.
    """
    sizes = np.fromiter(map(len, runs), np.int64, len(runs))
    order = np.argsort(-sizes, kind="stable")
    classes, begin = np.concatenate(runs), (np.cumsum(sizes) - sizes)[order]
    active = len(runs) - np.searchsorted(np.sort(sizes), np.arange(int(sizes.max())), side="right")
    out, a = np.zeros(len(runs)), np.repeat(model.start[None], len(runs), axis=0)
    ones = np.ones(len(model.move))
    for t, k in enumerate(active):
        a = (a[:k] @ model.move if t else a) * model.emit.take(classes[begin[:k] + t], axis=0)
        scale = a @ ones
        a /= scale[:, None]
        out[:k] += np.log10(scale)
    result = np.empty(len(runs))
    result[order] = out
    return result


def _scores(model: Model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2048):
                some = batch.slice(start, 2048)
                values, offsets = some.column(1).flatten().to_numpy(), some.column(1).offsets.to_numpy()
                runs = np.split(values, (offsets - offsets[0])[1:-1])
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(sequence_logs(model, runs))], names=["row", "model_log"])

    return run


def score_documents(docs: DataFrame, learns: Column, states: int = 8, least_gain: float = 0.01) -> DataFrame:
    """Scores of every document under a model of the documents for which ``learns`` is true.

    Tokens are the words, A-Z taken as a-z, and one end. Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens that training has), ``train_tokens``,
    ``base_score`` (log10 probability under smoothed word frequencies) and
    ``score`` (log10 probability under the hidden Markov model). A null or empty
    text is the end alone. Training ends when a round raises the log probability
    by less than the share ``least_gain``. Rows that repeat a ``doc_id`` are scored one by one.
    Without training documents all words are equally unknown; an empty table
    gives an empty result.
    """
    docs = docs.select("doc_id", F.coalesce(learns, F.lit(False)).alias("learns"), "text")
    counts = stored(count_words(docs.where("learns")), "words")
    ends = docs.where("learns").count()
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    train_tokens, distinct = totals[0] + ends, totals[1] + int(ends > 0)
    frequent = frequent_words(counts)

    # What shared classes hold: all their words less those with classes of their own.
    own = frequent.classes < OWN_CLASSES
    named = docs.sparkSession.createDataFrame(pd.DataFrame({"word": frequent.words[own]}), "word long")
    shared = counts.join(named, "word", "left_anti")
    class_counts, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for number, n, words in shared.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        class_counts[number], class_words[number] = n, words
    class_logs = np.log10(class_counts + 0.5 * (class_words + 1))
    class_counts[frequent.classes[own]] = frequent.counts[own]
    class_counts[END_CLASS] = ends

    rows = stored(encoded(docs, frequent, ends, class_logs), "classes")
    model = first_model(class_counts, states)
    if ends:
        model = trained(rows.where("learns").select("classes"), model, least_gain)

    rare = (
        rows.select("row", F.explode("rare").alias("word"))
        .join(counts.select("word", "n"), "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log"), F.count("n").alias("rare_known"))
    )
    scored = rows.select("row", "classes").mapInArrow(_scores(model), "row long, model_log double")
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    spread = float(np.log10(train_tokens + 0.5 * (distinct + 1)))
    return (
        rows.drop("classes", "rare")
        .join(scored, "row")
        .join(rare, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (F.col("count_log") + rare_log - F.col("n_tokens") * spread).alias("base_score"),
            (F.col("model_log") + F.col("share_log") + rare_log).alias("score"),
        )
    )
