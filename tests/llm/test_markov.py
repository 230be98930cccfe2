import itertools
import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from text_samples import ODD_TEXTS, documents, prose

from airepi.llm import markov


def small_model():
    rng = np.random.default_rng(4)
    shares = lambda *shape: (x := rng.random(shape)) / x.sum(axis=-1, keepdims=True)
    return markov.Model(shares(3), shares(3, 3), shares(3, 5).T)


def path_chances(model, run):
    """Every sequence of states with its probability together with ``run``."""
    for path in itertools.product(range(3), repeat=len(run)):
        p = model.start[path[0]] * model.emit[run[0], path[0]]
        for t in range(1, len(run)):
            p *= model.move[path[t - 1], path[t]] * model.emit[run[t], path[t]]
        yield path, p


RUNS = [np.array(r, np.int32) for r in ([1, 2, 0, 4], [3], [0, 0, 1, 2, 3, 4], [2, 2])]


def test_forward_recursion_sums_over_all_paths():
    model = small_model()
    want = [math.log10(sum(p for _, p in path_chances(model, run))) for run in RUNS]
    assert markov.sequence_logs(model, RUNS) == pytest.approx(want)


def test_a_long_text_beside_short_ones_needs_little_memory():
    model, long = small_model(), np.tile(np.arange(5, dtype=np.int32), 20_000)
    tracemalloc.start()
    found = markov.sequence_logs(model, [RUNS[0], long] + RUNS[1:2] * 2000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[[0, 1]] == pytest.approx([*markov.sequence_logs(model, RUNS[:1]), *markov.sequence_logs(model, [long])])
    assert peak < 10 << 20  # a table of all would take 800 MB


def test_training_needs_memory_by_words_and_not_by_the_longest_stretch():
    model, runs = small_model(), [np.tile(np.arange(4, dtype=np.int32), 128), *RUNS[1:2] * 5000]
    around = np.full((len(runs), 3), 1 / 3), np.ones((len(runs), 3))
    tracemalloc.start()
    part, _ = markov.expectations(model, runs, np.zeros(len(runs), bool), *around)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert part.emit.sum() == pytest.approx(512 + 5000)
    assert peak < 10 << 20  # a table as long as the longest would take 60 MB


@pytest.mark.parametrize("stretch", [1, 2, 3, 512])
@pytest.mark.parametrize("tokens", [1, 4, 1000])
def test_expectations_weigh_all_paths_however_texts_are_cut(monkeypatch, stretch, tokens):
    monkeypatch.setattr(markov, "STRETCH", stretch)
    monkeypatch.setattr(markov, "STRETCH_TOKENS", tokens)
    model = small_model()
    want, log_probability = [np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))], 0
    for run in RUNS:
        total = sum(p for _, p in path_chances(model, run))
        log_probability += math.log(total)
        for path, p in path_chances(model, run):
            want[0][path[0]] += p / total
            for t, state in enumerate(path):
                want[2][run[t], state] += p / total
                if t:
                    want[1][path[t - 1], state] += p / total
    found, logs = [np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))], 0
    for runs, later in markov.stretches([pa.RecordBatch.from_arrays([pa.array([r.tolist() for r in RUNS], pa.list_(pa.int32()))], ["classes"])]):
        before, after = markov.surroundings(model, runs, later)
        for g in markov.groups(runs, np.arange(len(runs))):
            part, log = markov.expectations(model, runs[g], later[g], before[g], after[g])
            found, logs = [a + b for a, b in zip(found, part, strict=True)], logs + log
    assert logs == pytest.approx(log_probability)
    for got, expected in zip(found, want, strict=True):
        assert got == pytest.approx(expected)


@pytest.mark.parametrize("frequent", [markov.FREQUENT_WORDS, 8])
def test_counts_and_base_score(spark, monkeypatch, frequent):
    monkeypatch.setattr(markov, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(markov, "OWN_CLASSES", 4)
    monkeypatch.setattr(markov, "END_CLASS", 4)
    monkeypatch.setattr(markov, "CLASSES", 5 + markov.SHARED_CLASSES)
    texts = [*ODD_TEXTS, *[prose(i, 30) for i in range(20)], "THE The the unheard-of"]
    rows = markov.score_documents(documents(spark, texts), F.col("doc_id") % 3 != 1, states=2).collect()
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if i % 3 != 1 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base)
        assert r.score < 0


def test_topics_are_learned(spark):
    train = [("sun moon " if i % 2 else "cat dog ") * 40 for i in range(40)]
    texts = [*train, "sun moon " * 20, "cat dog " * 20]
    rows = {r.doc_id: r for r in markov.score_documents(documents(spark, texts), F.col("doc_id") < 40, states=4, least_gain=1e-4).collect()}
    assert all(rows[i].score > 0.7 * rows[i].base_score for i in (40, 41))


def test_no_training_and_empty_table(spark):
    rows = markov.score_documents(documents(spark, ["a b", None]), F.lit(False)).collect()
    assert [(r.n_known, r.train_tokens) for r in rows] == [(0, 0)] * 2
    assert markov.score_documents(documents(spark, []), F.lit(True)).count() == 0
