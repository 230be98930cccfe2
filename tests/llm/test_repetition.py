import random

import numpy as np
import pytest
from text_samples import ODD_TEXTS, documents, prose

from airepi.llm import repetition


def runs_by_trying_all(words):
    """Every maximal stretch of every period, the shortest period of each."""
    found = {}
    n = len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def expected(text):
    words = (text or "").encode().split()
    runs = runs_by_trying_all(words)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


def check(spark, texts):
    found = repetition.repeated_runs(documents(spark, texts)).collect()
    assert {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found} == dict(enumerate(map(expected, texts)))


def test_runs_equal_those_found_by_trying_all_periods(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc"[:k], k=n)) for k in (1, 2, 3) for n in (0, 5, 6, 7, 30, 200) for _ in range(8)]
    for _ in range(60):  # periods within periods, cut off anywhere
        part = " ".join(rng.choices("abcdef", k=rng.randint(1, 9)))
        inner = f"{part} " * rng.randint(2, 7) + " ".join(rng.choices("xyz", k=rng.randint(0, 3)))
        words = (f"{inner} " * rng.randint(1, 6)).split()
        texts.append(" ".join(words[rng.randint(0, 3):len(words) - rng.randint(0, 5)]))
    check(spark, texts)


def test_long_and_odd_texts(spark):
    passage = prose(5, 700)
    check(spark, [*ODD_TEXTS[:-1], prose(4, 2000), f"a {passage} b", f"{passage} " * 5 + "end", "x" + " word" * 3000, "ü\n" * 9])
    found = repetition.repeated_runs(documents(spark, [ODD_TEXTS[-1]])).first()
    assert [tuple(r) for r in found.runs] == [(0, 50_000, 1)]
    assert found.collapsed == "word"


def test_sequences_on_which_simple_hashes_fail():
    thue_morse = np.array([bin(i).count("1") % 2 for i in range(1 << 13)])
    assert len(repetition.find_runs(thue_morse, np.zeros(len(thue_morse)))) == 0


def test_texts_do_not_run_into_one_another():
    words, texts = np.zeros(12, np.int64), np.repeat([0, 1, 2], [5, 6, 1])
    assert repetition.find_runs(words, texts).tolist() == [[5, 11, 1]]


@pytest.mark.parametrize("rank, chosen", [([3, 3, 3, 3], [0, 2]), ([1, 2, 3, 2, 1], [0, 2, 4]), ([5, -1, 4, 5], [0, 3]), ([], [])])
def test_pairs_of_higher_rank_are_joined_first(rank, chosen):
    assert np.flatnonzero(repetition.apart(np.array(rank, np.int64))).tolist() == chosen


def test_empty_table(spark):
    assert repetition.repeated_runs(documents(spark, [])).count() == 0
