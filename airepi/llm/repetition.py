"""Stretches of words that repeat periodically, found through a grammar of the text.

Re-Pair turns pairs of neighbouring words into new symbols, the most frequent
pairs first, and goes on with pairs of symbols until every text is one symbol.
All texts of a slice share the symbols, so a passage that occurs often is looked
at once. Every run crosses the boundary between the halves of exactly one symbol
that holds all of it. So it is enough to search around each symbol's boundary,
to put what is found at all places where the symbol stands, and to keep the
longest of the stretches that lie within one another.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airepi.llm.pieces import numbered
from airepi.llm.tables import text_slices

#: A run repeats its period at least so often, and has at least so many words.
MIN_REPEATS = 4
MIN_WORDS = 6
#: Candidates that are checked at a time.
CANDIDATES = 1 << 21

PRIMES = (2147483647, 2147483629)


class Symbols(NamedTuple):
    """Symbols made in one sweep: where the words of each first stand, and all places where it stands."""

    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    places: np.ndarray
    of_place: np.ndarray


def apart(rank: np.ndarray) -> np.ndarray:
    """Which pairs of neighbours are joined if those of higher rank go first; -1: none.

    Pair i is symbols i and i + 1, so neighbouring pairs exclude each other. Among
    equal neighbours, as in "a a a a", every other one from the left is joined.
    """
    chosen = np.zeros(len(rank), bool)
    open_at = np.flatnonzero(rank >= 0)
    while len(open_at):
        level = rank[open_at]
        first = np.r_[True, (np.diff(open_at) > 1) | (level[1:] != level[:-1])]
        starts = np.flatnonzero(first)
        sizes = np.diff(np.r_[starts, len(level)])
        touches = np.r_[False, np.diff(open_at) == 1, False]
        before = np.where(touches[starts], level[starts - 1], -1)
        after = np.where(touches[starts + sizes], level[(starts + sizes) % len(level)], -1)
        wins = (level[starts] > before) & (level[starts] > after)
        offset = np.arange(len(level)) - np.repeat(starts, sizes)
        taken = open_at[np.repeat(wins, sizes) & (offset % 2 == 0)]
        chosen[taken] = True
        blocked = np.zeros(len(rank) + 2, bool)
        blocked[taken] = blocked[taken + 1] = blocked[taken + 2] = True  # shifted by one
        open_at = open_at[~blocked[open_at + 1]]
    return chosen


def sweeps(words: np.ndarray, texts: np.ndarray) -> Iterator[Symbols]:
    """Re-Pair over all texts at once; ``texts`` numbers the text of each word.

    One sweep goes through the pairs in order of their frequency and replaces
    every occurrence that is left, then counts anew. Pairs that occur once come
    last and make each text one symbol.
    """
    symbol, size, at = words.astype(np.int64), np.ones(len(words), np.int64), np.arange(len(words))
    while True:
        inside = np.flatnonzero(texts[at[:-1]] == texts[at[1:]])
        if not len(inside):
            return
        keys = symbol[inside] * (int(symbol.max()) + 1) + symbol[inside + 1]
        _, pair, count = np.unique(keys, return_inverse=True, return_counts=True)
        scattered = np.random.default_rng(0).permutation(len(count))  # ties in any order keep the tree flat
        rank = np.full(len(symbol), -1)
        rank[inside] = count[pair] * len(count) + scattered[pair]
        chosen = np.flatnonzero(apart(rank[:-1]))
        made, first, of_place = np.unique(rank[chosen], return_index=True, return_inverse=True)
        left = chosen[first]
        middle = at[left] + size[left]
        yield Symbols(at[left], middle, middle + size[left + 1], at[chosen], of_place)
        symbol[chosen] = int(symbol.max()) + 1 + of_place
        size[chosen] += size[chosen + 1]
        kept = np.ones(len(symbol), bool)
        kept[chosen + 1] = False
        symbol, size, at = np.unique(symbol[kept], return_inverse=True)[1], size[kept], at[kept]


class Sameness:
    """Tells how far equal words follow or precede two places, by polynomial hashes of all prefixes."""

    def __init__(self, words: np.ndarray, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.powers, self.sums = [], []
        for prime in PRIMES:
            base, powers = int(rng.integers(1 << 20, prime)), np.ones(1, np.int64)
            while len(powers) <= len(words):
                powers = np.concatenate([powers, powers * pow(base, len(powers), prime) % prime])
            terms = (words + 1) % prime * powers[:len(words)] % prime
            self.powers.append(powers)
            self.sums.append(np.r_[0, np.cumsum(terms) % prime])

    def same(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from ``a`` on equal those from ``b`` on, where a <= b."""
        equal = np.ones(len(a), bool)
        for prime, powers, sums in zip(PRIMES, self.powers, self.sums, strict=True):
            one, two = (sums[x + size] - sums[x] for x in (a, b))
            equal &= (one % prime * powers[b - a] - two) % prime == 0
        return equal

    def reach(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """Number of equal words from ``a`` and ``b`` on, forwards (1) or backwards from before them (-1)."""
        found = np.zeros(len(a), np.int64)
        width = 1 << int(most.max(initial=0)).bit_length()
        while width:
            more = np.flatnonzero(found + width <= most)
            shift = found[more] if step > 0 else -found[more] - width
            equal = self.same(a[more] + shift, b[more] + shift, np.full(len(more), width))
            found[more[equal]] += width
            width >>= 1
        return found


def crossing_runs(made: Symbols, words: np.ndarray, follows: np.ndarray, same: Sameness) -> Iterator[tuple]:
    """Periodic stretches around the boundaries of ``made``: (symbol, start, end, period), the shortest period of each.

    Half of a run's repeats, thus two periods, lie on one side of the boundary.
    ``follows`` numbers the pair of words at each place.
    """
    for sign, room in ((1, made.end - made.middle), (-1, made.middle - made.start)):
        most = np.where(made.end - made.start >= MIN_WORDS, room // (MIN_REPEATS // 2), 0)
        done = np.cumsum(most)
        blocks = np.searchsorted(done, np.arange(CANDIDATES, int(done[-1]) + CANDIDATES, CANDIDATES))
        for i, j in zip(np.r_[0, blocks], np.r_[blocks, len(most)], strict=True):
            at = np.repeat(np.arange(i, j), most[i:j])
            if not len(at):
                continue
            period = np.arange(1, len(at) + 1) - np.repeat(np.cumsum(most[i:j]) - most[i:j], most[i:j])
            last = made.middle[at] - 1
            near = follows[last] == follows[last + sign * period]
            at, period, last = at[near], period[near], last[near]
            left = last if sign > 0 else last - 2 * period + 1
            whole = same.same(left, left + period, period + 1)
            at, period, left = at[whole], period[whole], left[whole]
            before = same.reach(left, left + period, left - made.start[at], -1)
            after = same.reach(left, left + period, made.end[at] - left - period, 1)
            start, end = left - before, left + period + after
            long = end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
            yield at[long], start[long], end[long], period[long]


def find_runs(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """All runs of the texts in ``words``: rows of start, end and period, by start and period."""
    nothing = np.zeros((0, 3), np.int64)
    if len(words) < MIN_WORDS:
        return nothing
    follows = np.unique(words[:-1] * (int(words.max()) + 1) + words[1:], return_inverse=True)[1]
    seed = 0
    same = Sameness(words, seed)
    found = [nothing]
    for made in sweeps(words, texts):
        while True:
            parts = list(crossing_runs(made, words, follows, same))
            if not parts:
                break
            at, start, end, period = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.lexsort([period, end, start, at])
            at, start, end, period = at[order], start[order], end[order], period[order]
            first = np.r_[True, (np.diff(at) != 0) | (np.diff(start) != 0) | (np.diff(end) != 0)][:len(at)]
            at, start, end, period = at[first], start[first], end[first], period[first]
            if all(np.array_equal(words[a:b - p], words[a + p:b]) for a, b, p in zip(start, end, period, strict=True)):
                places = np.argsort(made.of_place, kind="stable")
                upto = np.searchsorted(made.of_place[places], np.arange(len(made.start) + 1))
                times = upto[at + 1] - upto[at]
                which = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times - upto[at], times)
                shift = made.places[places[which]] - np.repeat(made.start[at], times)
                found.append(np.stack([np.repeat(start, times) + shift, np.repeat(end, times) + shift, np.repeat(period, times)], 1))
                break
            seed += 1  # two different stretches had one hash
            same = Sameness(words, seed)
    runs = np.concatenate(found)
    runs = runs[np.lexsort([-runs[:, 1], runs[:, 0], runs[:, 2]])]
    # Within a period, a stretch that ends no later than an earlier one is part of it.
    ends = runs[:, 2] * (len(words) + 1) + runs[:, 1]
    furthest = np.r_[-1, np.maximum.accumulate(ends)[:-1]] if len(ends) else ends
    runs = runs[ends > furthest]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` text of every document.

    Words are what white space separates. A run is a stretch of at least six words
    that repeats its first ``period`` words at least four times, the last time
    perhaps in part, and that can't be extended; ``runs`` gives ``start`` (from 0),
    ``length`` and ``period`` by start, then period. The collapsed text keeps the
    first period of each run, and joins the words with single spaces.

    Null, empty and blank texts have no runs and an empty collapsed text. Repeated
    rows and ids are searched one by one; an empty table gives an empty result;
    columns other than ``doc_id`` and ``text`` are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            split = [text.split() for text in texts]  # of bytes: at the six ASCII white-space characters
            sizes = np.fromiter(map(len, split), np.int64, len(split))
            begin = np.cumsum(sizes) - sizes
            words, _ = numbered([word for text in split for word in text])
            runs = find_runs(words, np.repeat(np.arange(len(split)), sizes))
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 1], -1)
            kept = np.cumsum(change)[:-1] == 0
            text_of = np.searchsorted(begin + sizes, runs[:, 0], side="right")
            collapsed = [
                b" ".join(compress(text, kept[a:a + len(text)]) if a_run else text)
                for text, a, a_run in zip(split, begin, np.bincount(text_of, minlength=len(split)) > 0, strict=True)
            ]
            fields = [runs[:, 0] - begin[text_of], runs[:, 1] - runs[:, 0], runs[:, 2]]
            entries = pa.StructArray.from_arrays(list(map(pa.array, fields)), ["start", "length", "period"])
            offsets = pa.array(np.searchsorted(text_of, np.arange(len(split) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.ListArray.from_arrays(offsets, entries),
                 pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "collapsed"],
            )

    entry = "struct<start: long, length: long, period: long>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, runs array<{entry}>, collapsed string")
