"""Near duplicates by SimHash, searched with the generalised pigeonhole principle.

Two 64-bit fingerprints at a distance of at most ``d`` bits, cut into m parts
with thresholds that add up to ``d - m + 1``, are within the threshold in at
least one part. Bits that vary together are put into one part, and a dynamic
programme gives every part its own threshold (or leaves the part out), so that
the expected number of probes and comparisons is smallest. Fingerprints that
meet in a part are compared in full. No choice of parts or thresholds loses a
link; it only changes the cost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb, exp, lgamma
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airepi.llm.components import connected_components
from airepi.llm.tables import keyed_rows, stored, text_slices, without_rows

BITS = 64
SEED = 42

#: Comparisons that take as long as sending one probe through a shuffle.
PROBE_COST = 400

#: Fingerprints of one bucket that a task compares with each other at a time.
BLOCK_ROWS = 16_384

#: Buckets up to this size are compared by shifting the sorted rows against themselves.
SMALL_BUCKET = 24


class Part(NamedTuple):
    """Bit positions of one part and the distance up to which it is probed (-1: not at all)."""

    bits: tuple[int, ...]
    threshold: int


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Fingerprint of a text: a bit is set if more than half of the shingles' hashes have it.

    A-Z count as a-z; words are separated by ASCII white space. With fewer words
    than a shingle has, the whole sequence is the only shingle; without any, the
    fingerprint is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line, last = b" ".join(words), min(shingle_words, len(words)) - 1
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.array([digest(line[i:j], SEED) for i, j in spans], dtype=np.uint64)
    counts = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 15):
        part = hashes[i:i + (1 << 15), None].view(np.uint8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            marks = np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(marks.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _unpacked(marks: np.ndarray) -> np.ndarray:
    return np.unpackbits(marks.astype(np.int64)[:, None].view(np.uint8), axis=1, bitorder="little")


def bit_statistics(marks: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how often both are set."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = _unpacked(batch.column(0).to_numpy(zero_copy_only=False)).astype(np.float32)
            both += bits.T @ bits
            rows += len(bits)
        i, j = np.indices((BITS, BITS)).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(i, -1)), pa.array(np.append(j, -1)), pa.array(np.append(both.ravel(), rows))],
            names=["i", "j", "n"],
        )

    sums = marks.select("fingerprint").mapInArrow(run, "i long, j long, n double")
    both, rows = np.zeros((BITS, BITS)), 0
    for i, j, n in sums.groupBy("i", "j").agg(F.sum("n")).collect():  # 4097 rows
        if i < 0:
            rows = int(n)
        else:
            both[i, j] = n
    return rows, both


def correlated_groups(both: np.ndarray, rows: int, count: int) -> list[tuple[int, ...]]:
    """The bits in ``count`` groups of nearly equal size, each grown from the most correlated bits."""
    p = np.diag(both) / rows
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    likeness = np.abs(both / rows - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(likeness, 0)
    left, groups = list(range(BITS)), []
    for g in range(count, 0, -1):
        size = len(left) // g
        group = [max(left, key=lambda b: likeness[b, left].sum())]
        while len(group) < size:
            group.append(max((b for b in left if b not in group), key=lambda b: likeness[b, group].sum()))
        left = [b for b in left if b not in group]
        groups.append(tuple(sorted(group)))
    return groups


def chance_within(bits: tuple[int, ...], both: np.ndarray, rows: int, most: int) -> list[float]:
    """Chance that two fingerprints differ in at most 0, 1 ... ``most`` of ``bits``.

    The number of differing bits is taken as beta-binomial with the mean and
    variance that the bit statistics give, so correlated bits count as fewer.
    """
    at, w = np.ix_(bits, bits), len(bits)
    mean = 1 - 2 * np.diag(both)[list(bits)] / rows
    product = 1 - 2 * (np.diag(both)[list(bits), None] + np.diag(both)[None, list(bits)] - 2 * both[at]) / rows
    q = min(max(float((1 - mean**2).mean() / 2), 1e-3), 1 - 1e-3)
    variance = float((product**2 - np.outer(mean, mean) ** 2).sum() / 4)
    rho = min(max((variance / (w * q * (1 - q)) - 1) / max(w - 1, 1), 1e-4), 0.99)
    a, b = q * (1 / rho - 1), (1 - q) * (1 / rho - 1)
    beta = lambda x, y: lgamma(x) + lgamma(y) - lgamma(x + y)
    chances = [comb(w, k) * exp(beta(k + a, w - k + b) - beta(a, b)) for k in range(min(most, w) + 1)]
    return np.cumsum(chances).tolist()


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds, one per part, that add up to ``total`` at the least cost.

    ``costs[i][t + 1]`` is the cost of threshold ``t`` in part i, from -1 on.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t, more in enumerate(options, start=-1):
                if used + t not in step or cost + more < step[used + t][0]:
                    step[used + t] = (cost + more, [*chosen, t])
        best = step
    return best[total]


def plan_parts(rows: int, both: np.ndarray, max_bits: int) -> list[Part]:
    """The cheapest parts and thresholds for ``rows`` fingerprints with these bit statistics."""
    if not rows:
        return []
    plans = []
    for count in range(2, max_bits + 2):
        groups = correlated_groups(both, rows, count)
        costs = []
        for bits in groups:
            near = chance_within(bits, both, rows, min(max_bits, 2))
            probes = np.cumsum([comb(len(bits) // 2, t) for t in range(len(near))])
            costs.append([0.0, *(PROBE_COST * rows * n + rows * rows / 2 * c for n, c in zip(probes, near, strict=True))])
        cost, chosen = allocate(costs, max_bits - count + 1)
        plans.append((cost, [Part(b, t) for b, t in zip(groups, chosen, strict=True) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _probes(parts: list[Part]):
    """Rows that meet: two values within t bits of each other agree once each clears up to t set bits."""
    masks = []
    for number, part in enumerate(parts):
        whole = np.uint64(sum(1 << b for b in part.bits))
        for size in range(part.threshold + 1):
            masks += [(number, whole, np.uint64(sum(1 << b for b in c))) for c in combinations(part.bits, size)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for number, whole, cleared in masks:
                at = np.flatnonzero(marks & cleared == cleared)
                keys = (marks[at] & whole & ~cleared).view(np.int64)
                found = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), number, np.int32)), pa.array(keys), *found.columns],
                    names=["part", "key", "fingerprint", "node"],
                )

    return run


def _flood(marks: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each connected set of ``marks`` as a position and the others it reaches; every pair is compared once at most."""
    left = np.arange(len(marks))
    while len(left):
        root, left = left[0], left[1:]
        front = np.array([root])
        while len(front) and len(left):
            step, front = front[:64], front[64:]
            near = (np.bitwise_count(marks[left, None] ^ marks[None, step]) <= max_bits).any(axis=1)
            found, left = left[near], left[~near]
            if len(found):
                yield root, found
                front = np.concatenate([front, found])


def _verify(max_bits: int):
    """Links between fingerprints of one bucket; rows come sorted by bucket."""

    def links(table: pa.Table) -> pa.RecordBatch:
        keys = np.stack([table.column(c).to_numpy().astype(np.int64) for c in ("part", "key", "i", "j")])
        marks = table.column("fingerprint").to_numpy().astype(np.int64).view(np.uint64)
        first = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        sizes = np.diff(np.append(first, len(marks)))
        pairs = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        end = np.repeat(np.where(sizes <= SMALL_BUCKET, first + sizes, 0), sizes)
        at = np.arange(len(marks))
        for shift in range(1, SMALL_BUCKET):
            at = at[at + shift < end[at]]
            near = at[np.bitwise_count(marks[at] ^ marks[at + shift]) <= max_bits]
            pairs.append((near, near + shift))
        for start, size in zip(first[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET], strict=True):
            for root, found in _flood(marks[start:start + size], max_bits):
                pairs.append((np.full(len(found), start + root), start + found))
        a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
        nodes = table.column("node").combine_chunks()
        return pa.RecordBatch.from_arrays([nodes.take(pa.array(a)), nodes.take(pa.array(b))], names=["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            # All but the last bucket are complete and need not be kept.
            keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in range(4)])
            cut = int(np.append(0, np.flatnonzero((keys != keys[:, -1:]).any(axis=0)) + 1)[-1])
            if cut:
                yield links(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif held and any(held[-1].column(c)[-1] != batch.column(c)[0] for c in range(4)):
                yield links(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def fingerprint_links(marks: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the rows of ``marks`` (``fingerprint``, ``node``) at most ``max_bits`` apart.

    Fingerprints must be distinct. Within a bucket only links that join
    something new are returned, never all pairs. A bucket of more than
    ``BLOCK_ROWS`` fingerprints is cut into blocks, and every pair of blocks is
    compared by a task of its own.
    """
    parts = plan_parts(*bit_statistics(marks), max_bits)
    kind = marks.schema["node"].dataType.simpleString()
    probes = marks.select("fingerprint", "node").mapInArrow(
        _probes(parts), f"part int, key long, fingerprint long, node {kind}"
    )
    large = probes.groupBy("part", "key").count().where(F.col("count") > BLOCK_ROWS)
    cuts = large.select("part", "key", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("cuts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("cuts")).cast("int")
    cells = F.when(F.col("cuts").isNull(), F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.col("cuts") - 1),
            lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")),
        )
    )
    bucket = ["part", "key", "i", "j"]
    return (
        probes.join(cuts, ["part", "key"], "left")
        .select("part", "key", F.explode(cells).alias("cell"), "fingerprint", "node")
        .select("part", "key", "cell.i", "cell.j", "fingerprint", "node")
        .repartition(*bucket)
        .sortWithinPartitions(*bucket)
        .mapInArrow(_verify(max_bits), f"a {kind}, b {kind}")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Groups of documents connected by fingerprints at most ``max_bits`` bits apart.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` that can be reached over links.
    Null and empty texts have the fingerprint zero and are linked like any
    other. Copies are reduced to one fingerprint before the search. Rows that
    repeat a ``doc_id`` keep their own rows. An empty table gives an empty
    result; columns other than ``doc_id`` and ``text`` are not read.
    """
    marks = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash-distinct")
    members = connected_components(fingerprint_links(distinct, max_bits))
    found = distinct.join(members, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marks.join(found, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row, that of the smallest id, of each group of near duplicates."""
    keyed = keyed_rows(docs)
    groups = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "doc.text"), shingle_words, max_bits)
    ids = keyed.select("row_key", "doc.doc_id")
    kept = (
        groups.select(F.col("doc_id").alias("row_key"), "component_id")
        .join(ids, "row_key")
        .groupBy("component_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("best"))
        .select("best.row_key")
    )
    return without_rows(keyed, ids.select("row_key").join(kept, "row_key", "left_anti"))
