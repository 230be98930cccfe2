import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from text_samples import ODD_TEXTS, documents, prose

from airepi.llm import components, simhash


def plain_simhash(text):
    """The fingerprint bit by bit."""
    words = (text or "").encode().lower().split()
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)] if n else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(nodes, linked):
    """Smallest node that each can reach, by following links until nothing changes."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def near_texts():
    base = prose(1, 400).split()
    copies = [" ".join([*base[:i], "other", *base[i + 1:]]) for i in range(0, 400, 9)]
    return [*ODD_TEXTS, " ".join(base), *copies, *[prose(s, 60) for s in range(2, 30)]]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    texts = near_texts()
    marks = [plain_simhash(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= 3]
    least = reachable(range(len(texts)), links)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: (f"{m:016x}", least[i]) for i, m in enumerate(marks)}
    assert any(0 < (marks[i] ^ marks[j]).bit_count() for i, j in links)


def test_hash_is_that_of_spark(spark):
    text = "One two  three"
    want = spark.range(1).select(F.xxhash64(F.lit("one two three"))).first()[0]
    assert simhash.simhash(text.encode()) == want % 2**64


def clustered(count, seed=5):
    """Fingerprints around a few centres, so that many are within a few bits of each other."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(8)]
    return sorted({rng.choice(centres) ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3))) for _ in range(count)})


@pytest.mark.parametrize("thresholds", [None, [(16, 0)] * 4, [(32, 1)] * 2, [(40, 2), (24, 0)], [(20, 1), (22, 0), (22, 0)]])
@pytest.mark.parametrize("block", [simhash.BLOCK_ROWS, 20])
def test_no_choice_of_parts_or_blocks_loses_a_link(spark, monkeypatch, thresholds, block):
    marks = clustered(300)
    if thresholds:
        starts = np.cumsum([0, *[w for w, _ in thresholds]])
        parts = [simhash.Part(tuple(range(a, a + w)), t) for a, (w, t) in zip(starts, thresholds)]
        monkeypatch.setattr(simhash, "plan_parts", lambda *_: parts)
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block)
    rows = [(m - (1 << 64) if m >> 63 else m, i) for i, m in enumerate(marks)]
    found = simhash.fingerprint_links(spark.createDataFrame(rows, "fingerprint long, node long"), 3)
    pairs = {tuple(r) for r in found.collect()}
    true = [(i, j) for i in range(len(marks)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= 3]
    assert {tuple(sorted(p)) for p in pairs} <= {tuple(sorted(p)) for p in true}
    assert reachable(range(len(marks)), pairs) == reachable(range(len(marks)), true)


def test_thresholds_add_up_and_cost_least():
    costs = [[0, 5, 9, 30], [0, 1, 2, 3], [0, 7, 8, 90]]
    for total in (-1, 0, 1, 3):
        cost, chosen = simhash.allocate(costs, total)
        options = [(a, b, c) for a in range(-1, 3) for b in range(-1, 3) for c in range(-1, 3) if a + b + c == total]
        assert sum(chosen) == total
        assert cost == min(sum(row[t + 1] for row, t in zip(costs, o)) for o in options)


def test_correlated_bits_share_a_part():
    rng = np.random.default_rng(1)
    half = rng.integers(0, 2, (4000, 32))
    bits = np.repeat(half, 2, axis=1).astype(float)
    groups = simhash.correlated_groups(bits.T @ bits, len(bits), 4)
    assert sorted(b for g in groups for b in g) == list(range(64))
    assert all((b ^ 1) in g for g in groups for b in g)


def test_larger_inputs_get_more_selective_parts():
    bits = np.full((64, 64), 0.25)
    np.fill_diagonal(bits, 0.5)
    widths = [max(len(p.bits) for p in simhash.plan_parts(n, bits * n, 3)) for n in (10**4, 10**10)]
    assert widths[0] < widths[1]


def test_components_of_a_long_chain_and_a_star(spark):
    chain, star = [(i, i + 1) for i in range(100, 160)], [(7, i) for i in range(8, 60)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (9, 7)], "x long, y long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 60)}}


def test_dropping_and_empty_table(spark):
    docs = documents(spark, [prose(1, 300), prose(1, 300), prose(2, 300)])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("from_files", [False, True])
def test_one_row_is_kept_of_repeated_rows_and_missing_ids(spark, tmp_path, from_files):
    docs = documents(spark, [prose(1, 300), prose(2, 300), prose(3, 300), prose(3, 300)]).replace({3: 1}, subset=["doc_id"])
    unnamed = docs.where("doc_id = 0").withColumn("doc_id", F.lit(None).cast("long"))
    rows = docs.union(docs).union(unnamed).union(unnamed)
    if from_files:
        rows.write.parquet(f"{tmp_path}/rows")
        rows = spark.read.parquet(f"{tmp_path}/rows")
    kept = simhash.drop_near_duplicates(rows).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept)) == sorted([(0, prose(1, 300)), (1, prose(2, 300)), (1, prose(3, 300))])
