from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from text_samples import documents, prose

from airepi.llm import mixing

SIZES = {"a": 400, "b": 90, "c": 30, None: 25}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [s for s, n in SIZES.items() for _ in range(n)]
    return documents(spark, ["t"] * len(sources), sources=sources)


@pytest.mark.parametrize("weights", [None, {"a": 5, "b": 3, "c": 1}])
def test_every_source_stays_within_one_block_of_its_share(docs, weights):
    rows = mixing.mix_sources(docs, weights, block_rows=5, period=60).collect()
    assert sorted(r.doc.doc_id for r in rows) == list(range(sum(SIZES.values())))
    assert len({r.position for r in rows}) == len(rows)
    assert all(r.release <= r.slot < r.deadline for r in rows)
    slots = defaultdict(set)
    for r in rows:
        slots[r.source].add(r.slot)
    assert len({s for own in slots.values() for s in own}) == sum(map(len, slots.values()))
    shares = {r.source: r.share for r in planned_shares(docs, weights, 60)}
    for source, own in slots.items():
        for t in range(max(own) + 1):
            assert abs(sum(s < t + 1 for s in own) - shares[source] * (t + 1) / sum(shares.values())) < 1


def planned_shares(docs, weights, period):
    sizes = docs.groupBy("source").agg(F.count("*").alias("n_rows"))
    return mixing.source_shares(sizes, weights, 0.5, period).collect()


def test_shares_follow_the_weights(docs):
    assert {r.source: r.share for r in planned_shares(docs, {"a": 5, "b": 3, "c": 1}, 60)} == {"a": 30, "b": 18, "c": 6, None: 1}
    roots = {s: n**0.5 for s, n in SIZES.items()}
    assert {r.source: r.share for r in planned_shares(docs, None, 60)} == {s: round(60 * w / sum(roots.values())) for s, w in roots.items()}
    for wrong in ({"a": 0.5}, {"a": 0}, {}):
        with pytest.raises(ValueError, match="whole numbers"):
            planned_shares(docs, wrong, 60)


def test_no_error_builds_up_over_many_blocks(spark):
    weights = {"a": 5, "b": 3, "c": 1}
    source = F.when(F.col("id") % 9 < 5, "a").when(F.col("id") % 9 < 8, "b").otherwise("c")
    docs = spark.range(108_000).select(F.col("id").alias("doc_id"), source.alias("source"))
    mixed = mixing.mix_sources(docs, weights, block_rows=1).select("source", "slot").toPandas().sort_values("slot")
    assert (mixed.slot == range(108_000)).all()
    for name, weight in weights.items():
        sent = (mixed.source == name).cumsum()
        assert (sent - weight * (mixed.slot + 1) / 9).abs().max() < 1


def test_blocks_are_full_and_the_same_every_time(docs):
    mixed = mixing.mix_sources(docs, block_rows=8)
    blocks = Counter((r.source, r.block) for r in mixed.collect())
    last = {s: max(b for source, b in blocks if source == s) for s in SIZES}
    assert all(n == 8 or b == last[s] for (s, b), n in blocks.items())
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_sources(docs.repartition(7), block_rows=8).collect()))


def test_repeated_rows_are_all_placed_and_columns_kept(spark):
    docs = documents(spark, [prose(1, 5), None, ""])
    mixed = mixing.mixed_documents(docs.union(docs))
    assert mixed.columns == docs.columns and mixed.count() == 6
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_only_dataframe_operations(docs):
    plan = mixing.mix_sources(docs)._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas", "CartesianProduct"))
