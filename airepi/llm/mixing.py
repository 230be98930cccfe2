"""Mixing sources to target weights by proportionate-fair scheduling.

Every source's documents are cut into blocks of equal size. A source with
share ``n`` of ``period`` slots may send its k-th block (from 0) no earlier
than slot ``floor(k * period / n)`` and must have sent it by slot
``ceil((k + 1) * period / n)``. Each slot goes to the block that may be sent
and has the earliest deadline, which keeps every source within one block of
its target at any point. The pattern repeats after one period, so one period is
planned and every block's slot follows from its number by arithmetic. Shares are
whole numbers and the period is their sum, so repeating it adds no error.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents of a source are numbered in this many groups side by side.
NUMBERING_GROUPS = 4096


def source_shares(sizes: DataFrame, weights: Mapping[str, int] | None, temperature: float, period: int) -> DataFrame:
    """``source`` and ``share``, its slots in one period, from ``sizes`` (source, n_rows).

    Given weights are multiplied by one factor, which brings their sum near
    ``period``, so their ratios stay exact; other sources get one slot.
    """
    if weights is None:
        weight = F.pow(F.col("n_rows").cast("double"), F.lit(temperature))
        share = F.round(period * weight / F.sum(weight).over(Window.partitionBy()))
    else:
        if not weights or any(w != int(w) or w < 1 for w in weights.values()):
            raise ValueError("weights are whole numbers above 0, such as 5, 3 and 2 for shares of 0.5, 0.3 and 0.2")
        factor = max(1, period // int(sum(weights.values())))
        given = F.create_map(*[F.lit(x) for source, w in weights.items() for x in (source, int(w) * factor)])
        share = F.coalesce(F.element_at(given, F.col("source")), F.lit(1))
    return sizes.select("source", F.greatest(F.lit(1), share).cast("long").alias("share"))


def _slots() -> Column:
    """The source index sent in each slot of a period, from ``shares`` and ``period``.

    One pass over the slots keeps how many blocks each source has sent.
    """
    start = F.struct(
        F.transform("shares", lambda n: F.lit(0).cast("long")).alias("sent"),
        F.array().cast("array<int>").alias("order"),
    )

    def step(state: Column, slot: Column) -> Column:
        choices = F.transform(
            F.arrays_zip(F.col("shares").alias("n"), state["sent"].alias("k")),
            lambda s, i: F.when(
                F.floor(s["k"] * F.col("period") / s["n"]) <= slot,
                F.struct(F.ceil((s["k"] + 1) * F.col("period") / s["n"]).alias("deadline"), i.alias("i")),
            ),
        )
        chosen = F.array_min(F.filter(choices, lambda c: c.isNotNull()))["i"]
        return F.transform(
            F.array(chosen),
            lambda c: F.struct(
                F.transform(state["sent"], lambda k, i: F.when(i == c, k + 1).otherwise(k)).alias("sent"),
                F.concat(state["order"], F.array(c)).alias("order"),
            ),
        )[0]

    return F.aggregate(
        F.sequence(F.lit(0).cast("long"), F.col("period") - 1), start, step, lambda state: state["order"]
    )


def plan_period(shares: DataFrame) -> DataFrame:
    """Per source: its ``share``, the ``period``, which is the sum of all shares, and the ``slots`` it gets in it."""
    planned = (
        shares.agg(F.sort_array(F.collect_list(F.struct("source", "share"))).alias("s"), F.sum("share").alias("period"))
        .where("period > 0")
        .select("s", F.col("s.share").alias("shares"), "period")
        .select("s", "period", _slots().alias("order"))
    )
    return (
        planned.select("s", "period", F.posexplode("order").alias("slot", "i"))
        .groupBy("i")
        .agg(
            F.first(F.expr("s[i]")).alias("s"),
            F.first("period").alias("period"),
            F.sort_array(F.collect_list("slot")).alias("slots"),
        )
        .select(F.col("s.source").alias("source"), F.col("s.share").alias("share"), "period", "slots")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, int] | None = None,
    temperature: float = 0.5,
    block_rows: int = 64,
    period: int = 1024,
) -> DataFrame:
    """An order of all documents in which the sources come at their target weights.

    ``weights`` maps sources to target weights, which are whole numbers; without
    it a source of n documents weighs ``n ** temperature``, rounded to a whole
    number of about ``period`` slots. Returns ``doc`` (the whole input row
    as a struct), ``source``, ``block`` (number within the source), ``release``
    and ``deadline`` (the slots between which the block may be sent), ``slot``
    and ``position``. Ordering by ``position`` gives the mix. While all sources
    last, each has sent less than one block more or less than its share; the
    slots of a source that has run out stay empty. Every row is placed exactly
    once, repeated rows too. A null source is a source of its own, one without
    a given weight gets one slot of a period, and an empty table an empty result.

    Within a source the order is that of a hash of ``doc_id``. Rows are
    numbered in groups by that hash, shifted by the sizes of the groups before,
    so a source that holds most rows is numbered by many tasks. ``weights`` and
    the list of sources are small: a row each.
    """
    mark = F.xxhash64("doc_id")
    rows = docs.select(F.struct("*").alias("doc"), "source", "doc_id", mark.alias("mark")).withColumn(
        "part", F.pmod("mark", F.lit(NUMBERING_GROUPS)).cast("int")
    )
    parts = docs.select("source", F.pmod(mark, F.lit(NUMBERING_GROUPS)).cast("int").alias("part")).groupBy(
        "source", "part"
    ).count()
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        F.col("source").alias("s"),
        F.col("part").alias("p"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"),
    )
    sizes = parts.groupBy("source").agg(F.sum("count").alias("n_rows"))
    plan = plan_period(source_shares(sizes, weights, temperature, period)).withColumnRenamed("source", "s")
    places = starts.join(plan.withColumnRenamed("s", "s2"), F.col("s").eqNullSafe(F.col("s2"))).drop("s2")

    within = Window.partitionBy("source", "part").orderBy("mark", "doc_id")
    numbered = rows.withColumn("row", F.row_number().over(within))
    number = F.col("start") + F.col("row") - 1
    k, n, p = F.col("block"), F.col("share"), F.col("period")
    return (
        numbered.join(places, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
        .withColumn("number", number)
        .withColumn("block", F.expr(f"number div {int(block_rows)}"))
        .withColumn("slot", F.expr("block div share * period + slots[cast(block % share as int)]"))
        .select(
            "doc",
            "source",
            "block",
            F.floor(k * p / n).alias("release"),
            F.ceil((k + 1) * p / n).alias("deadline"),
            "slot",
            (F.col("slot") * block_rows + F.col("number") % block_rows).alias("position"),
        )
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` in the order of ``mix_sources``."""
    return mix_sources(docs, **options).orderBy("position").select("doc.*")
