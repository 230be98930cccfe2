"""Streaming jobs restarted between landings give the same result as one batch run.

The landed files are small made-up flight and post files written by the tests.
"""

from __future__ import annotations

import gzip
import os

from pyspark.sql import Row

from airepi import streaming
from airepi.plans import facts, staging
from airepi.plans.warehouse import Warehouse
from airepi.schemas import AIRPORTS_RAW, FLIGHTS_LANDED, FLIGHTS_RAW, TWEETS_RAW
from airepi.session import run_folder
from table_rows import rows_of


def local(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def land(folder: str, name: str, rows: list[tuple]) -> None:
    header = ",".join(FLIGHTS_RAW.fieldNames())
    lines = [",".join("" if v is None else f'"{v}"' for v in r) for r in rows]
    with open(os.path.join(local(folder), name), "wb") as fh:
        fh.write(gzip.compress(("\n".join([header] + lines) + "\n").encode()))


def flight(icao24, destination, lastseen):
    values = dict.fromkeys(FLIGHTS_RAW.fieldNames())
    values.update(callsign="TAP1", icao24=icao24, destination=destination, lastseen=lastseen, day=lastseen[:10])
    return tuple(values[f] for f in FLIGHTS_RAW.fieldNames())


JAN = [flight("a1", "LPPT", "2021-01-30 10:00:00"), flight("a2", "LPPT", "2021-01-30 11:00:00")]
# Filed with February: a late January landing of a new aircraft, a repeat of a1, and a February flight.
FEB = [flight("a3", "LPPT", "2021-01-30 12:00:00"), flight("a1", "LPPT", "2021-01-30 10:00:00"),
       flight("a1", "EDDF", "2021-02-01 09:00:00")]


def test_flight_staging_resumes_after_a_stop(spark):
    root = run_folder(spark, "t-stream-stage")
    os.makedirs(local(f"{root}/landing"))
    land(f"{root}/landing", "flights_202101_000a.csv.gz", JAN)
    first = streaming.stage_flights_continuously(spark, f"{root}/landing", f"{root}/staged", f"{root}/cp")
    assert first.count() == 2
    land(f"{root}/landing", "flights_202102_000a.csv.gz", FEB)
    streaming.stage_flights_continuously(spark, f"{root}/landing", f"{root}/staged", f"{root}/cp")
    again = streaming.stage_flights_continuously(spark, f"{root}/landing", f"{root}/staged", f"{root}/cp")
    expected = staging.stage_flights(spark.createDataFrame(JAN + FEB, FLIGHTS_RAW))
    assert rows_of(again) == rows_of(expected)


def test_arrivals_fact_updates_days_when_late_rows_land(spark):
    root = run_folder(spark, "t-stream-arrivals")
    os.makedirs(local(f"{root}/landing"))
    airports = staging.stage_airports(
        spark.createDataFrame(
            [(1, "LPPT", *[None] * 6, "PT", *[None] * 5), (2, "EDDF", *[None] * 6, "DE", *[None] * 5)], AIRPORTS_RAW
        )
    )
    wh = Warehouse(spark, f"{root}/wh")
    land(f"{root}/landing", "flights_202101_000a.csv.gz", JAN)
    first = streaming.maintain_airport_arrivals(spark, f"{root}/landing", airports, wh, f"{root}/cp")
    assert {tuple(r) for r in first.collect()} == {(20210130, "PT", "LPPT", 2)}
    land(f"{root}/landing", "flights_202102_000a.csv.gz", FEB)
    result = streaming.maintain_airport_arrivals(spark, f"{root}/landing", airports, wh, f"{root}/cp")
    flights = spark.createDataFrame([r + ("f",) for r in JAN + FEB], FLIGHTS_LANDED)
    expected = facts.fact_airport_arrivals(staging.stage_flights(flights), airports)
    assert rows_of(result) == rows_of(expected)
    assert {tuple(r) for r in result.collect()} == {(20210130, "PT", "LPPT", 3), (20210201, "DE", "EDDF", 1)}


def test_social_counts_remember_posts_across_batches(spark):
    root = run_folder(spark, "t-stream-posts")
    wh = Warehouse(spark, f"{root}/wh")
    post = (1, "2021-01-01", ["mask"], {"country": " pt", "state": None}, "en", "positive")
    other = (2, "2021-01-01", None, {"country": "PT", "state": None}, "en", "positive")
    spark.createDataFrame([post], TWEETS_RAW).write.mode("append").parquet(f"{root}/posts")
    streaming.maintain_social_daily(spark, f"{root}/posts", wh, f"{root}/cp")
    relabelled, unlabelled, nameless = (*post[:-1], "neutral"), (*other[:-1], None), (None, *post[1:-1], "negative")
    batches = [[post, other], [relabelled, unlabelled, nameless], [unlabelled, nameless, post]]
    for batch in batches:
        spark.createDataFrame(batch, TWEETS_RAW).write.mode("append").parquet(f"{root}/posts")
        result = streaming.maintain_social_daily(spark, f"{root}/posts", wh, f"{root}/cp")
    counts = {("PT", "positive", 2), ("PT", "neutral", 1), ("PT", None, 1), ("PT", "negative", 0)}
    assert sorted(map(str, result.collect())) == sorted(map(str, (Row(fk_date=20210101, country_iso2=c, sentiment=s, n_posts=n) for c, s, n in counts)))
    fact = facts.fact_social_daily(spark.read.schema(TWEETS_RAW).parquet(f"{root}/posts"))
    assert rows_of(result) == rows_of(fact)


def test_batches_take_many_small_files(spark):
    root = run_folder(spark, "t-stream-small-files")
    os.makedirs(local(f"{root}/landing"))
    for part in "abcdef":
        land(f"{root}/landing", f"flights_202101_000{part}.csv.gz", JAN)
    staged = streaming.stage_flights_continuously(spark, f"{root}/landing", f"{root}/staged", f"{root}/cp")
    assert staged.count() == 6 * len(JAN)
    assert len([name for name in os.listdir(local(f"{root}/cp/commits")) if name.isdigit()]) == 1


def test_a_batch_is_merged_from_its_cached_rows_and_moved_once(spark, monkeypatch):
    root = run_folder(spark, "t-stream-merge")
    wh = Warehouse(spark, f"{root}/wh")
    plans, replace = [], wh.replace_months

    def seen(table, df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return replace(table, df, *args, **kwargs)

    monkeypatch.setattr(wh, "replace_months", seen)
    for day in ("2021-01-01", "2021-01-02"):
        post = (1, day, None, {"country": "PT", "state": None}, "en", "positive")
        spark.createDataFrame([post], TWEETS_RAW).write.mode("append").parquet(f"{root}/posts")
        result = streaming.maintain_social_daily(spark, f"{root}/posts", wh, f"{root}/cp")
    assert {r.fk_date for r in result.collect()} == {20210101, 20210102}
    assert len(plans) == 2
    for plan in plans:
        assert "InMemoryTableScan" in plan and plan.count("Exchange ") == 1
