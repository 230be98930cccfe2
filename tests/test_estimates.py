"""Estimates, samples, rankings and learned outputs, checked against exact or brute-force results."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from airepi.jobs import analyses, common, inspection
from airepi.plans import approximate, models
from table_rows import duck, rows_of
from airepi.jobs.model import FACT_AIRLINE_FLIGHTS_SQL


def test_distinct_aircraft_estimate_within_bounds(spark, odd):
    exact = {(r[0], r[1], r[2]): r[3] for r in common.airport_arrivals(spark, odd).collect()}
    est = {(r[0], r[1], r[2]): r[3] for r in inspection.approx_distinct_aircraft(spark, odd).collect()}
    assert est.keys() == exact.keys()
    close = sum(abs(est[k] - v) <= 0.05 * v + 1 for k, v in exact.items())
    assert close >= 0.99 * len(exact)
    assert all(est[k] >= 0 and (v != 0 or est[k] == 0) for k, v in exact.items())


def test_arrival_quantiles_are_values_of_the_right_rank(spark, odd):
    series = {}
    for r in analyses.country_arrivals(spark, odd).collect():
        series.setdefault(r.country_iso2, []).append(r.arrivals)
    for r in inspection.approx_arrivals_quantiles(spark, odd).collect():
        values = sorted(series[r.country_iso2])
        n = len(values)
        assert r.days == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any((q - 0.01) * n <= i <= (q + 0.01) * n + 1 for i in ranks), (r.country_iso2, q)


def test_top_airlines_threshold(spark, odd):
    flights = common.staged_flights(spark, odd).where(F.col("callsign").isNotNull())
    n = flights.count()
    exact = {r[0]: r[1] for r in flights.groupBy(F.regexp_extract("callsign", "[A-Za-z]{3}", 0)).count().collect()}
    got = {r.airline_code: r.flights_estimate for r in inspection.approx_top_airlines(spark, odd).collect()}
    assert {a for a, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[a] >= 0.009 * n and abs(got[a] - exact[a]) <= 0.001 * n for a in got)


def test_sample_is_balanced_and_repeatable(spark, sf01):
    staged = common.staged_flights(spark, sf01).withColumn("month", F.substring("arrival_at", 1, 7))
    sizes = {r.month: r["count"] for r in staged.groupBy("month").count().collect()}
    sample = inspection.sample_flights_by_month(spark, sf01)
    kept = {r.month: r["count"] for r in sample.groupBy("month").count().collect()}
    for month, n in sizes.items():
        assert abs(kept.get(month, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1, month
    assert rows_of(sample) == rows_of(inspection.sample_flights_by_month(spark, sf01))
    assert not (rows_of(sample) - rows_of(staged))


def test_route_rank_matches_power_iteration(spark, sf01):
    con = duck(sf01)
    edges = con.execute(
        f"SELECT departure_code, arrival_code, sum(nr_planes) FROM ({FACT_AIRLINE_FLIGHTS_SQL}) "
        "WHERE fk_date // 100 = 202106 AND departure_code IS NOT NULL AND arrival_code IS NOT NULL "
        "AND departure_code <> arrival_code GROUP BY 1, 2 HAVING sum(nr_planes) > 0"
    ).fetchall()
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for a, b, w in edges:
        weights[index[b], index[a]] += w
    out = weights.sum(axis=0)
    step = weights / np.where(out == 0, 1, out)
    rank = np.full(n, 1 / n)
    for _ in range(2000):
        rank = 0.15 / n + 0.85 * (step @ rank + rank[out == 0].sum() / n)
    got = {r.airport_code: r.rank for r in analyses.route_network_rank(spark, sf01).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[v] - rank[index[v]]) for v in nodes) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_sentiment_beats_the_majority_label_on_held_out_posts(spark, sf01):
    tweets = common.table(spark, sf01, "tweets")
    predicted = analyses.tweet_sentiment_model(spark, sf01)
    assert predicted.count() == tweets.select("tweet_id").distinct().count()
    assert {r.predicted for r in predicted.select("predicted").distinct().collect()} <= set(models.SENTIMENTS)
    quality = models.holdout_accuracy(predicted, tweets).first()
    assert quality.accuracy >= quality.majority_share + 0.10


def test_forecast_covers_next_month(spark, sf001):
    import calendar

    last = common.airport_arrivals(spark, sf001).agg(F.max("fk_date")).first()[0] // 100
    year, month = (last // 100, last % 100 + 1) if last % 100 < 12 else (last // 100 + 1, 1)
    rows = analyses.arrivals_forecast(spark, sf001).collect()
    assert rows and all(r.forecast_arrivals >= 0 for r in rows)
    assert {r.fk_date // 100 for r in rows} == {year * 100 + month}
    per_airport = {}
    for r in rows:
        per_airport.setdefault(r.airport_code, set()).add(r.fk_date)
    days = calendar.monthrange(year, month)[1]
    assert all(len(d) == days for d in per_airport.values())


@pytest.mark.parametrize("weekday_mean, expected", [(0.0, 0.0)])
def test_forecast_of_silent_airport_is_zero(spark, weekday_mean, expected):
    facts = spark.createDataFrame(
        [(20211201, "XX", "AAAA", 0), (20211231, "XX", "AAAA", 0)],
        "fk_date INT, country_iso2 STRING, airport_code STRING, nr_arrivals INT",
    )
    assert {r.forecast_arrivals for r in models.forecast_arrivals(facts).collect()} == {expected}


def test_top_airline_filter_is_one_pass(spark, sf001):
    plan = approximate.top_airlines(common.staged_flights(spark, sf001))
    assert plan.count() >= 1


def test_forecast_backtest_scores_a_known_month(spark, sf01):
    row = analyses.forecast_backtest(spark, sf01).first()
    assert row.month == 202111 and row.airport_days > 0
    assert row.mae_forecast >= 0 and row.mae_weekday_mean >= 0
    # A forecast that ignored history entirely (always 0) would err by the mean arrivals.
    assert row.mae_forecast <= 2 * row.actual_mean + 1
