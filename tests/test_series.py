"""Networks and daily series with known answers, on made-up numbers."""

from __future__ import annotations

import heapq
import random

import numpy as np
import pandas as pd
import pytest

from airepi.operators.graph import shortest_distances
from airepi.plans import reports, series

ARRIVALS = "fk_date int, country_iso2 string, airport_code string, nr_arrivals int"
DAYS = [int(d) for d in pd.date_range("2020-01-01", "2020-12-31").strftime("%Y%m%d")]


def by_dijkstra(edges, source):
    found, queue = {}, [(0.0, source)]
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in found:
            found[node] = distance
            for a, b, length in edges:
                if a == node:
                    heapq.heappush(queue, (distance + length, b))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_distances_equal_those_of_dijkstra(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(15), rng.randrange(15), rng.choice([1.0, 2.5, 40.0])) for _ in range(35)]
    table = spark.createDataFrame(edges, "src int, dst int, length double")
    found = shortest_distances(table, spark.createDataFrame([(0,)], "node int"))
    assert {r.node: r.distance for r in found.collect()} == pytest.approx(by_dijkstra(edges, 0))


def test_epidemic_distance_follows_the_traffic(spark):
    traffic = [(20190101, "AA", "BB", 90), (20190102, "AA", "CC", 10), (20190103, "BB", "CC", 5), (20190103, "DD", "AA", 1),
               (20190103, "AA", "AA", 99), (20200103, "AA", "DD", 99), (20190104, "CC", "EE", 0)]
    cases = [(20200301, "BB"), (20200201, "AA"), (20200201, "CC"), (20200101, "ZZ")]
    found = reports.epidemic_flight_distance(
        spark.createDataFrame(traffic, "fk_date int, origin_iso2 string, dest_iso2 string, nr_planes long"),
        spark.createDataFrame(cases, "fk_date int, country_iso2 string"),
    )
    near = 1 - np.log(0.9)
    assert {r.country_iso2: r.distance for r in found.collect()} == {
        "AA": 0.0, "BB": pytest.approx(near), "CC": pytest.approx(near + 1), "DD": None,
    }


def test_slow_unrelated_series_are_rarely_called_related():
    rng = np.random.default_rng(3)

    def share_significant(link):
        hits = 0
        for _ in range(60):
            noise = rng.normal(size=(2, 300))
            x, y = sum(np.roll(noise, day, axis=1) for day in range(40)).round()  # changes within weeks
            group = pd.DataFrame({"country_iso2": "AA", "fk_date": range(300), "x": x, "y": y + link * x})
            hits += series.shifted_correlation(group.sample(frac=1, random_state=1)).p[0] < 0.05
        return hits / 60

    assert share_significant(0) < 0.2
    assert share_significant(20) > 0.8


def test_parts_of_a_series_are_recovered(spark):
    weekday = np.array([5, 5, 5, 5, 5, -10, -15])  # Monday to Sunday, 0 on average
    dates = pd.to_datetime(pd.Series(DAYS).astype(str))
    value = 1000 + weekday[dates.dt.dayofweek]
    rows = [(day, "AA", "X", int(v) + (5000 if i % 50 == 7 else 0)) for i, (day, v) in enumerate(zip(DAYS, value, strict=True)) if i % 31 != 3]
    cases = spark.createDataFrame([], "fk_date int, country_iso2 string, new_cases int")
    found = series.trend_weekday_split(spark.createDataFrame(rows, ARRIVALS), cases).toPandas().set_index("fk_date")
    want = pd.Series(weekday[dates.dt.dayofweek], DAYS)
    assert len(found) == len(rows)
    assert (found.weekday_effect - want[found.index]).abs().max() <= 5
    assert (found.trend - 1000).abs().max() <= 10
    assert ((found.rest > 4900) == found.value.gt(5000)).all()


def test_known_weights_are_recovered():
    rng = np.random.default_rng(5)
    peers = rng.gamma(2, 50, size=(12, 365))
    weights = series.mixing_weights(peers, 0.7 * peers[2] + 0.3 * peers[9])
    assert weights[[2, 9]] == pytest.approx([0.7, 0.3], abs=1e-3)


def test_weights_are_the_best_of_all_allowed_ones():
    rng = np.random.default_rng(6)
    for _ in range(30):
        peers, target = rng.gamma(1, 1, size=(rng.integers(1, 25), 40)), rng.gamma(1, 1, size=40)
        weights = series.mixing_weights(peers, target)
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        slope = peers @ (weights @ peers - target) + weights
        assert (slope >= slope[weights > 0].max() - 1e-6).all()  # moving weight anywhere makes it no better


def test_a_lone_airline_has_no_peers(spark):
    flights = spark.createDataFrame([(20190101, "AAA", "X", "Y", 3)], "fk_date int, airline_code string, arrival_code string, departure_code string, nr_planes int")
    assert series.airline_vs_peers(flights, spark.createDataFrame([("AAA",), ("AAA",)], "code string")).collect() == []
