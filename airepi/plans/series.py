"""What daily series tell: real correlation, trend and weekday pattern, traffic compared with peers.

Functions that pandas helps with see one country's or airline's days at a time,
which the calendar bounds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airepi import functions as fn
from airepi.plans.analyses import airline_daily, country_arrivals, daily_cases, paired_series

# ---------------------------------------------------------------- correlation


def shifted_correlation(group: pd.DataFrame) -> pd.DataFrame:
    """One country's correlation, and the share of circular shifts that reach it."""
    days = group.sort_values("fk_date")
    x, y = days["x"].to_numpy(), days["y"].to_numpy()
    n = len(x)
    spread = (n * (x @ x) - x.sum() ** 2) * (n * (y @ y) - y.sum() ** 2)
    r = p = None
    if n > 1 and spread > 0:
        # Shifts change only the sum of products. Counts are whole numbers, so it is exact.
        products = np.correlate(np.concatenate([y, y[:-1]]), x, "valid")
        each = (n * products - x.sum() * y.sum()) / np.sqrt(spread)
        r = float(each[0])
        p = float((1 + np.count_nonzero(np.abs(each[1:]) >= abs(r) - 1e-9)) / n)
    return pd.DataFrame({"country_iso2": [days["country_iso2"].iloc[0]], "days": [n], "r": [r], "p": [p]})


def correlation_significance(arrivals: DataFrame, country_covid: DataFrame) -> DataFrame:
    """Whether a country's arrivals and new cases move together more than chance would have it.

    Slowly changing series often correlate without any link. So the cases are
    shifted against the arrivals by every number of days, round the end, which
    keeps each series' own pattern. ``p`` is the share of all shifts, none
    included, whose correlation is at least as far from 0 as ``r``. Both are null
    for constant series and single days.
    """
    pairs = paired_series(arrivals, country_covid).where("country_iso2 IS NOT NULL")
    return pairs.groupBy("country_iso2").applyInPandas(
        shifted_correlation, "country_iso2 string, days long, r double, p double"
    )


# ---------------------------------------------------------------- trend and weekday pattern


def running_median(value: Column, days: int = 21) -> Column:
    """Median over the calendar days centred on each day of a series; days without a value don't count."""
    around = Window.partitionBy("series", "country_iso2").orderBy("day_number").rangeBetween(-(days // 2), days // 2)
    values = F.array_sort(F.collect_list(value).over(around))
    n = F.size(values)
    return (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2


def trend_weekday_split(arrivals: DataFrame, country_covid: DataFrame) -> DataFrame:
    """Each country's daily arrivals and new cases as trend, weekday pattern and rest.

    Everything is a median, so single outliers and missing days hardly matter: the
    trend is a running one over 21 days, and a weekday's effect is that of its
    distances from it within a year, compared with the year's other weekdays.
    """
    series = country_arrivals(arrivals).select(F.lit("arrivals").alias("series"), "country_iso2", "fk_date", F.col("arrivals").alias("value"))
    cases = daily_cases(country_covid).select(F.lit("new_cases").alias("series"), "country_iso2", "fk_date", F.col("new_cases").alias("value"))
    day = fn.date_of_key("fk_date")
    days = series.union(cases).where("value IS NOT NULL").select(
        "*", F.unix_date(day).alias("day_number"), F.year(day).alias("year"), F.dayofweek(day).alias("weekday")
    )
    smooth = days.withColumn("distance", F.col("value") - running_median(F.col("value").cast("double")))
    year = ["series", "country_iso2", "year"]
    typical = smooth.withColumn("typical", F.median("distance").over(Window.partitionBy(*year, "weekday")))
    weekdays = F.collect_set(F.struct("weekday", "typical")).over(Window.partitionBy(*year))  # at most seven
    total = F.aggregate(F.array_sort(weekdays), F.lit(0.0), lambda sum_, each: sum_ + each["typical"])
    known = typical.withColumn("weekday_effect", F.col("typical") - total / F.size(weekdays))
    split = known.withColumn("trend", running_median(F.col("value") - F.col("weekday_effect")))
    rest = F.col("value") - F.col("trend") - F.col("weekday_effect")
    return split.select(
        "series", "country_iso2", "fk_date", "value",
        F.round("trend", 6).alias("trend"), F.round("weekday_effect", 6).alias("weekday_effect"), F.round(rest, 6).alias("rest"),
    )


# ---------------------------------------------------------------- airlines against their peers


def mixing_weights(peers: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weights of the rows of ``peers``, none negative and 1 in sum, whose mix comes closest to ``target``.

    They minimise the squared differences plus the weights' squares. Peers join
    one by one while that helps, and leave when their weight would turn negative.
    """
    product, wanted = peers @ peers.T + np.eye(len(peers)), peers @ target
    used = [int(np.argmin(np.diag(product) - 2 * wanted))]
    weights = np.zeros(len(peers))
    weights[used] = 1
    for _ in range(50 * len(peers)):
        n = len(used)
        system = np.ones((n + 1, n + 1))
        system[:n, :n], system[n, n] = product[np.ix_(used, used)], 0
        best = np.linalg.solve(system, np.append(wanted[used], 1))[:n]
        if best.min() < 0:
            now = weights[used]
            steps = np.where(best < 0, now / np.where(best < 0, now - best, 1), 1)
            leaves = int(np.argmin(steps))
            weights[used] = now + steps[leaves] * (best - now)
            weights[used[leaves]] = 0
            del used[leaves]
            continue
        weights[used] = best
        slope = product @ weights - wanted
        slope -= slope[used].mean()
        slope[used] = 0
        joins = int(np.argmin(slope))
        if slope[joins] >= -1e-9 * max(1.0, float(np.abs(wanted).max())):
            break
        used.append(joins)
    return weights


def airline_vs_peers(airline_flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Each airline's monthly traffic from 2020 on beside that of a mix of airlines that flew like it in 2019.

    Traffic is compared as a share of each airline's mean in 2019. ``expected`` is
    the mix's traffic at the airline's own scale and ``fit_error`` its typical
    distance in 2019. Each task works out the weights of some airlines and needs
    the days of all, at most one number per day and three-letter code.
    """
    listed = airlines.select(F.col("code").alias("airline_code")).distinct()
    in_years = F.col("fk_date").between(20190101, 20211231)
    daily = airline_daily(airline_flights).where(in_years).join(listed, "airline_code", "left_semi")
    table = daily.toPandas().pivot(index="airline_code", columns="fk_date", values="planes")
    days = pd.date_range("2019-01-01", "2021-12-31")
    planes = table.reindex(columns=days.strftime("%Y%m%d").astype(int)).fillna(0).astype(float)
    planes = planes[planes.iloc[:, :365].sum(axis=1) > 0].sort_index()
    codes, counts = list(planes.index), planes.to_numpy()
    schema = "airline_code string, year int, month int, planes long, expected double, fit_error double"
    spark = airline_flights.sparkSession
    if len(codes) < 2:
        return spark.createDataFrame([], schema)
    mean = counts[:, :365].mean(axis=1, keepdims=True)
    levels = counts / mean
    months = (days.year * 12 + days.month - 1).to_numpy()

    def compare(batches):
        for batch in batches:
            for at in batch["id"]:
                others = np.delete(levels, at, axis=0)
                mix = mixing_weights(others[:, :365], levels[at, :365]) @ others
                error = float(np.sqrt(np.mean((levels[at, :365] - mix[:365]) ** 2)))
                for month in np.unique(months[365:]):
                    inside = months == month
                    yield pd.DataFrame(
                        [(codes[at], month // 12, month % 12 + 1, int(counts[at, inside].sum()),
                          float(mix[inside].sum() * mean[at, 0]), error)],
                        columns=["airline_code", "year", "month", "planes", "expected", "fit_error"],
                    )

    tasks = min(len(codes), max(spark.sparkContext.defaultParallelism, len(codes) // 50))
    return spark.range(0, len(codes), 1, tasks).mapInPandas(compare, schema)
