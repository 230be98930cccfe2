"""Column functions on small made-up values, including odd ones (nulls, blanks, lower case)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors.exceptions.captured import NumberFormatException
from pyspark.sql import functions as F

from airepi import functions as fn


def one(spark, expr, value, schema="v STRING"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_airline_code(spark):
    cases = {
        "XNWRA": "XNW",
        "abc123": "abc",
        "N123AB": "",
        "9hvca1": "hvc",
        "TAP101  ": "TAP",
        "": "",
        None: None,
        "AB1CDE": "CDE",
        "ÀBCD": "BCD",  # accented letters are not ASCII letters
    }
    for callsign, code in cases.items():
        assert one(spark, fn.airline_code, callsign) == code, callsign


def test_date_keys(spark):
    assert one(spark, fn.date_key_from_timestamp, "2021-01-31 23:50:00+00:00") == 20210131
    assert one(spark, fn.date_key_from_timestamp, None) is None
    for key in (fn.date_key_from_timestamp, fn.date_key_from_date):
        assert one(spark, lambda c, key=key: key(c, strict=False), "31/01/2021") is None
        with pytest.raises(NumberFormatException):
            one(spark, key, "31/01/2021")
    assert one(spark, fn.date_key_from_date, "2020-02-29") == 20200229
    assert one(spark, fn.month_key, 20200229, "v INT") == 202002
    assert one(spark, fn.date_of_key, 20200229, "v INT") == dt.date(2020, 2, 29)


def test_keywords(spark):
    assert one(spark, fn.join_keywords, ["a", None, " b"], "v ARRAY<STRING>") == "a, b"
    assert one(spark, fn.join_keywords, None, "v ARRAY<STRING>") == ""
    assert one(spark, fn.join_keywords, [], "v ARRAY<STRING>") == ""
    for word in ["Mask", " mask", "#MASK", "##mask  "]:
        assert one(spark, fn.normalize_keyword, word) == "mask"
    assert one(spark, fn.normalize_keyword, " # ") == ""
    assert one(spark, fn.normalize_keyword, "# mask") == " mask"
    assert one(spark, fn.normalize_country, " pt ") == "PT"


def test_rounding_and_names(spark):
    assert one(spark, fn.narrow_to_int, 2.5, "v DOUBLE") == 3
    assert one(spark, fn.narrow_to_int, 2.4, "v DOUBLE") == 2
    assert one(spark, fn.narrow_to_int, None, "v DOUBLE") is None
    day = dt.date(2021, 1, 3)
    assert one(spark, fn.month_name, day, "v DATE") == "January"
    assert one(spark, lambda c: fn.day_name(c, pad=True), day, "v DATE") == "Sunday   "
    assert one(spark, fn.is_month_end, dt.date(2020, 2, 29), "v DATE") == 1
    assert one(spark, fn.is_weekday, day, "v DATE") == 0


def test_file_names(spark):
    uri = "store://landing/flights/2021/01/flights_202101_000a.csv.gz  "
    assert one(spark, lambda c: fn.file_base_name(F.trim(c)), uri) == "flights_202101_000a.csv.gz"
    assert one(spark, fn.file_month, "flights_202101_000a.csv.gz") == "202101"
    assert one(spark, fn.byte_length, "ô") == 2


def test_large_input_settings():
    from airepi.session import large_input_settings

    big = large_input_settings(100 << 40)  # 100 TiB
    assert big["spark.sql.shuffle.partitions"] == "100000"
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert large_input_settings(1 << 20)["spark.sql.shuffle.partitions"] == "200"
