"""Readers and writers round-trip made-up files: quotes, blanks, nulls, the code NA, bad lines."""

from __future__ import annotations

import datetime as dt
import gzip
import os
from airepi.schemas import CASES_RAW, COUNTRIES_RAW, FLIGHTS_RAW, TWEETS_RAW, VACCINATIONS_RAW
from airepi.session import run_folder
from airepi.sources import readers, sinks


def local(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def test_flight_csv_keeps_text_and_file_names(spark):
    folder = local(run_folder(spark, "t-flights"))
    os.makedirs(folder)
    header = ",".join(FLIGHTS_RAW.fieldNames())
    rows = [
        '"TAP101  ",,"400e12",,,"EDDF","LPPT",,"2021-01-31 08:00:00+00:00","2021-01-31 00:00:00+00:00",1.5,,,,,',
        '"AB ""X""",,"a1",,,,"NA",,,"2021-01-31 00:00:00+00:00",,,,,,-2.25',
    ]
    with open(os.path.join(folder, "flights_202101_000a.csv.gz"), "wb") as fh:
        fh.write(gzip.compress(("\n".join([header] + rows) + "\n").encode()))
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not flights\n")
    df = readers.read_flight_csv(spark, f"{folder}/*.csv.gz")
    got = sorted(df.select("callsign", "icao24", "origin", "destination", "latitude_1", "altitude_2", "source_file").collect())
    assert [tuple(r) for r in got] == [
        ('AB "X"', "a1", None, "NA", None, -2.25, "flights_202101_000a.csv.gz"),
        ("TAP101  ", "400e12", "EDDF", "LPPT", 1.5, None, "flights_202101_000a.csv.gz"),
    ]


def test_skip_lines_with_extra_fields(spark):
    path = os.path.join(local(run_folder(spark, "t-skip")), "cases.csv")
    os.makedirs(os.path.dirname(path))
    lines = [
        ",".join(CASES_RAW.fieldNames()),
        '2021-01-01,NA,"Namibia, Rep.",AFRO,1,1,0,0',  # quoted comma: eight fields
        "2021-01-02,NA,Namibia,AFRO,-1,0,0,0,x",  # one extra field: skipped
        "2021-01-03,PT,Portugal,EURO,2,2,0,0,x,y",  # two extra fields: skipped
        "2021-01-04,PT,Portugal,EURO,3",  # short line: kept, padded
        '2021-01-05,,"A ""quoted"" name ",EURO,4,4,0,0',  # null code, quotes and a trailing blank
    ]
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    kept, report = readers.read_csv_skip_bad(spark, path, CASES_RAW)
    got = {r.date_reported: tuple(r) for r in kept.collect()}
    assert sorted(got) == ["2021-01-01", "2021-01-04", "2021-01-05"]
    assert got["2021-01-01"][2] == "Namibia, Rep."
    assert got["2021-01-04"][4:] == (3, None, None, None)
    assert got["2021-01-05"][1:3] == (None, 'A "quoted" name ')
    assert report.get["skipped_lines"] == 2


def test_pipe_delimited_by_position(spark):
    path = os.path.join(local(run_folder(spark, "t-pipe")), "countries.txt")
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as fh:
        fh.write('Namibia|NA|NAM\nCôte "d" Ivoire|CI|CIV\nNowhere||XXX\n')
    got = {tuple(r) for r in readers.read_delimited_by_position(spark, path, COUNTRIES_RAW).collect()}
    assert got == {("Namibia", "NA", "NAM"), ('Côte "d" Ivoire', "CI", "CIV"), ("Nowhere", None, "XXX")}


def test_json_document_and_lines(spark):
    folder = local(run_folder(spark, "t-json"))
    os.makedirs(os.path.join(folder, "posts", "2021-01"))
    with open(os.path.join(folder, "vacc.json"), "w") as fh:
        fh.write('[\n{"country": "Namibia", "iso_code": "NAM",\n "data": [{"date": "2021-01-01", "people_vaccinated": 5}]},\n')
        fh.write('{"country": "World", "iso_code": "AGG_WLD", "data": []}\n]\n')
    doc = readers.read_json_document(spark, os.path.join(folder, "vacc.json"), VACCINATIONS_RAW)
    rows = {r.country: r for r in doc.collect()}
    assert rows["Namibia"].data[0].people_vaccinated == 5.0 and rows["World"].data == []
    with gzip.open(os.path.join(folder, "posts", "2021-01", "part.json.gz"), "wt") as fh:
        fh.write('{"tweet_id": 1, "date": "2021-01-01", "keywords": ["a", null], "location": {"country": "NA"}}\n')
        fh.write('{"tweet_id": 2, "date": "2021-01-01"}\n')
    posts = readers.read_json_lines(spark, os.path.join(folder, "posts"), TWEETS_RAW)
    assert {r.tweet_id: r.location for r in posts.collect()}[2] is None


def test_csv_export_replaces_folder_and_numbers_rows(spark):
    target = run_folder(spark, "t-export")
    spark.createDataFrame([("old",)], "value STRING").write.text(target)
    rows = [
        ("2021-01-01", "NA", "Vubrinôr ", "AFRO", 1, 1, 0, 0),
        ("2021-01-01", "NA", "Vubrinôr ", "AFRO", 1, 1, 0, 0),
        ("2021-01-02", None, 'Say "hi", please', "", -1, 0, None, 0),
    ]
    sinks.write_csv_with_index(spark.createDataFrame(rows, CASES_RAW), target)
    schema = "row_index BIGINT, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CASES_RAW.fields)
    back = spark.read.schema(schema).option("header", True).option("escape", '"').csv(target).collect()
    assert sorted(r.row_index for r in back) == [0, 1, 2]
    # Spark's CSV reader returns an empty quoted field as null, so '' comes back as null.
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted((tuple(r)[1:] for r in back), key=str) == sorted(expected, key=str)


def test_templated_path_reads_one_month(spark):
    root = run_folder(spark, "t-months")
    spark.createDataFrame([(202101, "a"), (202102, "b")], "file_month INT, v STRING").write.partitionBy(
        "file_month"
    ).parquet(root)
    got = readers.read_templated(spark, root + "/file_month={month}", base_path=root, month=202101).collect()
    assert [(r.v, r.file_month) for r in got] == [("a", 202101)]
