"""Loads from text files that the tests write; all lines are made up."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.plans import file_loads
from starmill.sources.schemas import table_schema
from starmill.sources.writers import CSV_OPTIONS, csv_encoded


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_malformed_lines_are_set_aside(spark, scratch, database):
    schema = StructType.fromDDL("id bigint, amount decimal(5,2), paid timestamp_ntz")
    header = "id;amount;paid\n"
    _write(f"{scratch}/in/2021-03.csv", header + "1;2.50;2021-03-01 10:00:00.123456\n2;;\n3\n4;n/a;2021-03-01 10:00:00\n5;1.00;2021-03-01;more\n")
    _write(f"{scratch}/in/2021-04.csv", header + "x;1.00;2021-04-01 00:00:00\n")
    load = lambda: file_loads.load_delimited(spark, f"{scratch}/in", schema, f"{database}.paid", f"{database}.lines")
    good, bad = load()
    assert {tuple(r)[:3] for r in good.collect()} == {(1, Decimal("2.50"), dt.datetime(2021, 3, 1, 10, 0, 0, 123456)), (2, None, None)}
    assert {(r.line, r.source_file[-11:]) for r in bad.collect()} == {
        ("3", "2021-03.csv"), ("4;n/a;2021-03-01 10:00:00", "2021-03.csv"), ("5;1.00;2021-03-01;more", "2021-03.csv"),
        ("x;1.00;2021-04-01 00:00:00", "2021-04.csv")}
    load()
    assert (spark.table(f"{database}.paid").count(), spark.table(f"{database}.lines").count()) == (2, 4)


def test_a_load_without_malformed_lines(spark, scratch, database):
    _write(f"{scratch}/in/a.csv", "id\n1\n2\n")
    good, bad = file_loads.load_delimited(spark, f"{scratch}/in", StructType.fromDDL("id int"), f"{database}.clean", f"{database}.lines")
    assert (good.count(), bad.count()) == (2, 0)


def _trips(spark, *ids):
    names = ['Quay, "North"', " outer\r\nlines\\n ", "", None, "Straße 🚲"]
    blank = spark.createDataFrame([], table_schema("bike_trips"))
    some = spark.createDataFrame([(i, dt.datetime(2018, i, 1, 0, 0, 0, 5), names[i % 5]) for i in ids],
                                 "trip_id bigint, start_time timestamp_ntz, from_station_name string")
    return blank.unionByName(some, allowMissingColumns=True)


def test_trip_files_load_once_and_survive_a_broken_run(spark, scratch):
    arrive = lambda df: csv_encoded(df).write.mode("append").options(**CSV_OPTIONS, emptyValue='""').csv(f"{scratch}/in")
    load = lambda run: file_loads.load_trip_files(spark, f"{scratch}/in", f"{scratch}/trips", f"{scratch}/checkpoint", run)
    first, second = _trips(spark, 1, 2, 3), _trips(spark, 4, 5)
    arrive(first)
    assert load(1).count() == 3
    arrive(second)
    load(2)
    # As if the second run had broken off after writing its rows, before noting that it was done.
    os.remove(f"{scratch}/checkpoint/commits/1")
    os.remove(f"{scratch}/checkpoint/commits/.1.crc")
    loaded = load(3)
    assert {(r.trip_id, r.loaded_in_run) for r in loaded.collect()} == {(1, 1), (2, 1), (3, 1), (4, 2), (5, 2)}
    assert sorted(loaded.drop("loaded_in_run").collect(), key=str) == sorted(first.unionByName(second).collect(), key=str)


def test_fields_of_undeclared_events(spark):
    lines = ['{"page": "Home", "ts": 5, "song": "", "rare": {"a": 1}}', '{"page": "Home", "ts": 3, "song": 7, "Song": "x"}',
             '{"ts": 9}', "no json", "[1]", None]
    got = {tuple(r) for r in file_loads.event_field_catalog(spark.createDataFrame([(x,) for x in lines], "value string")).collect()}
    assert got == {("Home", "page", "string", 2, 3, 5), ("Home", "ts", "number", 2, 3, 5), ("Home", "song", "number|string", 2, 3, 5),
                   ("Home", "Song", "string", 1, 3, 3), ("Home", "rare", "object", 1, 5, 5), (None, "ts", "number", 1, 9, 9)}


def test_kinds_of_values_in_undeclared_events(spark):
    values = ["1", "2.5", "-3e300", "true", "[true]", '["x"]', '{"a": {"b": 1}}', "{}", "null", '"x"']
    rows = spark.createDataFrame([(f'{{"ts": {i}, "v": {v}, "n": {i / 4 if i % 2 else i}}}',) for i, v in enumerate(values)], "value string")
    got = {tuple(r) for r in file_loads.event_field_catalog(rows.union(rows)).collect()}
    assert got == {(None, "v", "array|boolean|null|number|object|string", 20, 0, 9), (None, "n", "number", 20, 0, 9), (None, "ts", "number", 20, 0, 9)}


def test_page_and_time_are_read_once_for_all_fields_of_an_event(spark):
    rows = spark.createDataFrame([('{"page": "Home", "ts": 5}',)], "value string")
    plan = file_loads.event_field_catalog(rows)._jdf.queryExecution().optimizedPlan().toString()
    for_each_field, for_each_event = plan.split("Generate explode")
    assert "try_variant_get" in for_each_event and "try_variant_get" not in for_each_field
    assert for_each_field.count("schemaOfVariant(") == 1
