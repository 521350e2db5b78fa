"""Generic operators and functions on small made-up rows."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from starmill.functions import keys, nested, time as tm, user
from starmill.operators import basic, loads
from starmill.sources.writers import append_rows


def test_set_difference_and_preview(spark):
    a = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k INT")
    b = spark.createDataFrame([(1,), (None,)], "k INT")
    # Set difference treats NULL as equal to NULL, unlike an anti-join.
    assert [r.k for r in basic.except_distinct(a, b).collect()] == [2]
    assert [r.k for r in basic.preview(a, 2, [F.col("k").desc()]).collect()] == [2, 2]


def test_sql_with_bound_parameters(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "k INT, v STRING")
    out = basic.run_sql(spark, "SELECT v FROM t WHERE k = :k", {"t": df}, {"k": 2})
    assert [r.v for r in out.collect()] == ["y"]


def test_table_maintenance(spark, scratch):
    names = loads.reset_tables(spark, "starmill_test", {"albums": "id BIGINT, name STRING"}, scratch)
    append_rows(spark.createDataFrame([("a", 1), ("a", 1)], "name STRING, id BIGINT"), names[0])
    assert spark.table(names[0]).count() == 2
    loads.reset_tables(spark, "starmill_test", {"albums": "id BIGINT, name STRING"}, scratch)
    assert spark.table(names[0]).count() == 0
    df = spark.createDataFrame([(1, None)], "id INT, rating STRING")
    filled = loads.apply_defaults(df, {"rating": "G", "rental_rate": 4.99},
                                  {"rating": "string", "rental_rate": "decimal(4,2)"}).first()
    assert filled.rating is None and float(filled.rental_rate) == 4.99
    target = spark.createDataFrame([(1, "a", dt.datetime(2020, 1, 1)), (2, "b", dt.datetime(2020, 1, 1))],
                                   "id INT, v STRING, last_update TIMESTAMP_NTZ")
    updates = spark.createDataFrame([(2, "B")], "id INT, v STRING")
    stamped = {r.id: (r.v, r.last_update) for r in loads.stamp_updates(
        target, updates, ["id"], F.lit("2022-05-05 00:00:00").cast("timestamp_ntz")).collect()}
    assert stamped == {1: ("a", dt.datetime(2020, 1, 1)), 2: ("B", dt.datetime(2022, 5, 5))}
    child = spark.createDataFrame([(10, 1), (11, 2)], "child INT, parent INT")
    moved = loads.cascade_keys(child, spark.createDataFrame([(2, 20)], "old_key INT, new_key INT"), "parent")
    assert {r.child: r.parent for r in moved.collect()} == {10: 1, 11: 20}


def test_scalar_functions(spark):
    df = spark.createDataFrame([("2019-03-01 10:00:00", "12", 3.9, 100.0, 80.0),
                                ("nonsense", "x", None, 0.0, 5.0)],
                               "t STRING, s STRING, f DOUBLE, before DOUBLE, after DOUBLE")
    out = df.select(tm.parse_timestamp("t", "yyyy-MM-dd HH:mm:ss").alias("ts"),
                    keys.pct_change("before", "after").alias("pct")).collect()
    assert out[0].ts == dt.datetime(2019, 3, 1, 10) and out[1].ts is None
    assert out[0].pct == 20.0 and out[1].pct is None
    cast = keys.cast_values(df, {"s": "int", "f": "int"}).collect()
    assert (cast[0].s, cast[0].f, cast[1].s) == (12, 3, None)
    d = spark.createDataFrame([(dt.date(2022, 5, 31),)], "d DATE")
    assert d.select(tm.months_before("d", 3)).first()[0] == dt.date(2022, 2, 28)
    lo, hi = tm.month_bounds("d")
    assert d.select(lo, hi).first() == (dt.date(2022, 5, 1), dt.date(2022, 5, 31))


def test_nested_helpers(spark):
    df = spark.createDataFrame([('{"title": "T", "tags": ["a", "b"]}', {"host": "h"}),
                                ("not json", {})], "raw STRING, m MAP<STRING, STRING>")
    parsed = nested.parse_json_column(df, "raw", "title STRING, tags ARRAY<STRING>", "data")
    fields = nested.struct_fields(parsed, {"title": "data.title"})
    assert [r.title for r in fields.collect()] == ["T", None]
    assert [r.host for r in nested.map_to_columns(df, "m", ["host"]).collect()] == ["h", None]
    exploded = nested.explode_array(parsed.select("data.tags"), "tags", "tag", position="pos")
    assert [(r.tag, r.pos) for r in exploded.collect()] == [("a", 1), ("b", 2)]


def test_user_functions_run_in_batches(spark):
    shout = user.map_column(lambda s: s.str.upper())
    df = spark.createDataFrame([("a",), ("b",)], "v STRING")
    assert sorted(r[0] for r in df.select(shout("v")).collect()) == ["A", "B"]
    user.sql_function(spark, "starmill_len", lambda s: s.str.len(), "int")
    df.createOrReplaceTempView("letters")
    assert spark.sql("SELECT sum(starmill_len(v)) FROM letters").first()[0] == 2
    recs = user.map_records(df, lambda v: {"first": v[:1]} if v != "b" else None, "v", "m")
    assert {r.v: r.m for r in recs.collect()} == {"a": {"first": "a"}, "b": None}
