"""Readers and writers on small made-up files written by the test."""

import gzip
import json
import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starmill.sources import readers
from starmill.sources.writers import append_rows, replace_partitioned, replace_partitions, replace_table, write_clustered, written_counts


def _write(path, text, opener=open):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with opener(path, "wt", encoding="utf-8") as f:
        f.write(text)


def test_json_tree_reads_every_nested_file(spark, scratch):
    # Made-up song records, one per file, three folders deep.
    for i, sub in enumerate(["A/A/A", "A/B/C", "B/C/D"]):
        _write(f"{scratch}/songs/{sub}/song{i}.json", json.dumps({"song_id": f"S{i}", "duration": 1.5 * i}))
    _write(f"{scratch}/songs/A/notes.txt", "not json")
    df = readers.read_json_tree(spark, f"{scratch}/songs", "song_id STRING, duration DOUBLE")
    assert sorted(r.song_id for r in df.collect()) == ["S0", "S1", "S2"]


def test_json_tree_with_compressed_files(spark, scratch):
    spark.createDataFrame([("S1", "a"), ("S2", "b")], "song_id string, part string").write.partitionBy("part").json(f"{scratch}/songs", compression="gzip")
    assert sorted(r.song_id for r in readers.read_json_tree(spark, f"{scratch}/songs", "song_id STRING").collect()) == ["S1", "S2"]


def test_json_inferred_and_staging(spark, scratch):
    # Made-up events: a nested field and values that do not fit their column types.
    lines = [{"userId": "7", "ts": 1000, "page": "Home", "meta": {"a": 1}},
             {"userId": "x", "ts": "oops", "page": "NextSong"}]
    _write(f"{scratch}/log/2018/11/events.json", "\n".join(json.dumps(x) for x in lines))
    inferred = readers.read_json_inferred(spark, f"{scratch}/log/*/*/*.json")
    assert "meta" in inferred.columns
    auto = readers.stage_json_auto(spark, f"{scratch}/log/2018/11", "userid BIGINT, ts BIGINT, page STRING")
    rows = sorted(auto.collect(), key=lambda r: r.page)
    assert [(r.userid, r.ts) for r in rows] == [(7, 1000), (None, None)]
    paths = readers.stage_json_paths(spark, f"{scratch}/log/2018/11",
                                     {"page": ("$.page", "string"), "at": ("$.ts", "epoch_ms"),
                                      "a": ("$.meta.a", "int")})
    got = {r.page: (r.at, r.a) for r in paths.collect()}
    assert got["Home"][1] == 1 and got["Home"][0].second == 1 and got["NextSong"] == (None, None)


def test_csv_readers(spark, scratch):
    # Made-up daily event files with quoted commas.
    for day in (1, 2):
        _write(f"{scratch}/events/2018-11-0{day}-events.csv",
               'artist,location\n"A","Town, ST"\n"B ""Q""",""\n')
    df = readers.read_csv_dir(spark, f"{scratch}/events")
    assert df.count() == 4 and sorted({r.location for r in df.collect()}, key=str)[1] == "Town, ST"
    _write(f"{scratch}/rent.csv", "id;amount;day\n1;2.5;2021-01-03\n2;1.0;2021-02-01\n")
    inferred = readers.read_csv_inferred(spark, f"{scratch}/rent.csv", sep=";")
    assert dict(inferred.dtypes)["amount"] == "double"
    typed = readers.read_csv_typed(spark, f"{scratch}/rent.csv", "id INT, amount DOUBLE, day DATE", sep=";",
                                   header=True)
    assert typed.agg(F.sum("amount")).first()[0] == 3.5
    _write(f"{scratch}/bad.csv", "1;x;2021-01-03\n")
    with pytest.raises(Exception):
        readers.read_csv_typed(spark, f"{scratch}/bad.csv", "id INT, amount DOUBLE, day DATE", sep=";").collect()


def test_gzip_parts_text_and_arrays(spark, scratch):
    for i in range(3):
        _write(f"{scratch}/tickets/part-{i}.csv.gz", f"{i};a\n{i};b\n", opener=gzip.open)
    parts = readers.read_gzip_prefix(spark, f"{scratch}/tickets/part-", "n INT, v STRING", sep=";", partitions=4)
    assert parts.count() == 6 and parts.rdd.getNumPartitions() == 4
    lines = readers.read_text_lines(spark, f"{scratch}/tickets/part-0.csv.gz")
    assert [r.value for r in lines.collect()] == ["0;a", "0;b"]
    _write(f"{scratch}/reviews.csv", '1,"{a,b}"\n2,"{}"\n')
    arrays = readers.read_csv_arrays(spark, f"{scratch}/reviews.csv", "id INT, tags STRING", "tags")
    assert {r.id: r.tags for r in arrays.collect()} == {1: ["a", "b"], 2: []}


def test_manifest_and_period(spark, scratch):
    for month in (1, 2):
        _write(f"{scratch}/trips/2018/{month:02d}/trips.csv", f"{month},x\n")
    manifest = readers.file_manifest(spark, f"{scratch}/trips", "*.csv")
    assert manifest.count() == 2 and set(manifest.columns) == {"path", "length", "modificationTime"}
    feb = readers.read_period(spark, f"{scratch}/trips/{{year}}/{{month:02d}}/*.csv", 2018, 2,
                              schema="month INT, v STRING")
    assert [r.month for r in feb.collect()] == [2]


def test_partitioned_and_clustered_writes(spark, database):
    df = spark.createDataFrame([(2018, 1, "a"), (2018, 1, "b"), (2018, 2, "c"), (2019, 1, "d")],
                               "year INT, month INT, v STRING")
    table, months = f"{database}.p", ["year", "month"]
    now = lambda: sorted(r.v for r in spark.table(table).collect())
    assert replace_partitions(df, table, months).where("year = 2018 AND month = 1").count() == 2
    # Replacing one partition leaves the others; one that is covered but has no rows is emptied.
    replace_partitions(df.where("month = 2").withColumn("v", F.lit("z")), table, months, covered=[(2019, 1), (2020, 7)])
    assert now() == ["a", "b", "z"]
    replace_partitions(df.where("false"), table, months, covered=[(2018, 1)])
    assert now() == ["z"]
    # A whole-table write replaces every partition.
    replace_partitioned(df.where("year = 2019"), table, months)
    assert now() == ["d"]
    for rows in (df, df.limit(1)):
        write_clustered(rows, f"{database}.c", 4, ["v"], ["year"])
    assert spark.table(f"{database}.c").count() == 1


def test_replaced_files_are_never_removed(spark, database, scratch):
    import glob
    first = replace_table(spark.createDataFrame([(1,)], "x INT"), f"{database}.t")
    replace_table(spark.createDataFrame([(2,), (3,)], "x INT"), f"{database}.t")
    assert sorted(r.x for r in spark.table(f"{database}.t").collect()) == [2, 3]
    assert len(glob.glob(f"{scratch}/{database}/t/*/_SUCCESS")) == 2 and [r.x for r in first.collect()] == [1]


def test_a_failed_replacement_changes_nothing(spark, database):
    replace_table(spark.createDataFrame([(1,)], "x INT"), f"{database}.t")
    with pytest.raises(Exception):
        replace_table(spark.range(3).select(F.raise_error(F.lit("broken on purpose")).cast("int").alias("x")), f"{database}.t")
    assert [r.x for r in spark.table(f"{database}.t").collect()] == [1]


def test_managed_tables_are_refused(spark, database):
    spark.range(2).write.saveAsTable(f"{database}.managed")
    with pytest.raises(ValueError, match="managed"):
        replace_table(spark.range(1), f"{database}.managed")
    assert spark.table(f"{database}.managed").count() == 2


def test_many_small_partitions_have_one_file_each(spark, database, scratch):
    import glob
    df = spark.range(0, 1000).selectExpr("id", "id % 30 AS p")
    assert sorted(r.id for r in replace_partitioned(df, f"{database}.small", ["p"], many_small=True).collect()) == list(range(1000))
    assert len(glob.glob(f"{scratch}/{database}/small/*/p=*/*.parquet")) == 30


@pytest.mark.parametrize("shape", [{"many_small": True}, {"in_order": True}, {}])
def test_rows_are_counted_while_they_are_written(spark, database, shape):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (2, None), (3, "")], "x INT, p STRING")
    for rows in (df, df.where("false")):
        counted = Observation()
        table = replace_partitioned(rows.orderBy("p"), f"{database}.counted", ["p"], rows=counted, **shape)
        got = {tuple(r) for r in written_counts(spark, {"read": table, "counted": counted}).collect()}
        assert got == {("read", rows.count()), ("counted", rows.count())}


def test_replacing_with_nothing_and_appending(spark, database):
    for table, write in ((f"{database}.p", lambda df, t: replace_partitioned(df, t, ["year"])), (f"{database}.t", replace_table)):
        write(spark.createDataFrame([(1, 2018)], "x INT, year INT"), table)
        assert write(spark.createDataFrame([], "x INT, year INT"), table).count() == 0
    row = spark.createDataFrame([(2018, 1)], "year INT, x INT")
    for table in (f"{database}.t", f"{database}.t", f"{database}.new"):
        assert {tuple(r) for r in append_rows(row, table).select("x", "year").collect()} == {(1, 2018)}
    assert (spark.table(f"{database}.t").count(), spark.table(f"{database}.new").count()) == (2, 1)
