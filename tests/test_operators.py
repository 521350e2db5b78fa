"""Operators checked on small made-up rows against brute-force answers."""

import random

import pytest
from pyspark.sql import functions as F

from starmill.operators.keyed import first_wins, insert_ignore, last_write_wins, upsert
from starmill.operators.numbering import sequence_key, unique_id
from starmill.operators.quality import EmptyTableError, require_rows
from starmill.operators.ranking import top_k, top_with_ties
from starmill.operators.relational import group_concat, lookup_first
from starmill.operators.windows import count_marked_at_or_after


def test_sequence_key_is_gap_free_and_follows_order(spark):
    rows = [(i % 7, f"v{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "k INT, v STRING").repartition(5)
    out = sequence_key(df, "id", order=["k", "v"], start=1).collect()
    assert sorted(r["id"] for r in out) == list(range(1, 501))
    by_id = [(r["k"], r["v"]) for r in sorted(out, key=lambda r: r["id"])]
    assert by_id == sorted(rows)


def test_sequence_key_without_order_and_empty_input(spark):
    df = spark.range(0, 1234).repartition(7)
    ids = [r["n"] for r in sequence_key(df, "n").collect()]
    assert sorted(ids) == list(range(1234))
    empty = spark.createDataFrame([], "x INT")
    assert sequence_key(empty, "n").count() == 0


def test_unique_id_is_unique(spark):
    df = unique_id(spark.range(0, 1000).repartition(4), "uid")
    assert df.select("uid").distinct().count() == 1000


def test_first_and_last_write_wins(spark):
    df = spark.createDataFrame(
        [(1, "b", 2), (1, "a", 3), (1, None, 1), (2, "z", 5), (None, "n", 0)], "k INT, v STRING, t INT")
    first = {r["k"]: r["v"] for r in first_wins(df, ["k"], ["t"]).collect()}
    last = {r["k"]: r["v"] for r in last_write_wins(df, ["k"], ["t"]).collect()}
    assert first == {1: None, 2: "z", None: "n"}
    assert last == {1: "a", 2: "z", None: "n"}


def test_insert_ignore_keeps_existing_rows(spark):
    target = spark.createDataFrame([(1, "old")], "k INT, v STRING")
    batch = spark.createDataFrame([(1, "new"), (2, "b2"), (2, "b1")], "k INT, v STRING")
    out = {r["k"]: r["v"] for r in insert_ignore(target, batch, ["k"], ["v"]).collect()}
    assert out == {1: "old", 2: "b1"}


def test_upsert_updates_listed_columns_only(spark):
    target = spark.createDataFrame([(1, "Ann", "free", 10)], "k INT, name STRING, level STRING, t INT")
    batch = spark.createDataFrame([(1, "Anna", "paid", 20), (1, "Annie", "free", 5), (3, "Cy", "paid", 1)],
                                  "k INT, name STRING, level STRING, t INT")
    out = {r["k"]: (r["name"], r["level"]) for r in upsert(target, batch, ["k"], ["level"], ["t"]).collect()}
    # Target rows come first; among batch rows the latest t wins the update.
    assert out == {1: ("Ann", "paid"), 3: ("Cy", "paid")}


def test_top_k_and_ties(spark):
    df = spark.createDataFrame([("a", 3), ("b", 5), ("c", 5), ("d", 1)], "name STRING, n INT")
    assert [r["name"] for r in top_k(df, [F.col("n").desc(), F.col("name")], 3).collect()] == ["b", "c", "a"]
    assert sorted(r["name"] for r in top_with_ties(df, "n").collect()) == ["b", "c"]
    assert top_with_ties(df.where("n > 10"), "n").count() == 0


def test_lookup_first_never_fans_out(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "k INT, tag STRING")
    dim = spark.createDataFrame([(1, "s2"), (1, "s1"), (3, "s9")], "k INT, sid STRING")
    out = {r["tag"]: r["sid"] for r in lookup_first(df, dim, [("k", "k")], ["sid"], ["sid"]).collect()}
    assert out == {"x": "s1", "y": None, "z": None}


def test_group_concat_sorts_and_skips_nulls(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (2, None)], "g INT, v STRING")
    out = {r["g"]: r["s"] for r in df.groupBy("g").agg(group_concat("v").alias("s")).collect()}
    assert out == {1: "a, b", 2: None}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_suffix_count_matches_brute_force_with_hot_key(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for _ in range(800):
        user = "hot" if rnd.random() < 0.5 else rnd.choice(["a", "b", None, ""])
        ts = None if rnd.random() < 0.03 else rnd.randint(0, 50) * 1000
        rows.append((user, ts, rnd.random() < 0.15))
    df = spark.createDataFrame(rows, "u STRING, ts BIGINT, m BOOLEAN")
    out = count_marked_at_or_after(df, ["u"], "ts", F.col("m"), "n", bucket=F.floor(F.col("ts") / 7000))
    # A NULL time sorts last, so every marked row of its group counts for it;
    # rows with a NULL time count only for NULL-time rows.
    def later_or_equal(t2, ts):
        return True if ts is None else (t2 is not None and t2 >= ts)
    got = sorted((r["u"] or "~", r["ts"] or -1, r["m"], r["n"]) for r in out.collect())
    want = sorted((u or "~", ts or -1, m, sum(1 for u2, t2, m2 in rows if u2 == u and m2 and later_or_equal(t2, ts)))
                  for u, ts, m in rows)
    assert got == want


def test_require_rows_names_first_empty_table(spark):
    full = spark.range(3)
    empty = spark.range(0)
    with pytest.raises(EmptyTableError, match="second"):
        require_rows({"first": full, "second": empty, "third": empty})
    report = require_rows({"first": full}).collect()
    assert report[0]["row_count"] == 3 and report[0]["passed"]


def test_running_sums_range_shares_ties_and_rows_does_not(spark):
    from starmill.operators.windows import running_sum_range, running_sum_rows
    rows = [("u", 3, 1, 1), ("u", 2, 1, 2), ("u", 2, 1, 3), ("u", 1, 1, 4), ("v", 5, 7, 5)]
    df = spark.createDataFrame(rows, "k STRING, ts INT, x INT, tiebreak INT")
    by_range = {r.tiebreak: r.s for r in running_sum_range(df, ["k"], "ts", "x", "s").collect()}
    # Newest first; the two rows at ts=2 share one value.
    assert by_range == {1: 1, 2: 3, 3: 3, 4: 4, 5: 7}
    summed = running_sum_rows(df, ["k"], ["ts", "tiebreak"], {"s": F.col("x"), "n": F.lit(1)}, F.col("ts"))
    assert {r.tiebreak: (r.s, r.n) for r in summed.collect()} == {4: (1, 1), 2: (2, 2), 3: (3, 3), 1: (4, 4), 5: (7, 1)}


def test_running_sums_and_nearest_values_do_not_depend_on_buckets(spark):
    import random
    from starmill.operators.windows import nearest_value, running_sum_rows
    rng = random.Random(3)
    rows = [(rng.choice("aab"), t, rng.choice([None, 1, 2, 3])) for t in rng.sample(range(300), 120)]
    df = spark.createDataFrame(rows, "k STRING, t INT, v INT")

    def expected(k, t):
        before = sorted((x for x in rows if x[0] == k and x[1] < t and x[2] is not None), key=lambda x: x[1])
        after = sorted((x for x in rows if x[0] == k and x[1] > t and x[2] is not None), key=lambda x: x[1])
        so_far = [x[2] for x in rows if x[0] == k and x[1] <= t and x[2] is not None]
        return (before[-1][2] if before else None, after[0][2] if after else None, sum(so_far) if so_far else None)

    want = {(k, t): expected(k, t) for k, t, _ in rows}
    for width in (1, 7, 1000):
        bucket = F.floor(F.col("t") / width)
        got = nearest_value(df, ["k"], "t", "v", "before", bucket)
        got = nearest_value(got, ["k"], "t", "v", "after", bucket, later=True)
        got = running_sum_rows(got, ["k"], ["t"], {"s": F.col("v")}, bucket)
        assert {(r.k, r.t): (r.before, r.after, r.s) for r in got.collect()} == want
