"""Writers: tables of the catalog (plain, partitioned, clustered), CSV, and row
counts of what was written.

Every write puts its files into a new folder and then lets the table's name stand
for them. So a rerun replaces a table, a run that breaks off changes nothing, a
plain read of the table gives exactly its current rows, and no file is ever removed.
Only external tables are replaced: dropping a managed one would delete its data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A CSV field holding this marker is read back as NULL, which keeps NULL and
# the empty string apart through a CSV round trip.
CSV_NULL_MARKER = "\\N"


def new_folder(spark: SparkSession, table: str) -> str:
    """A folder for new files of ``table``, in the folder of its database."""
    database, _, name = table.rpartition(".")
    root = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    return f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex[:12]}"


def forget_table(spark: SparkSession, table: str) -> None:
    """Drop the external table ``table`` if there is one; its files stay."""
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} is a managed table; refusing to replace it")
        spark.sql(f"DROP TABLE {table}")


def point_table(spark: SparkSession, table: str, path: str, columns: StructType, source: str = "parquet",
                **options: str) -> DataFrame:
    """Let ``table`` stand for the files at ``path`` from now on."""
    forget_table(spark, table)
    return spark.catalog.createTable(table, path=path, source=source, schema=columns, **options)


def _replace(df: DataFrame, table: str, partition_by: Sequence[str] = (), buckets: int = 0, bucket_by: Sequence[str] = (),
             sort_by: Sequence[str] = ()) -> DataFrame:
    spark, fresh = df.sparkSession, f"{table}_{uuid.uuid4().hex[:12]}"
    writer = df.write.format("parquet").option("path", new_folder(spark, table))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if buckets:
        writer = writer.bucketBy(buckets, *bucket_by)
        writer = writer.sortBy(*sort_by) if sort_by else writer
    writer.saveAsTable(fresh)
    forget_table(spark, table)
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {table}")
    return spark.table(table)


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Store ``df`` as the Parquet table ``table``, in place of its earlier rows."""
    return _replace(df, table)


def append_rows(df: DataFrame, table: str) -> DataFrame:
    """Add ``df`` to the rows of ``table``, matching columns by name; the table is
    created if it does not exist."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        return replace_table(df, table)
    df.select(*spark.table(table).columns).write.insertInto(table)
    return spark.table(table)


def replace_partitioned(df: DataFrame, table: str, partition_by: Sequence[str], many_small: bool = False,
                        in_order: bool = False, rows: Observation | None = None) -> DataFrame:
    """Store ``df`` partitioned by ``partition_by``, in place of the table's rows.

    Rows are rebalanced on the partition columns: adaptive execution puts small
    partitions together and splits a very large one over several tasks. With
    ``many_small`` partitions, where creating files takes the time, they are dealt
    to all shuffle partitions instead, one file each. Rows that are ``in_order``
    of the partition columns within each task are written where they are, without
    a shuffle or a sort. ``rows`` counts the rows as they are written, for
    :func:`written_counts`.
    """
    if many_small and not in_order:
        df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by)
    elif not in_order:
        df = df.hint("rebalance", *partition_by)
    # Counted after the shuffle: a task that is run again there is counted once.
    return _replace(df.observe(rows, F.count(F.lit(1)).alias("row_count")) if rows else df, table, partition_by)


def replace_partitions(df: DataFrame, table: str, partition_by: Sequence[str], covered: Iterable[Sequence] = ()) -> DataFrame:
    """Replace the partitions of ``table`` that ``df`` has rows for; those listed in
    ``covered`` are emptied if it has none. All other partitions stay untouched."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        return replace_partitioned(df, table, partition_by)
    fresh = f"{table}_{uuid.uuid4().hex[:12]}"
    replace_partitioned(df, fresh, partition_by)
    # One row per partition written, such as year=2018/month=6.
    written = [r[0] for r in spark.sql(f"SHOW PARTITIONS {fresh}").collect()]
    folder = spark.sql(f"DESCRIBE FORMATTED {fresh}").where("col_name = 'Location'").first()["data_type"]
    forget_table(spark, fresh)
    spec = lambda values: "PARTITION (" + ", ".join(f"{c} = '{v}'" for c, v in zip(partition_by, values)) + ")"
    new = {name: spec(part.split("=", 1)[1] for part in name.split("/")) for name in written}
    old = dict.fromkeys([*new.values(), *map(spec, covered)])
    if old:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(old)}")
    if new:
        spark.sql(f"ALTER TABLE {table} ADD " + " ".join(f"{p} LOCATION '{folder}/{name}'" for name, p in new.items()))
    return spark.table(table)


def write_clustered(df: DataFrame, table: str, buckets: int, dist: Sequence[str], sort: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` bucketed on ``dist`` and sorted on ``sort``, in place of the
    table's rows. Tables bucketed the same way on their join key are joined
    without a shuffle; sorted files let Parquet statistics skip row groups."""
    return _replace(df, table, buckets=buckets, bucket_by=dist, sort_by=sort)


def write_query_table(df: DataFrame, table: str, buckets: int, bucket_by: str, sort: Sequence[str]) -> DataFrame:
    """Store a keyed query table: bucketed on ``bucket_by`` and sorted inside each
    file, so a lookup opens only the files of the buckets asked for and finds its
    rows side by side.

    Rows are dealt to as many partitions as there are buckets, by the same
    hash: a bucket is one file, or several where adaptive execution splits a
    key that holds a large share of the rows.
    """
    return write_clustered(df.hint("rebalance", buckets, bucket_by), table, buckets, [bucket_by], sort)


# How CSV files are written and read back: quotes doubled, outer spaces kept.
CSV_OPTIONS = {"header": "true", "escape": '"', "nullValue": CSV_NULL_MARKER, "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Inside a field a backslash and the two line breaks are written as these, so
# that every record is one line, large files can be read in splits, and no
# text looks like the NULL marker.
CSV_ESCAPES = (("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r"))


def csv_encoded(df: DataFrame) -> DataFrame:
    """``df`` with its text columns escaped for a CSV file."""
    return _text_values(df, CSV_ESCAPES)


def csv_decoded(df: DataFrame) -> DataFrame:
    """``df`` as it was before :func:`csv_encoded`."""
    return _text_values(df, [(escaped, text) for text, escaped in reversed(CSV_ESCAPES)])


def _text_values(df: DataFrame, changes: Sequence[tuple[str, str]]) -> DataFrame:
    def changed(c: Column) -> Column:
        for old, new in changes:
            c = F.replace(c, F.lit(old), F.lit(new))
        return c
    return df.select(*[changed(df[c]).alias(c) if kind == "string" else df[c] for c, kind in df.dtypes])


def write_csv(df: DataFrame, table: str, quote_all: bool = True) -> DataFrame:
    """Write CSV files with a header, every field quoted when ``quote_all``, let
    ``table`` stand for them, and return the rows read back with their declared
    schema. NULL, the empty string, line breaks and outer spaces all survive, and
    each record is one line."""
    spark, folder = df.sparkSession, new_folder(df.sparkSession, table)
    csv_encoded(df).write.options(**CSV_OPTIONS, quoteAll=str(quote_all).lower(), emptyValue='""').csv(folder)
    return csv_decoded(point_table(spark, table, folder, df.schema, "csv", **CSV_OPTIONS, emptyValue="", mode="FAILFAST"))


def written_counts(spark: SparkSession, tables: Mapping[str, DataFrame | Observation]) -> DataFrame:
    """Row counts of written tables (name -> the table as read back from
    storage), as a small DataFrame (table_name, row_count). A table of many small
    files, which would all be listed and opened again, is better given as the
    observation that counted its rows as they were written."""
    rows = [(name, t.get["row_count"] if isinstance(t, Observation) else t.count()) for name, t in tables.items()]
    for name, count in rows:
        print(f"{name}: {count} rows")
    return spark.createDataFrame(rows, "table_name STRING, row_count BIGINT")
