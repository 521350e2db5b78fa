"""Loads that start from text files: payments in delimited files with
malformed lines set aside, monthly trip files that arrive over time, and the
fields of JSON events that nobody has declared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmill.sources.schemas import table_schema
from starmill.sources.writers import CSV_OPTIONS, csv_decoded, new_folder, point_table

FILE = StructField("source_file", StringType())
LINE = StructField("line", StringType())


def load_delimited(spark: SparkSession, files: str, schema: StructType, table: str, quarantine: str,
                   sep: str = ";") -> tuple[DataFrame, DataFrame]:
    """Load delimited text files (one header line each) into the typed catalog
    table ``table``, and their malformed lines, as they stand, into
    ``quarantine``. Rows and lines carry the path of their file.

    A line is good if it has as many fields as ``schema`` and each is empty
    (NULL) or reads as its column's type; blank lines are skipped. Every line
    is parsed once: good rows and malformed lines go to two folders of one
    write, in a new folder, and both tables are then pointed to it. So a rerun replaces both, and a run that breaks off replaces neither.
    Returns both tables.
    """
    parsed = (spark.read.schema(StructType([*schema.fields, LINE])).option("recursiveFileLookup", "true")
              .csv(files, sep=sep, header=True, mode="PERMISSIVE", columnNameOfCorruptRecord=LINE.name)
              .select("*", F.col("_metadata.file_path").alias(FILE.name)))
    folder = new_folder(spark, table)
    (parsed.withColumn("malformed", F.col(LINE.name).isNotNull())
           .write.mode("errorifexists").partitionBy("malformed").parquet(folder))
    return (point_table(spark, table, f"{folder}/malformed=false", StructType([*schema.fields, FILE])),
            point_table(spark, quarantine, f"{folder}/malformed=true", StructType([LINE, FILE])))


def monthly_revenue_of_files(payments: DataFrame, malformed: DataFrame) -> DataFrame:
    """Payments, revenue, latest payment and rejected lines of each payment
    file, whose path names its month as ``YYYY-MM``."""
    rows = (payments.select("source_file", "amount", "payment_date", F.lit(1).alias("good"), F.lit(0).alias("bad"))
            .unionByName(malformed.select("source_file", F.lit(0).alias("good"), F.lit(1).alias("bad")), allowMissingColumns=True))
    month = F.to_date(F.concat(F.regexp_extract("source_file", r"(\d{4}-\d{2})[^/]*(/[^/]*)?$", 1), F.lit("-01")))
    return rows.groupBy("source_file").agg(
        F.sum("good").alias("payments"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.max("payment_date").alias("latest_payment"), F.sum("bad").alias("rejected")) \
        .groupBy(month.alias("month")).agg(
            F.sum("payments").alias("payments"), F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
            F.max("latest_payment").alias("latest_payment"), F.sum("rejected").alias("rejected"))


def load_trip_files(spark: SparkSession, files: str, table: str, checkpoint: str, run: int) -> DataFrame:
    """Append the trips of all files under ``files`` that no earlier run loaded
    to the Parquet table at ``table``, marked with the number of this ``run``.

    The folder is read as a stream that ends when everything there is loaded.
    The checkpoint keeps the list of loaded files, and the table's log the
    finished batches, so a run that breaks off can be repeated: the same files
    are loaded again and none of their rows appears twice. Files may arrive in
    any order and however late; a loaded file must not be changed.
    """
    new = (spark.readStream.schema(table_schema("bike_trips")).options(**CSV_OPTIONS, emptyValue="", mode="FAILFAST")
           .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").option("maxFileAge", "36500d").csv(files))
    query = (csv_decoded(new).withColumn("loaded_in_run", F.lit(run)).writeStream.format("parquet")
             .option("path", table).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(table)


def trips_per_file(trips: DataFrame) -> DataFrame:
    """What each monthly trip file brought, and in which run."""
    return trips.groupBy(F.year("start_time").alias("year"), F.month("start_time").alias("month"), "loaded_in_run").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("tripduration").cast("decimal(26,2)").alias("seconds"),
        F.count_distinct("from_station_name").alias("station_names"), F.count_if(F.col("gender").isNull()).alias("without_gender"))


# JSON kinds by the start of the type that Spark gives a value.
JSON_KINDS = {"STRING": "string", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object", "VOID": "null"}


def event_field_catalog(records: DataFrame) -> DataFrame:
    """Which fields the JSON events in ``records.value`` carry, per page: the
    kind of JSON value, the number of events that carry the field, and their
    first and last ``ts``.

    No field is declared and none is guessed from a sample: every event is
    parsed once into its own fields, which are counted before the shuffle. A
    field with values of several kinds lists them all (``number|string``).
    Lines that are no JSON object carry nothing.
    """
    events = records.select(F.try_parse_json("value").alias("event")).select(
        "event", F.try_variant_get("event", "$.page", "string").alias("page"), F.try_variant_get("event", "$.ts", "bigint").alias("ts"))
    fields = events.select("page", "ts", F.explode(F.expr("try_cast(event AS MAP<STRING, VARIANT>)")).alias("field", "content"))
    type_start = F.substring(F.schema_of_variant("content"), 1, max(map(len, JSON_KINDS)))
    types = fields.groupBy("page", "field", type_start.alias("type")).agg(
        F.count(F.lit(1)).alias("records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    kind = F.lit("number")
    for start, name in JSON_KINDS.items():
        kind = F.when(F.coalesce("type", F.lit("VOID")).startswith(start), name).otherwise(kind)
    return types.groupBy("page", "field").agg(
        F.array_join(F.array_sort(F.collect_set(kind)), "|").alias("json_type"), F.sum("records").alias("records"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
