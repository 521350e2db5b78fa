"""Readers for raw inputs: JSON trees, delimited text, plain text lines,
gzip parts, file listings and dated paths. Each is one distributed scan;
none reads files one by one on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.sources.schemas import table_schema


def _schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_json_tree(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """All ``*.json`` files under a nested folder, compressed ones such as
    ``*.json.gz`` too, one JSON object per line, read with a declared schema."""
    return (spark.read.schema(_schema(schema))
                 .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.{json,json.*}")
                 .json(root))


def read_json_inferred(spark: SparkSession, path_glob: str, sampling_ratio: float = 1.0) -> DataFrame:
    """JSON from a wildcard path with the (nested) schema inferred."""
    return spark.read.option("samplingRatio", sampling_ratio).json(path_glob)


def stage_json_auto(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Typed staging where JSON keys are matched to columns by name
    (case-insensitively); values that do not fit a column's type become NULL
    instead of failing the load."""
    target = _schema(schema)
    raw = spark.read.option("primitivesAsString", "true").json(path)
    lower = {c.lower(): c for c in raw.columns}
    cols = []
    for f in target.fields:
        src = lower.get(f.name.lower())
        value = F.col(f"`{src}`").try_cast(f.dataType) if src else F.lit(None).cast(f.dataType)
        cols.append(value.alias(f.name))
    return raw.select(*cols)


def stage_json_paths(spark: SparkSession, path: str, mapping: dict[str, tuple[str, str]]) -> DataFrame:
    """Typed staging by JSON path: ``mapping`` is column -> (JSONPath, SQL
    type). A type of ``epoch_ms`` turns epoch milliseconds into a UTC
    timestamp. Every line is parsed once; a line that is no JSON gives NULLs."""
    from starmill.functions.time import utc_from_epoch_ms
    lines = spark.read.text(path)
    parsed, cols = F.try_parse_json("value"), []
    for name, (json_path, sql_type) in mapping.items():
        raw = F.try_variant_get(parsed, json_path, "string")
        if sql_type == "epoch_ms":
            cols.append(utc_from_epoch_ms(raw.try_cast("bigint")).alias(name))
        else:
            cols.append(raw.try_cast(sql_type).alias(name))
    return lines.select(*cols)


def read_csv_dir(spark: SparkSession, path: str) -> DataFrame:
    """Every CSV file of a folder, header row skipped in each, all columns
    as text; quoted fields may hold commas and doubled quotes."""
    return spark.read.option("header", "true").option("escape", '"').option("multiLine", "true").csv(path)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Delimited file with a header and inferred column types."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=True)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
                   header: bool = False, fail_fast: bool = True) -> DataFrame:
    """Positional typed load with a chosen delimiter; malformed values fail
    the load (``FAILFAST``) unless ``fail_fast`` is off."""
    return spark.read.csv(path, schema=_schema(schema), sep=sep, header=header,
                          mode="FAILFAST" if fail_fast else "PERMISSIVE", escape='"')


def read_gzip_prefix(spark: SparkSession, prefix: str, schema: StructType | str, sep: str = ",",
                     partitions: int | None = None) -> DataFrame:
    """All parts under a prefix (gzip or plain), in parallel across files.

    A single gzip file cannot be split, so it is read by one task; pass
    ``partitions`` to spread the rows out again before further work.
    """
    df = spark.read.csv(prefix if prefix.endswith("*") else prefix + "*", schema=_schema(schema), sep=sep)
    return df.repartition(partitions) if partitions else df


def read_csv_arrays(spark: SparkSession, path: str, schema: StructType | str,
                    array_col: str, sep: str = ",") -> DataFrame:
    """Headerless CSV whose ``array_col`` is an array literal such as
    ``{a,b}``; ``{}`` gives an empty array."""
    df = spark.read.csv(path, schema=_schema(schema), sep=sep, escape='"')
    inner = F.regexp_replace(F.col(array_col), r"^\{|\}$", "")
    return df.withColumn(array_col, F.when(inner == "", F.array().cast("array<string>"))
                         .otherwise(F.split(inner, ",")))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``) of plain or gzip text."""
    return spark.read.text(path)


def file_manifest(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """A table of the files under ``root`` matching ``glob``: path, size and
    modification time. File contents are not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", glob).load(root)
                 .select("path", "length", "modificationTime"))


def read_period(spark: SparkSession, template: str, year: int, month: int,
                schema: StructType | str | None = None, fmt: str = "csv", **options) -> DataFrame:
    """Only the files of one year and month, with the path rendered from a
    template such as ``.../{year}/{month:02d}/*.csv``."""
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(_schema(schema))
    return reader.format(fmt).load(template.format(year=year, month=month))


def read_declared(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Parquet at ``path`` read with the declared schema of raw ``table``."""
    return spark.read.schema(table_schema(table)).parquet(path)
