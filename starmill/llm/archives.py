"""Web archives (WARC) with revisit records for repeated payloads.

Payload digests are shuffled without the payloads: of all records with equal
payloads one is the original and keeps its payload, the others become revisit
records that name it. Archives are written and read by Spark's own text
format, cut at the record separator, so a lost executor costs only its tasks.
"""

from __future__ import annotations

import base64
import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VERSION = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bounds the size of one archive file, which one task reads.
RECORDS_PER_FILE = 20_000
_HEADERS = {"type": "WARC-Type", "uri": "WARC-Target-URI", "digest": "WARC-Payload-Digest", "record_id": "WARC-Record-ID",
            "refers_to": "WARC-Refers-To", "length": "Content-Length"}


@F.arrow_udf(StringType())
def _base32(digest: pa.Array) -> pa.Array:
    return pa.array([d and base64.b32encode(bytes.fromhex(d)).decode() for d in digest.to_pylist()], pa.string())


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Decide which records keep their payload.

    ``records`` has ``record_key``, ``uri`` and ``payload``; other columns are left
    out. Of equal payloads the record with the largest key is the original; of rows
    that repeat this key, the one with the smallest address. Every row gives one
    record: with ``digest`` (SHA-1 in base 32, a null payload counts as empty), with
    ``copy``, which tells repeated rows apart, and with ``refers_to``, the original's
    key, null for originals. Only keys and digests are grouped; each payload moves
    once, to its own key. An empty table stays empty.
    """
    hashed = records.select("record_key", "uri", "payload", F.sha1(F.coalesce("payload", F.lit(""))).alias("hash"))
    hashed = hashed.withColumn("place", F.struct("record_key", "hash"))  # equal also where the key is null
    headers = hashed.select("record_key", "hash").distinct()
    originals = headers.groupBy(F.col("hash").alias("original_hash")).agg(F.max("record_key").alias("original_key"))
    resolved = headers.join(originals, F.col("hash") == F.col("original_hash")).select(
        F.struct("record_key", "hash").alias("place"), "original_key")
    numbered = hashed.join(resolved, "place").withColumn("copy", F.row_number().over(Window.partitionBy("place").orderBy("uri")))
    original = F.col("record_key").eqNullSafe(F.col("original_key")) & (F.col("copy") == 1)
    return numbered.select("record_key", "uri", "payload", _base32("hash").alias("digest"), "copy", (~original).alias("is_revisit"),
                           F.when(~original, F.col("original_key")).alias("refers_to"))


def _one_line(text: Column) -> Column:
    return F.regexp_replace(text, r"[\r\n]+", " ")


def _name(key: str, copy: Column) -> Column:
    """A record's name: no two records share key, payload and copy."""
    return F.concat(F.lit("<urn:record:"), F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(":"), F.col("digest"),
                    F.lit(":"), copy.cast("string"), F.lit(">"))


def write_archives(records: DataFrame, path: str, written: dt.datetime | None = None) -> None:
    """Write resolved records as gzip-compressed archives with fresh headers, dated
    ``written`` (now, if not given). Revisit records carry no payload. Line breaks
    in addresses become spaces."""
    date = (written or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = F.col("is_revisit")
    body = F.when(revisit, F.lit("")).otherwise(F.coalesce("payload", F.lit("")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    text = F.concat(
        F.lit(VERSION), line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", _name("record_key", F.col("copy"))), line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", _one_line(F.col("uri"))), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", _name("refers_to", F.lit(1))), line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(F.lit("")),
        line("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"), body)
    records.select(text.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _parse(pieces: Iterator[bytes]) -> Iterator[dict]:
    """Records from the pieces between version lines. A payload that holds a
    version line itself is put together again by its declared length."""
    mark, record, fields, need = VERSION.encode(), b"", {}, 0
    for piece in pieces:
        if record:
            record += mark + piece
        else:
            head = piece.partition(RECORD_END.encode())[0]
            lines = [x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")]
            fields = {k.strip().lower(): v.strip() for k, _, v in lines}
            if "content-length" not in fields:
                continue  # the empty piece before the first version line
            record, need = piece, len(head) + 4 + int(fields["content-length"])
        if len(record) >= need:
            found = {k: fields.get(h.lower()) for k, h in _HEADERS.items()}
            found["length"] = int(found["length"])
            yield found | {"payload": record[need - found["length"]:need]}
            record = b""


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzip-compressed archives: headers, null where absent, and payload bytes."""
    schema = "type string, uri string, digest string, record_id string, refers_to string, length bigint, payload binary"
    fields = [*_HEADERS, "payload"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        types = pa.schema([(f, {"length": pa.int64(), "payload": pa.binary()}.get(f, pa.string())) for f in fields])
        for record in _parse(piece.as_py() for batch in batches for piece in batch.column(0)):
            rows.append(record)
            size += record["length"] + 500
            if size > 4 << 20:
                yield pa.RecordBatch.from_pylist(rows, types)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, types)

    pieces = spark.read.option("lineSep", VERSION).text(path)
    return pieces.select(F.col("value").cast("binary")).mapInArrow(parse, schema)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What the archives say about every page: length and digest of its whole
    payload, record type, and the original of each revisit record.

    Digest and length are computed from the stored payloads, whatever the headers
    say; revisit records take them from the original they name, and have none if it
    is missing."""
    key = lambda name: F.regexp_extract(name, r"^<urn:record:(-?\d+):", 1).try_cast("long")
    records = read_archives(spark, path).select(
        "record_id", F.col("type").alias("record_type"), F.col("refers_to").alias("original_id"),
        F.length("payload").cast("long").alias("stored_bytes"), F.sha1("payload").alias("hash"))
    originals = records.where(F.col("record_type") == "response").select(
        F.col("record_id").alias("original"), F.col("stored_bytes").alias("original_bytes"), F.col("hash").alias("original_hash"))
    revisit, own = F.col("record_type") == "revisit", lambda whole, stored: F.when(revisit, F.col(whole)).otherwise(F.col(stored))
    found = records.join(originals, F.col("original_id") == F.col("original"), "left").select(
        key(F.col("record_id")).alias("page_id"), own("original_bytes", "stored_bytes").alias("payload_bytes"),
        own("original_hash", "hash").alias("hash"), "record_type", key(F.col("original_id")).alias("refers_to"))
    return found.select("page_id", "payload_bytes", _base32("hash").alias("payload_digest"), "record_type", "refers_to")
