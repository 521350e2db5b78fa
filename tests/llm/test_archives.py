"""Web archives of repeated and damaged records; all pages are made up for the tests."""

import base64
import datetime as dt
import glob
import gzip
import hashlib
import random

from starmill.llm import archives

PAGES = "record_key bigint, uri string, payload string, digest string, refers_to string"


def expected(rows):
    """One line per row: key, bytes, digest, type and the original's key."""
    out, seen = [], set()
    largest = {}
    for key, payload in rows:
        largest[payload or ""] = max(key, largest.get(payload or "", key))
    for key, payload in rows:
        text = payload or ""
        original = key == largest[text] and text not in seen
        if original:
            seen.add(text)
        digest = base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        out.append((key, len(text.encode()), digest, "response" if original else "revisit", None if original else largest[text]))
    return sorted(out, key=str)


def test_every_row_gives_one_record(spark, scratch):
    rng = random.Random(4)
    rows = [(rng.randrange(30), rng.choice(["<p>a</p>", "é\r\n", "", None, "b"])) for _ in range(120)]
    pages = spark.createDataFrame([(key, f"http://x/{i}", payload, "x", "y") for i, (key, payload) in enumerate(rows)], PAGES)
    archives.write_archives(archives.resolve_revisits(pages), f"{scratch}/warc")
    assert sorted((tuple(r) for r in archives.archived_pages(spark, f"{scratch}/warc").collect()), key=str) == expected(rows)
    names = [r["record_id"] for r in archives.read_archives(spark, f"{scratch}/warc").collect()]
    assert len(set(names)) == len(rows)


def test_no_pages(spark, scratch):
    archives.write_archives(archives.resolve_revisits(spark.createDataFrame([], PAGES)), f"{scratch}/warc")
    assert archives.archived_pages(spark, f"{scratch}/warc").collect() == []


def test_records_are_dated_and_digests_come_from_the_stored_bytes(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "right", "", "")], PAGES)
    archives.write_archives(archives.resolve_revisits(pages).coalesce(1), f"{scratch}/warc", dt.datetime(2024, 5, 6, 7, 8, 9))
    (file,) = glob.glob(f"{scratch}/warc/*.gz")
    text = gzip.open(file, "rb").read()
    assert b"\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n" in text
    # Damaged on purpose: the payload no longer fits the digest in its header.
    with gzip.open(f"{scratch}/damaged.gz", "wb") as damaged:
        damaged.write(text.replace(b"right", b"wrong"))
    (page,) = archives.archived_pages(spark, f"{scratch}/damaged.gz").collect()
    assert page["payload_digest"] == base64.b32encode(hashlib.sha1(b"wrong").digest()).decode()
