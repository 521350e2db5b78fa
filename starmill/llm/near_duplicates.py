"""Exact join of near-duplicate texts: word-shingle sets with a Jaccard
similarity of 0.8 or more, and the groups that they form.

Two similar sets differ in few shingles. Hashing all possible shingles into
more segments than that leaves at least one segment in which both sets are
equal, so sets need to be compared only if they share a segment's content.
Sets of one size band, and the next smaller one, use the same segments. Some
segments may also match with one shingle deleted; each of those stands for two
differences, and costs decide how many there are.

The groups found so are confirmed in two steps that together lose no link but
never list all pairs of a large group: first each set is compared with its
likeliest neighbours; then, only where sets of one group are not yet connected,
all pairs that a lower bound on their difference allows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.components import component_labels
from starmill.llm.tables import buckets_for, limit_batches, stored
from starmill.llm.words import TextSlice, mix, shingles, text_slices

#: Bits in a sketch per shingle, for all sets and for those with a possible
#: partner, rounded up to a power of two within the limits below.
BITS_PER_SHINGLE, FINE_BITS_PER_SHINGLE = 1, 12
SKETCH_BITS = (256, 1 << 22)
#: What it costs to meet a text by chance in a segment, relative to one index entry.
CHANCE_COST = 1e-5
_HALF = np.uint64(32)


def size_bands(n_texts: int) -> np.ndarray:
    """For each band: smallest size, segments, segments that also match with one
    shingle deleted, and how many empty segments are left out of the index.

    A similar set is in the same band or the next one, as a band ends where its
    first size has grown by a quarter. Sets of one level differ in at most
    (size + size) / 9 shingles.
    """
    bands, first = [], 1
    while first < 1 << 40:
        after = first * 5 // 4 + 1
        differences = 2 * (after - 1) // 9
        bands.append((first, *_cheapest(differences, (first + after) / 2, n_texts)))
        first = after
    return np.array(bands, np.int64)


def _cheapest(differences: int, size: float, n_texts: int) -> tuple[int, int, int]:
    """Allocation for sets of about ``size``: one unit of difference is covered
    by each plain segment, two by each with deletions, none by an ignored one."""
    if not differences:
        return 0, 0, 0  # similar sets are equal
    options = []
    for deletions in {differences * part // 16 for part in range(9)}:
        segments = differences + 1 - deletions
        empty = segments * math.exp(-size / segments)
        ignored = math.ceil(empty + 3 * math.sqrt(empty)) if segments > 8 else 0
        segments += ignored
        share = size / segments
        entries = segments + deletions * (share + 1)
        chance = (segments - deletions) * share * math.exp(-share) * n_texts * CHANCE_COST
        options.append((entries + chance, segments, deletions, ignored))
    return min(options)[1:]


def _sets(s: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and where each text's begin."""
    values, bounds = shingles(s.words, s.word_bounds)
    sets = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum(list(map(len, sets)))]).astype(np.int64)


def _set_ids(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    data = memoryview(np.ascontiguousarray(values)).cast("B") if len(values) else b""
    return np.array([xxhash.xxh3_64_intdigest(data[8 * a:8 * b]) for a, b in zip(bounds[:-1], bounds[1:])], np.uint64).view(np.int64)


def _sketches(values: np.ndarray, bounds: np.ndarray, bits_per_shingle: int) -> pa.Array:
    """A bit sketch of each set. Every shingle flips one bit, so two sketches
    differ in no more bits than the sets in shingles; this stays true when a
    sketch is halved by laying one half over the other."""
    sizes = np.diff(bounds)
    bits = np.clip(1 << np.ceil(np.log2(np.maximum(sizes * bits_per_shingle, 1))).astype(np.int64), *SKETCH_BITS)
    ends = np.cumsum(bits)
    at = np.repeat(ends - bits, sizes) + (values & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    flipped = np.packbits((np.bincount(at, minlength=ends[-1]) & 1).astype(np.uint8), bitorder="little")
    return pa.array([flipped[a // 8:b // 8].tobytes() for a, b in zip(ends - bits, ends)], pa.binary())


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Identity, size and sketch of each text's set."""
    for batch in batches:
        for s in text_slices(batch["text"], lower=True):
            values, bounds = _sets(s)
            sizes = np.diff(bounds)
            yield pa.RecordBatch.from_arrays([
                *(batch[c].slice(s.first, s.last - s.first) for c in ("doc_id", "text_key")), pa.array(_set_ids(values, bounds), mask=sizes == 0),
                pa.array(sizes), _sketches(values, bounds, BITS_PER_SHINGLE)], ["doc_id", "text_key", "set_id", "n_shingles", "sketch"])


def segment_keys(values: np.ndarray, bounds: np.ndarray, bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of each set: a key for the content of every segment, and the set's row."""
    sizes = np.diff(bounds)
    own_band = np.searchsorted(bands[:, 0], sizes, "right") - 1
    row = np.repeat(np.arange(len(sizes)), sizes)
    scrambled, found = mix(values ^ np.uint64(0x5EED)), []
    for level in (0, 1):  # for sets of the own band, and for the larger ones of the next
        band = np.where(sizes > 0, own_band + level, 0)
        _, segments, deletions, ignored = bands[band].T
        use = segments[row] > 0
        values_, row_ = values[use], row[use]
        segment = ((values_ >> _HALF) * segments[row_].astype(np.uint64) >> _HALF).astype(np.int64)
        starts = np.flatnonzero((np.diff(segment, prepend=-1) != 0) | (np.diff(row_, prepend=-1) != 0))
        if not len(starts):
            continue
        salt = lambda r, s: mix((band[r] << 40 | s).astype(np.uint64))
        sums = np.add.reduceat(scrambled[use], starts)
        found.append((mix(sums + salt(row_[starts], segment[starts])), row_[starts]))
        at = np.flatnonzero(segment < deletions[row_])
        whole = np.repeat(sums, np.diff(np.append(starts, len(values_))))
        found.append((mix(whole[at] - scrambled[use][at] + salt(row_[at], segment[at])), row_[at]))
        filled = np.bincount(row_[starts], minlength=len(sizes))
        for r in np.flatnonzero((segments > 0) & ((deletions > 0) | (segments - filled > ignored))):
            mine = segment[starts[row_[starts] == r]] if len(sizes) < 64 else segment[starts[slice(*np.searchsorted(row_[starts], [r, r + 1]))]]
            empty = np.setdiff1d(np.arange(segments[r] if segments[r] - filled[r] > ignored[r] else deletions[r]), mine)
            rows = np.full(len(empty), r)
            found.append((mix(salt(rows, empty)), rows))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate([k for k, _ in found]), np.concatenate([r for _, r in found])


def _index(bands: np.ndarray, n_buckets: int):
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in text_slices(batch["text"], lower=True):
                values, bounds = _sets(s)
                ids = _set_ids(values, bounds)
                keys, row = segment_keys(values, bounds, bands)
                bucket = (keys % np.uint64(n_buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
                short = (keys >> _HALF).astype(np.uint32)  # with the bucket, enough to keep chance meetings rare
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket[order[cuts[:-1]]]), *(pa.array([c[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                                                          for c in (short, ids[row]))], ["bucket", "keys", "sets"])

    return entries


def _meetings(key: tuple, table: pa.Table) -> pa.Table:
    """The groups of two or more different sets that share an index entry, each once."""
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint32)
    sets = np.frombuffer(b"".join(table["sets"].to_pylist()), np.int64)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    order = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    order = order[np.lexsort((sets[order], keys[order]))]
    keys, sets = keys[order], sets[order]
    new = (np.diff(keys, prepend=0) != 0) | (np.diff(sets, prepend=0) != 0)
    new[:1] = True
    keys, sets = keys[new], sets[new]
    starts = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), np.diff(keys) != 0]))
    ends = np.append(starts[1:], len(keys))
    group = np.add.reduceat(mix(sets.view(np.uint64)), starts).view(np.int64) if len(starts) else np.zeros(0, np.int64)
    _, once = np.unique(group, return_index=True)
    once = once[ends[once] - starts[once] > 1]
    return pa.table({"group": pa.array(group[once]), "members": pa.array([sets[starts[i]:ends[i]] for i in once], pa.list_(pa.int64()))})


def _likely_links(connected: bool):
    """Pairs of a group that may be similar by size and sketch: the likeliest
    partners of each set or, once sets have labels, every pair with two labels."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((2, 0), np.int64)]
            for row in batch["members"]:
                found.append(_pairs_of_group(row.values, connected))
            a, b = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return links


def _possible_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of each group that may be similar to one with another label."""
    for batch in batches:
        groups, kept = [np.zeros(0, np.int64)], [np.zeros((2, 0), np.int64)]
        for group, row in zip(batch["group"].to_pylist(), batch["members"]):
            ids, labels = (row.values.field(f).to_numpy() for f in ("set_id", "label"))
            possible = np.isin(ids, _pairs_of_group(row.values, connected=True))
            kept.append(np.stack([ids[possible], labels[possible]]))
            groups.append(np.full(kept[-1].shape[1], group))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.concatenate(groups), *np.concatenate(kept, axis=1))], ["group", "set_id", "label"])


def _pairs_of_group(members: pa.StructArray, connected: bool, rows_at_once: int = 64) -> np.ndarray:
    ids, sizes, labels = (members.field(f).to_numpy() for f in ("set_id", "n", "label"))
    if connected and (labels == labels[0]).all():
        return np.zeros((2, 0), np.int64)
    order = np.lexsort((ids, sizes))
    ids, sizes, labels = ids[order], sizes[order], labels[order]
    sketches = _same_length(members.field("sketch").to_pylist())[order]
    far = 1 << 40
    after, after_apart = np.zeros(len(ids), np.int64), np.full(len(ids), far)  # likeliest partner further on
    pairs = [np.zeros((2, 0), np.int64)]
    for first in range(0, len(ids), rows_at_once):
        own = np.arange(first, min(first + rows_at_once, len(ids)))
        # Only sets of at least 0.8 times the size can be similar.
        low = np.searchsorted(sizes, -(-sizes[first] * 4 // 5))
        others = np.arange(low, own[-1] + 1)
        apart = np.bitwise_count(sketches[own, None] ^ sketches[others]).sum(axis=2, dtype=np.int64)
        possible = (others < own[:, None]) & (9 * apart <= sizes[own, None] + sizes[others])
        if connected:
            i, j = np.nonzero(possible & (labels[own, None] != labels[others]))
            pairs.append((ids[own[i]], ids[others[j]]))
        else:
            apart = np.where(possible, apart, far)
            i = np.flatnonzero(possible.any(axis=1))
            pairs.append((ids[own[i]], ids[others[apart[i].argmin(axis=1)]]))
            j = np.flatnonzero(apart.min(axis=0) < after_apart[others])
            after_apart[others[j]] = apart[:, j].min(axis=0)
            after[others[j]] = ids[own[apart[:, j].argmin(axis=0)]]
    found = after_apart < far
    pairs.append((after[found], ids[found]))
    pairs = np.concatenate([np.stack(p) for p in pairs], axis=1)
    return np.sort(pairs, axis=0)


def _same_length(sketches: list[bytes]) -> np.ndarray:
    rows, shortest = [np.frombuffer(s, np.uint64) for s in sketches], min(map(len, sketches)) // 8
    return np.stack([np.bitwise_xor.reduce(r.reshape(-1, shortest), axis=0) for r in rows])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets are similar enough, compared exactly."""
    for batch in batches:
        kept = []
        for a, b in zip(batch["set_a"], batch["set_b"]):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            common = len(np.intersect1d(a, b, assume_unique=True))
            kept.append(100 * common >= 80 * (len(a) + len(b) - common))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _set_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for s in text_slices(batch["text"], lower=True):
            values, bounds = _sets(s)
            yield pa.RecordBatch.from_arrays([
                pa.array(_set_ids(values, bounds)), pa.array(np.diff(bounds)), _sketches(values, bounds, FINE_BITS_PER_SHINGLE),
                pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())], ["set_id", "n", "sketch", "content"])


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``:
    the size of its set of five-word shingles (A-Z in lower case; a shorter text
    is one shingle) and the smallest ``doc_id`` that links of similarity 0.8 or
    more lead to. A null or blank text has an empty set and no links; equal
    texts are always linked. An empty table gives an empty result.
    """
    return _grouped(docs).select("doc_id", "n_shingles", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(
        F.col("first.doc_id")).alias("component_id"))


def _grouped(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` by id and text, with the first row of its group:
    the one of the smallest ``doc_id``, null last, then by text. Ids may repeat
    or be missing, so only id and text together name a row."""
    limit_batches(docs)
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    described = stored(rows.mapInArrow(_describe, "doc_id bigint, text_key bigint, set_id bigint, n_shingles bigint, sketch binary"), "shingle-sets")
    classes = stored(described.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("smallest"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")), "set-classes")
    links = _links(rows, classes)
    labels = component_labels(links).withColumnRenamed("node", "set_id")
    labelled = stored(classes.select("set_id", "smallest").join(labels, "set_id", "left").select(
        "set_id", "smallest", F.coalesce("label", "set_id").alias("label")), "set-labels")
    smallest = labelled.groupBy("label").agg(F.min("smallest").alias("first"))
    components = labelled.join(smallest, "label").select(F.col("set_id").alias("of_set"), "first")
    return described.join(components, F.col("set_id") == F.col("of_set"), "left").select("doc_id", "text_key", "n_shingles", "first")


def _links(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Verified links between different sets that connect all similar ones."""
    index = rows.mapInArrow(_index(size_bands(classes.count()), buckets_for(rows)), "bucket bigint, keys binary, sets binary")
    groups = index.groupBy("bucket").applyInArrow(_meetings, "group bigint, members array<bigint>").dropDuplicates(["group"])
    members = stored(groups.select("group", F.explode("members").alias("set_id")), "meeting-sets")
    likely = stored(_pairs(members.withColumn("label", F.lit(0).cast("long")), classes, connected=False), "likely-links")
    # Every set with a possible partner is in a likely link, so these contents serve both steps.
    asked = stored(likely.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(classes, "set_id").select(
        F.col("smallest.doc_id").alias("for_doc"), F.col("smallest.text_key").alias("for_text")).distinct(), "asked-texts")  # once written, Spark knows whether it is small
    contents = stored(rows.join(asked, F.col("doc_id").eqNullSafe(F.col("for_doc")) & (F.col("text_key") == F.col("for_text")), "left_semi").mapInArrow(
        _set_contents, "set_id bigint, n bigint, sketch binary, content binary"), "set-contents")
    confirmed = stored(_confirmed(likely, contents), "links")
    labels = component_labels(confirmed).withColumnRenamed("node", "set_id")
    possible = likely.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    labelled = stored(members.join(possible.join(labels, "set_id", "left").select(
        "set_id", F.coalesce("label", "set_id").alias("label")), "set_id"), "labelled-sets")
    unconnected = labelled.groupBy("group").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    left = labelled.join(unconnected.select("group"), "group", "left_semi")
    # Small sketches rule out most sets, so that few large ones are repeated for every group.
    left = stored(_with_sketches(left, classes).mapInArrow(_possible_sets, "group bigint, set_id bigint, label bigint"), "unconnected-sets")
    sketches = contents.select("set_id", "n", "sketch").join(left.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"])
    # Pairs from the first step that failed come up again here, and fail again. Once they
    # are written, Spark knows how few they are and leaves the contents of other sets in place.
    return confirmed.union(_confirmed(stored(_pairs(left, sketches, connected=True), "possible-links"), contents))


def _with_sketches(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """One row for each group, with the size, label and sketch of its sets."""
    described = members.join(sketches.select("set_id", "n", "sketch"), "set_id")
    return described.groupBy("group").agg(F.collect_list(F.struct("set_id", "n", "label", "sketch")).alias("members"))


def _pairs(members: DataFrame, sketches: DataFrame, connected: bool) -> DataFrame:
    return _with_sketches(members, sketches).select("members").mapInArrow(_likely_links(connected), "a bigint, b bigint").distinct()


def _confirmed(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    side = lambda name: contents.select(F.col("set_id").alias(name), F.col("content").alias(f"set_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(_similar, "a bigint, b bigint")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with
    the smallest ``doc_id`` stays. Rows without words stay, and so does one of
    several rows with the same id and text. Different texts under one id, or
    without an id, are documents of their own."""
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    kept = _grouped(docs).where(F.col("first").isNull() | is_first).select(
        F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_text")).distinct()
    repeats = docs.select("doc_id", F.xxhash64("text")).distinct().count() < docs.count()
    once = docs.dropDuplicates(["doc_id", "text"]) if repeats else docs
    return once.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_text")), "left_semi")
