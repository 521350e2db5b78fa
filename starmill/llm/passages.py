"""Find passages of 50 words or more that documents share, and cut the repeats.

Two passages of 50 words whose sets of five-word shingles have a similarity of
0.8 are equal but for about one place, so they have a run of 25 equal words or
more. From every run of that length one phrase of 13 words is picked by its
hash, the same one wherever the run occurs, and texts meet under these phrases.

Where only two texts have a phrase, they are compared. Where more do, each text
is held against the words around the phrase in the others, from the smallest
document on, until every stretch of 50 words has a partner or none is left. So
no passage depends on what the smallest document with a phrase looks like, and
a large group of copies gives one pair for each text, not all pairs. Texts that
have a phrase in common and little around it cost one short look at each other.

Texts that repeat themselves can be laid over each other in many ways. Stretches
that a comparison leaves over meet again by their whole content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmill.llm.tables import buckets_for, limit_batches, stored
from starmill.llm.words import SHINGLE_WORDS, mix, shingles, text_slices

MIN_WORDS = 50
#: Jaccard similarity of the shingle sets of two passages.
SIMILARITY = 0.8
#: Words that two similar passages have in one unbroken run, and those of the phrase picked from it.
RUN_WORDS, PHRASE_WORDS = 25, 13
_WINDOW = MIN_WORDS - SHINGLE_WORDS + 1
#: Shingles that two passages of 50 words must share to be that similar.
_NEEDED = int(np.ceil(_WINDOW * 2 * SIMILARITY / (1 + SIMILARITY)))
#: The same for the best 50 words of a longer passage, which may have a longer gap: 9 shingles in 81.
_NEEDED_IN_LONGER = _WINDOW - 9
#: The longest gap in a passage, and how many words further on or back it may continue after it.
_DRIFT = 25
_NEAREST_FIRST = np.argsort(np.abs(np.arange(2 * _DRIFT + 1) - _DRIFT), kind="stable")
_WORD = re.compile(rb"[^ \t-\r]+[ \t-\r]*")
_PLACE = np.uint64((1 << 24) - 1)
#: Surroundings that one task compares, besides those of a single phrase.
_ENTRIES_EACH = 50_000
#: Shingles of the words around a phrase: as far as a passage with it can reach, and a gap more.
_BEFORE, _AFTER = MIN_WORDS - PHRASE_WORDS + _DRIFT, _WINDOW + _DRIFT
_OWN = slice(_DRIFT, _BEFORE + _WINDOW)
_PACKED = "bucket bigint, keys binary, texts binary, places binary"
_STRETCHES = "bucket bigint, keys binary, ids binary, texts binary, places binary"
_PAIR = "text_key bigint, low bigint, high bigint, first_text bigint, first_low bigint, first_high bigint"
_SPAN = "doc_id bigint, text_key bigint, begin bigint, end bigint, first_id bigint, first_text bigint, first_begin bigint, first_end bigint"


def smallest_places(values: np.ndarray, size: int) -> np.ndarray:
    """Where the smallest of every ``size`` values in a row is. Ties go to the first."""
    places = np.arange(len(values), dtype=np.uint64) & _PLACE
    least = (values & ~_PLACE) | places
    width = 1
    while width < size:
        step = min(width, size - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.arange(len(least))
    return starts + (((least & _PLACE).astype(np.int64) - starts) & int(_PLACE))


def picked_phrases(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the phrases picked from each text, given its shingles."""
    run, last = RUN_WORDS - SHINGLE_WORDS + 1, PHRASE_WORDS - SHINGLE_WORDS
    if len(values) < run:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # Three shingles cover the words of a phrase.
    phrases = mix(values[:-last] + mix(values[SHINGLE_WORDS:SHINGLE_WORDS - last] + mix(values[last:])))
    places = smallest_places(phrases, RUN_WORDS - PHRASE_WORDS + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(places)]
    places = places[(np.arange(len(places)) + run <= bounds[text + 1]) & (np.diff(bounds)[text] >= _WINDOW)]
    places = places[np.diff(places, prepend=-1) != 0]
    return phrases[places], places


def _phrase_index(n_buckets: int):
    """The phrases of every text, packed as one row for each bucket."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_keys = batch["text_key"].to_numpy()
            for s in text_slices(batch["text"], lower=True):
                values, bounds = shingles(s.words, s.word_bounds)
                keys, at = picked_phrases(values, bounds)
                text = np.searchsorted(bounds, at, "right") - 1
                bucket = (keys % np.uint64(n_buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
                columns = (keys >> np.uint64(32)).astype(np.uint32), text_keys[text + s.first], (at - bounds[text]).astype(np.uint32)
                packed = [pa.array([c[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for c in columns]
                yield pa.RecordBatch.from_arrays([pa.array(bucket[order[cuts[:-1]]], pa.int64()), *packed], ["bucket", "keys", "texts", "places"])

    return entries


def _packed(keys: np.ndarray, ids: np.ndarray, texts: np.ndarray, places: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Stretches as one row for each bucket."""
    bucket = (keys % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    packed = [[c[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])] for c in (keys, ids, texts, places.astype(np.uint32))]
    return pa.RecordBatch.from_arrays([pa.array(bucket[order[cuts[:-1]]], pa.int64()), *(pa.array(p, pa.binary()) for p in packed)],
                                      ["bucket", "keys", "ids", "texts", "places"])


def _meet(key: tuple, table: pa.Table) -> pa.Table:
    """Two texts that alone have a phrase, with its first and last place in both;
    for phrases of more texts every text and place, with the phrase."""
    keys, texts, places = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("keys", np.uint32), ("texts", np.int64), ("places", np.uint32)))
    order = np.lexsort((places, texts, keys))
    keys, texts, places = keys[order], texts[order], places[order].astype(np.int64)
    new_key = np.diff(keys.astype(np.int64), prepend=-1) != 0
    new_text = new_key | np.concatenate([[True], texts[1:] != texts[:-1]])[:len(keys)]
    phrase = np.cumsum(new_key) - 1
    n_texts = np.bincount(phrase, new_text)[phrase]
    opens = np.flatnonzero(new_text)
    low, high = places[opens], places[np.append(opens[1:], len(keys))[:len(opens)] - 1]
    one = np.flatnonzero(new_key[opens] & (n_texts[opens] == 2))
    # Where words repeat over and over, so does the phrase: its first and last place there tell where they begin and end.
    apart = new_text | (np.diff(places, prepend=0) >= PHRASE_WORDS)
    ends = apart | np.append(apart[1:], True)[:len(apart)]
    many = np.flatnonzero((n_texts > 2) & ends & (new_text | (np.diff(places, prepend=-1) != 0)))
    none = pa.nulls(len(many), pa.int64())
    pairs = [texts[opens[one]], low[one], high[one], texts[opens[one + 1]], low[one + 1], high[one + 1]]
    crowd = [texts[many], places[many], places[many], none, none, none]
    phrases = [pa.nulls(len(one), pa.int64()), pa.array((key[0].as_py() << 32) + keys[many].astype(np.int64))]
    return pa.table([pa.chunked_array([pa.array(a), pa.array(b)]) for a, b in zip(pairs, crowd)] + [pa.chunked_array(phrases)],
                    ["text_key", "low", "high", "first_text", "first_low", "first_high", "phrase"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each phrase of each text with the shingles around it; 0 stands for places outside the text."""
    width = _BEFORE + _AFTER
    for batch in batches:
        for doc_id, text_key, words, phrases in zip(*(batch[c] for c in ("doc_id", "text_key", "words", "phrases"))):
            words = np.frombuffer(words.as_buffer(), np.uint32).astype(np.uint64)
            values, _ = shingles(words, np.array([0, len(words)]))
            values = np.concatenate([np.zeros(_BEFORE, np.uint32), (values >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.zeros(_AFTER, np.uint32)])
            keys, places = (phrases.values.field(c).to_numpy() for c in ("phrase", "low"))
            for at in range(0, len(keys), 10_000):
                part = places[at:at + 10_000]
                around = values[part[:, None] + np.arange(width)]
                ends = np.arange(len(part) + 1, dtype=np.int32) * (4 * width)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[at:at + 10_000]), pa.array(np.full(len(part), doc_id.as_py())), pa.array(np.full(len(part), text_key.as_py())), pa.array(part),
                    pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(around)])], ["phrase", "doc_id", "text_key", "place", "around"])


def _closest(key: tuple, table: pa.Table) -> pa.Table:
    """Texts with a phrase in common and a passage around it, as :func:`partners` picks them."""
    phrases, ids, texts, places = (table[c].to_numpy() for c in ("phrase", "doc_id", "text_key", "place"))
    around = np.frombuffer(b"".join(table["around"].to_pylist()), np.uint32).reshape(len(table), -1)
    order = np.lexsort((places, texts, ids, phrases))
    cuts = np.flatnonzero(np.diff(phrases[order], prepend=-1, append=-1))
    found = [np.zeros((0, 2), np.int64)]
    for rows in (order[a:b] for a, b in zip(cuts, cuts[1:])):
        found.append(rows[partners(around[rows], texts[rows])])
    # The smaller text key comes first, so that two texts make one pair.
    one, two = np.concatenate(found).T
    one, two = np.where(texts[one] < texts[two], one, two), np.where(texts[one] < texts[two], two, one)
    return pa.table([texts[one], places[one], places[one], texts[two], places[two], places[two]], ["text_key", "low", "high", "first_text", "first_low", "first_high"])


def _in_stretches(marked: np.ndarray) -> np.ndarray:
    """How many shingles are marked in each stretch of 50 words, row by row."""
    total = np.zeros((len(marked), marked.shape[1] + 1), np.int16)
    np.cumsum(marked, axis=1, out=total[:, 1:])
    return total[:, _WINDOW:] - total[:, :-_WINDOW]


def partners(around: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Pairs of rows with a similar stretch of 50 words around their common phrase.

    Rows hold the shingles around the phrase, smallest document first. A row is
    done when each of its stretches has a partner; until then it is held against
    every other text.
    """
    shingle, codes = np.unique(around, return_inverse=True)
    codes, present = codes.reshape(around.shape).astype(np.int32), np.zeros(len(shingle), bool)
    # Shingles that no other row has cannot be shared; a stretch looks for a text with the others.
    possible = _in_stretches((np.bincount(codes.ravel()) > 1)[codes[:, _OWN]])
    left = (_in_stretches(around[:, _OWN] != 0) == _WINDOW) & (possible >= _NEEDED_IN_LONGER)
    needed = np.minimum(possible, _NEEDED)
    rows, found = np.flatnonzero(left.any(axis=1)), [np.zeros((0, 2), np.int64)]
    # The unbroken run holds six words more on one side of the phrase.
    sides = [_BEFORE - (RUN_WORDS - PHRASE_WORDS) // 2, _BEFORE + PHRASE_WORDS + 1]
    for first in range(len(around)):
        if not len(rows):
            break
        near = rows[(texts[rows] != texts[first]) & ((around[rows, sides[0]] == around[first, sides[0]]) | (around[rows, sides[1]] == around[first, sides[1]]))]
        if not len(near):
            continue
        present[codes[first]] = True
        present[0] &= shingle[0] != 0
        alike = (_in_stretches(present[codes[near, _OWN]]) >= needed[near]) & left[near]
        present[codes[first]] = False
        near, alike = near[alike.any(axis=1)], alike[alike.any(axis=1)]
        found.append(np.stack([near, np.full(len(near), first)], axis=1))
        # Longer gaps are similar only in longer passages: such a stretch goes on looking.
        own, same = around[near, _OWN], around[near, _OWN] == around[first, _OWN]
        for gap, more in ((0, 0), (1, 0), (-1, 0), (2, 1), (-2, 1)):
            moved = around[first, _OWN.start + gap:_OWN.stop + gap]
            left[near] &= ~(alike & (_in_stretches(same | (own == moved)) >= needed[near] + more))
        rows = rows[left[rows].any(axis=1)]
    return np.concatenate(found)


def _matching_stretches(own: np.ndarray, other: np.ndarray, shift: int) -> list[tuple[int, int, int, int]]:
    """Passages that two rows of words share: begin and end in ``own``, then in ``other``.

    Word i of ``own`` is looked for near word i + ``shift`` of ``other``. What
    agrees falls into runs, broken by changed, added or dropped words. Runs are
    joined across short gaps, as far as the shingle sets of the joined passages
    stay similar; longer text of one's own between two runs is not shared.
    """
    if min(len(own), len(other)) < MIN_WORDS:
        return []
    both, bounds = shingles(np.concatenate([own, other]).astype(np.uint64), np.array([0, len(own), len(own) + len(other)]))
    a, b = both[:bounds[1]], both[bounds[1]:]
    ordered = np.sort(b)
    at = np.flatnonzero(ordered[np.minimum(np.searchsorted(ordered, a), len(b) - 1)] == a)
    if len(at) < _NEEDED:
        return []
    source = np.arange(len(a) + 2 * _DRIFT) + shift - _DRIFT
    near = np.where((source >= 0) & (source < len(b)), b[np.clip(source, 0, len(b) - 1)], ~np.uint64(0))
    drift = np.zeros(len(at), np.int64)
    moved = np.flatnonzero(near[at + _DRIFT] != a[at])
    if len(moved):
        around = np.lib.stride_tricks.sliding_window_view(near, 2 * _DRIFT + 1)[at[moved]]
        hits = (around == a[at[moved], None])[:, _NEAREST_FIRST]
        drift[moved] = np.where(hits.any(axis=1), _NEAREST_FIRST[hits.argmax(axis=1)] - _DRIFT, len(b))
    at, drift = at[drift < len(b)], drift[drift < len(b)]
    if len(at) < _NEEDED:
        return []
    other_at = at + shift + drift
    first = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(other_at) != 1)]))
    last = np.append(first[1:], len(at)) - 1
    gaps = np.append(np.flatnonzero(at[first[1:]] - at[last[:-1]] >= _DRIFT + SHINGLE_WORDS) + 1, len(first))
    spans, reached = [], 0
    for i, stop in enumerate(gaps[np.searchsorted(gaps, np.arange(len(first)), "right")]):
        if last[stop - 1] + 1 - first[i] < _NEEDED or at[last[stop - 1]] < reached:
            continue
        ends, common = at[last[i:stop]] + 1, last[i:stop] + 1 - first[i]
        low, high = np.minimum.accumulate(other_at[first[i:stop]]), np.maximum.accumulate(other_at[last[i:stop]]) + 1
        sizes = np.maximum(ends - at[first[i]], _WINDOW) + np.maximum(high - low, _WINDOW)
        for j in np.flatnonzero((common >= SIMILARITY * (sizes - common)) & (ends > reached))[::-1]:
            span = int(at[first[i]]), int(ends[j]), int(low[j]), int(high[j])
            if _similar(a[span[0]:span[1]], b[span[2]:span[3]]):
                spans.append((span[0], span[1] + SHINGLE_WORDS - 1, span[2], span[3] + SHINGLE_WORDS - 1))
                reached = span[1]
                break
    return spans


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two passages, each filled up to 50 words with words of its own, have similar shingle sets."""
    if np.array_equal(a, b) and len(a) >= _WINDOW:
        return True
    own, other = np.unique(a), np.unique(b)
    common = len(np.intersect1d(own, other, assume_unique=True))
    size = len(own) + len(other) + max(_WINDOW - len(a), 0) + max(_WINDOW - len(b), 0)
    return common >= SIMILARITY * (size - common)


def shared_passages(docs: DataFrame) -> DataFrame:
    """Passages found in two different texts: a stretch of words of ``doc_id``
    and the aligned one of ``first_id``, a smaller document. Every passage that a
    smaller document has is found in at least one of them.

    Equal texts act as one, under their smallest id. Texts that are null or have
    fewer than 50 words take no part, nor do rows without an id.
    """
    limit_batches(docs)
    rows = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("text_key"), "text")
    met = stored(rows.mapInArrow(_phrase_index(buckets_for(docs)), _PACKED).groupBy("bucket").applyInArrow(
        _meet, _PAIR + ", phrase bigint"), "common-phrases")
    asked = met.select("text_key").union(met.select("first_text").where("first_text is not null")).distinct()
    smallest = rows.select("doc_id", "text_key").join(stored(asked, "asked-texts"), "text_key", "left_semi").groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    words = stored(rows.join(stored(smallest, "smallest-documents"), ["doc_id", "text_key"], "left_semi").mapInArrow(
        _word_hashes, "doc_id bigint, text_key bigint, words binary").dropDuplicates(["text_key"]), "text-words")
    crowd = met.where("phrase is not null")
    n_buckets = max(8, -(-crowd.count() // _ENTRIES_EACH))
    around = crowd.groupBy("text_key").agg(F.collect_list(F.struct("phrase", "low")).alias("phrases")).join(words, "text_key").mapInArrow(
        _surroundings, "phrase bigint, doc_id bigint, text_key bigint, place bigint, around binary")
    closest = around.groupBy(F.pmod(F.xxhash64("phrase"), F.lit(n_buckets)).alias("bucket")).applyInArrow(_closest, _PAIR)
    pairs = stored(met.where("phrase is null").drop("phrase").union(closest).groupBy("text_key", "first_text").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.min("first_low").alias("first_low"), F.max("first_high").alias("first_high")), "texts-that-met")
    spans = _with_words(_with_words(pairs, words, "text_key", "doc_id", "low", "high", "words"), words, "first_text", "first_id", "first_low", "first_high", "first_words")
    spans = stored(spans.mapInArrow(_compare, _SPAN + ", low bigint, high bigint"), "compared-passages")
    # Rows without a passage name stretches that the other text may lack and others share word for word.
    # A text can be the smaller of very many pairs, so its side is one range over all of them.
    outside = spans.where("begin is null")
    ranges = outside.select("text_key", "low", "high").union(outside.groupBy("first_text").agg(F.min("first_begin"), F.max("first_end")))
    left = ranges.groupBy("text_key").agg(F.collect_set(F.struct("low", "high")).alias("stretches"))
    again = left.join(words, "text_key").mapInArrow(_whole_stretches(buckets_for(docs)), _STRETCHES).groupBy("bucket").applyInArrow(_meet_whole, _SPAN)
    return spans.where("begin is not null").drop("low", "high").union(again)


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for s in text_slices(batch["text"], lower=True):
            words = s.words.astype(np.uint32)
            yield pa.RecordBatch.from_arrays([*(batch[c].slice(s.first, s.last - s.first) for c in ("doc_id", "text_key")), pa.array(
                [words[a:b].tobytes() for a, b in zip(s.word_bounds, s.word_bounds[1:])], pa.binary())], ["doc_id", "text_key", "words"])


def _with_words(pairs: DataFrame, words: DataFrame, text: str, doc_id: str, low: str, high: str, name: str) -> DataFrame:
    """``pairs`` with the words around the places from ``low`` to ``high``: enough on either
    side for the next run; where passages go on, they have further places. ``low`` becomes the first word's place."""
    begin = F.greatest(F.col(low) - 2 * MIN_WORDS, F.lit(0))
    cut = F.substring(F.col("all_words"), (4 * begin + 1).cast("int"), (4 * (F.col(high) + 2 * MIN_WORDS - begin)).cast("int"))
    both = pairs.join(words.select(F.col("text_key").alias(text), F.col("doc_id").alias(doc_id), F.col("words").alias("all_words")), text)
    return both.withColumn(name, cut).withColumn(f"{name}_at", begin).drop("all_words")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of each pair of texts, the smaller document first, and, as rows without one, the stretches around their meeting places that lie in none."""
    columns = ["doc_id", "text_key", "begin", "end", "first_id", "first_text", "first_begin", "first_end", "low", "high"]
    sides = [("doc_id", "first_id"), ("text_key", "first_text"), ("low", "first_low"), ("high", "first_high"), ("words", "first_words"), ("words_at", "first_words_at")]
    for batch in batches:
        ids, texts = ([batch[c].to_numpy() for c in sides[k]] for k in (0, 1))
        swap = pa.array((ids[0] < ids[1]) | ((ids[0] == ids[1]) & (texts[0] < texts[1])))
        batch = pa.RecordBatch.from_arrays([pc.if_else(swap, batch[b], batch[a]) for one, two in sides for a, b in ((one, two), (two, one))], [c for both in sides for c in both])
        pair, spans = shared_spans(batch["words"], batch["first_words"])
        own, first, low, high = (batch[c].to_numpy() for c in ("words_at", "first_words_at", "low", "high"))
        spans = spans + np.stack([own[pair], own[pair], first[pair], first[pair]], axis=1)
        met, low, high = _uncovered(pair, spans, low, high)
        from_first = np.maximum(batch["first_low"].to_numpy() - _WINDOW + 1, 0)
        for rows, values in ((pair, dict(zip(("begin", "end", "first_begin", "first_end"), spans.T))), (met, {"low": low, "high": high, "first_begin": from_first[met], "first_end": batch["first_high"].to_numpy()[met]})):
            yield pa.RecordBatch.from_arrays([pa.array(values[c]) if c in values else batch[c].take(pa.array(rows)) if c in ("doc_id", "text_key", "first_id", "first_text")
                                              else pa.nulls(len(rows), pa.int64()) for c in columns], columns)


def _uncovered(pair: np.ndarray, spans: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where stretches of 50 words begin that hold a place from ``low`` to ``high``
    but lie in no passage of their pair."""
    order, low = np.lexsort((spans[:, 0], pair)), np.maximum(low - _WINDOW + 1, 0)
    pair, begin, after = pair[order], spans[order, 0], np.maximum(spans[order, 1] - MIN_WORDS + 1, spans[order, 0])
    opens, closes = np.diff(pair, prepend=-1) != 0, np.diff(pair, append=-1) != 0
    none = np.setdiff1d(np.arange(len(low)), pair)
    row = np.concatenate([none, pair, pair[closes]])
    start = np.concatenate([low[none], np.where(opens, low[pair], np.roll(after, 1)), np.maximum(after[closes], low[pair[closes]])])
    stop = np.concatenate([high[none], np.minimum(begin - 1, high[pair]), high[pair[closes]]])
    left = start <= stop
    return row[left], start[left], stop[left]


def shared_spans(own: pa.Array, first: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Passages that the texts of each row share, as rows and as begin and end
    in ``own`` and in ``first``. Both columns hold hashed words.

    One search finds the shingles that all rows share. Most passages are equal
    and show as one unbroken run; only rows with broken runs are aligned singly.
    """
    own, first = ([np.frombuffer(w.as_buffer(), np.uint32) for w in side] for side in (own, first))
    rows, keyed = [], []
    for side in (own, first):
        bounds = np.concatenate([[0], np.cumsum([len(w) for w in side])])
        values, bounds = shingles(np.concatenate([np.zeros(0, np.uint32), *side]).astype(np.uint64), bounds)
        row = np.repeat(np.arange(len(side)), np.diff(bounds))
        rows.append((row, np.arange(len(values)) - bounds[row]))
        keyed.append(values ^ mix(row.astype(np.uint64)))
    order = np.argsort(keyed[1], kind="stable")
    hit = np.minimum(np.searchsorted(keyed[1][order], keyed[0]), max(len(order) - 1, 0))
    at = np.flatnonzero(keyed[1][order][hit] == keyed[0]) if len(order) else np.zeros(0, np.int64)
    row, place, shift = rows[0][0][at], rows[0][1][at], (rows[1][1][order][hit[at]] if len(at) else at) - rows[0][1][at]
    # Parts lie too far from each other to be one passage; runs are unbroken.
    other_row, step = np.diff(row, prepend=-1) != 0, np.diff(place, prepend=0)
    part = np.flatnonzero(other_row | (step >= _DRIFT + SHINGLE_WORDS))
    broken = np.add.reduceat(~other_row & ((step != 1) | (np.diff(shift, prepend=0) != 0)), part) if len(part) else part
    whole = broken - (~other_row[part]) == 0
    size = np.diff(np.append(part, len(at)))
    part, whole, size = (x[size >= _NEEDED] for x in (part, whole, size))
    single = np.unique(row[part[~whole]])
    part, size = (x[~np.isin(row[part], single)] for x in (part, size))
    begin, end = place[part], place[part] + size + SHINGLE_WORDS - 1
    found_rows, found = [row[part]], [np.stack([begin, end, begin + shift[part], end + shift[part]], axis=1)]
    for r in single:
        mine = slice(*np.searchsorted(row, [r, r + 1]))
        # Shingles that return in a text are aligned by their first place in both.
        _, once, which = np.unique(keyed[0][at[mine]], return_index=True, return_inverse=True)
        shifts = shift[mine][once][which]
        while len(shifts) >= _NEEDED:
            values, counts = np.unique(shifts, return_counts=True)
            common = int(values[counts.argmax()])
            near = np.abs(shifts - common) <= _DRIFT
            spans = _matching_stretches(own[r], first[r], common) if np.count_nonzero(near) >= _NEEDED else []
            found_rows.append(np.full(len(spans), r))
            found.append(np.array(spans, np.int64).reshape(-1, 4))
            shifts = shifts[~near]
    return np.concatenate(found_rows).astype(np.int64), np.concatenate(found).astype(np.int64)


def _whole_stretches(n_buckets: int):
    """Every 50 words that begin in the given ranges, by their whole content."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text_key, words, stretches in zip(*(batch[c] for c in ("doc_id", "text_key", "words", "stretches"))):
                words = np.frombuffer(words.as_buffer(), np.uint32).astype(np.uint64)
                values, _ = shingles(words, np.array([0, len(words)]))
                asked = np.zeros(len(values) - _WINDOW + 2, np.int64)
                for s in stretches.as_py():
                    asked[min(s["low"], len(asked) - 1)] += 1
                    asked[min(s["high"] + 1, len(asked) - 1)] -= 1
                starts = np.flatnonzero(np.cumsum(asked)[:-1] > 0)
                # Ten shingles that overlap in no word name the 50 words.
                content = np.zeros(len(starts), np.uint64)
                for k in range(0, _WINDOW, SHINGLE_WORDS):
                    content = mix(content + values[starts + k])
                same = lambda value: np.full(len(starts), value.as_py(), np.int64)
                yield _packed(content, same(doc_id), same(text_key), starts, n_buckets)

    return entries


def _meet_whole(key: tuple, table: pa.Table) -> pa.Table:
    """Equal stretches of 50 words, each with that of the smallest document."""
    keys, ids, texts, places = (np.frombuffer(b"".join(table[c].to_pylist()), t)
                                for c, t in (("keys", np.uint64), ("ids", np.int64), ("texts", np.int64), ("places", np.uint32)))
    order = np.lexsort((places, texts, ids, keys))
    keys, ids, texts, places = keys[order], ids[order], texts[order], places[order].astype(np.int64)
    first = np.searchsorted(keys, keys)
    other = np.flatnonzero(texts != texts[first])
    first = first[other]
    return pa.table({"doc_id": ids[other], "text_key": texts[other], "begin": places[other], "end": places[other] + MIN_WORDS,
                     "first_id": ids[first], "first_text": texts[first], "first_begin": places[first], "first_end": places[first] + MIN_WORDS})


def _copies(docs: DataFrame) -> DataFrame:
    """Documents whose whole text another document has, with the smallest such id."""
    keys = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("text_key"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("n"))
    return keys.where(F.col("n") >= MIN_WORDS)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document that shares a passage: its passages as word positions
    (``begin`` up to ``end``), the words in them, and the smallest document that
    it shares one with."""
    keys = stored(_copies(docs), "text-keys")
    passages = stored(shared_passages(docs), "shared-passages")
    both = passages.select("doc_id", "begin", "end", F.col("first_id").alias("other")).union(
        passages.select("first_id", "first_begin", "first_end", "doc_id"))
    classes = keys.groupBy("text_key").agg(F.min("doc_id").alias("smallest"), F.max("doc_id").alias("largest"), F.min("n").alias("n"))
    members = keys.select("doc_id", "text_key").distinct().join(classes, "text_key")
    copies = members.where("smallest < largest").select(
        "doc_id", F.lit(0).cast("long").alias("begin"), F.col("n").cast("long").alias("end"),
        F.when(F.col("doc_id") == F.col("smallest"), F.col("largest")).otherwise(F.col("smallest")).alias("other"))
    # Passages were found for the smallest id of equal texts; whole copies need no more than this.
    spans = both.union(copies).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("spans"), F.min("other").alias("shares_with"))
    merged = F.aggregate("spans", F.expr("cast(array() as array<struct<begin:bigint,end:bigint>>)"), lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["begin"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["begin"].alias("begin"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))
    return spans.select("doc_id", merged.alias("passages"), "shares_with").withColumn(
        "repeated_words", F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["begin"]))


@F.arrow_udf(StringType())
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([_cut(t.as_py(), s.as_py()) for t, s in zip(texts, spans)], pa.string())


def _cut(text: str | None, spans: list[dict] | None) -> str | None:
    if not spans:
        return text
    data = text.encode()
    words = [m.span() for m in _WORD.finditer(data)]
    kept, at = [], 0
    for span in sorted(spans, key=lambda s: s["begin"]):
        kept.append(data[at:max(at, words[span["begin"]][0])])
        at = max(at, words[span["end"] - 1][1])
    return b"".join([*kept, data[at:]]).decode()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that a document with a smaller id has.

    Documents left without a word go, as do later copies of a text of 50 words
    or more; all others keep their row, with ``n_chars`` matching the new text.
    Different texts under one id are cut each at its own passages.
    """
    later_text = F.struct("first_id", "first_text") < F.struct(F.col("doc_id").alias("first_id"), F.col("text_key").alias("first_text"))
    spans = shared_passages(docs).where(later_text).groupBy(F.col("doc_id").alias("cut_id"), F.col("text_key").alias("cut_text")).agg(
        F.collect_set(F.struct("begin", "end")).alias("spans"))
    keys = _copies(docs).groupBy("text_key").agg(F.min("doc_id").alias("smallest"), F.max("doc_id").alias("largest"))
    later = _copies(docs).join(keys.where("smallest < largest"), "text_key").where("doc_id > smallest").select(
        F.col("doc_id").alias("cut_id"), F.col("text_key").alias("cut_text"), F.lit(True).alias("is_copy"))
    cuts = stored(spans.join(later.distinct(), ["cut_id", "cut_text"], "full"), "passage-cuts")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("own"), F.col("text").alias("text"))
    cut = rows.join(cuts, (F.col("own") == F.col("cut_id")) & (F.xxhash64("text") == F.col("cut_text")), "left").where("is_copy is null")
    cut = cut.withColumn("left_over", F.when(F.col("spans").isNull(), F.col("text")).otherwise(_without("text", "spans")))
    cut = cut.where(F.col("spans").isNull() | F.col("left_over").rlike(r"[^\x20\x09-\x0D]"))
    changed = F.col("spans").isNotNull()
    new = {"text": F.col("left_over"), "n_chars": F.when(changed, F.length("left_over")).otherwise(F.col("row.n_chars") if "n_chars" in docs.columns else None)}
    return cut.select(*[new[c].cast(t).alias(c) if c in new else F.col("row")[c].alias(c) for c, t in docs.dtypes])
