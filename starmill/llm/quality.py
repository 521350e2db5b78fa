"""Quality rules with thresholds that adapt to each language and source.

Fixed rules reject very short and very repetitive texts. For everything else
the limits come from the corpus: one pass summarizes each measure in a
mergeable quantile sketch per (language, source), the merged sketches of a
language can widen the range of its sources but never narrow it, and every
document is joined to the limits of its own group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starmill.llm.tables import limit_batches, stored
from starmill.llm.words import SHINGLE_WORDS, is_space, mix, shingles, text_slices

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SKETCH_SIZE = 200
#: Limits lie this many interquartile ranges outside the quartiles, and at
#: least the given distance, so that a very uniform source rejects nothing.
FENCE = 6.0
LEAST_DISTANCE = {"word_length": 3.0, "symbol_share": 0.05, "repeated_line_share": 0.6}
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


@F.arrow_udf(StructType([StructField(c, LongType()) for c in _COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """Counts for the quality rules over whole texts; a null text counts as empty."""
    parts = [[np.zeros(0, np.int64)] * len(_COUNTS)]
    for s in text_slices(texts):
        space = is_space(s.data)
        lines = [_lines(s.data[a:b].tobytes()) for a, b in zip(s.offsets[:-1], s.offsets[1:])]
        parts.append([
            np.diff(s.word_bounds),
            s.count_bytes(~space & (s.data & 0xC0 != 0x80)),
            s.count_bytes(_SYMBOL[s.data]),
            np.array([n for n, _ in lines]),
            np.array([n - distinct for n, distinct in lines]),
            _repeated_words(s.words, s.word_bounds),
        ])
    return pa.StructArray.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)], _COUNTS)


def _lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and how many of them differ."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(set(lines))


def _repeated_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the words inside five-word windows that occur twice or more in it."""
    n = np.diff(bounds)
    values, value_bounds = shingles(words, bounds)
    row = np.repeat(np.arange(len(n)), np.diff(value_bounds))
    values = values ^ mix(row.astype(np.uint64) + np.uint64(1))  # equal only within one text
    order = np.argsort(values)
    same = values[order][1:] == values[order][:-1]
    repeated = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    at = repeated - value_bounds[row[repeated]] + bounds[row[repeated]]
    covers = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + SHINGLE_WORDS, minlength=len(words) + 1)[:len(words) + 1]
    covered = np.concatenate([[0], np.cumsum(np.cumsum(covers)[:len(words)] > 0)])
    return covered[bounds[1:]] - covered[bounds[:-1]]


def _measures() -> dict[str, Column]:
    per = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {"word_length": per("word_chars", "n_words"), "symbol_share": per("n_symbols", "word_chars"),
            "repeated_line_share": per("n_dup_lines", "n_lines")}


def measured(docs: DataFrame) -> DataFrame:
    """Language, source, counts and ``base_failed`` of every row of ``docs``."""
    limit_batches(docs)
    rows = docs.select("doc_id", "lang", "source", text_counts("text").alias("counts")).select(
        "doc_id", "lang", "source", "counts.*")
    return rows.withColumn("base_failed", _base_failed())


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def adaptive_limits(counts: DataFrame) -> DataFrame:
    """Lower and upper limit of each measure, one row per (lang, source).

    Null languages and sources form groups of their own. Only documents that
    pass the fixed rules shape the limits. A group's range covers its own usual
    values, however few documents it has, and those of its whole language.
    """
    names = list(_measures())
    cells = counts.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(m, F.lit(SKETCH_SIZE)).alias(k) for k, m in _measures().items()])
    cells = stored(cells, "quality-sketches")
    by_language = cells.groupBy(F.col("lang").alias("whole_lang")).agg(
        *[F.kll_merge_agg_double(k, F.lit(SKETCH_SIZE)).alias(f"all_{k}") for k in names])
    limits = cells.join(by_language, F.col("lang").eqNullSafe(F.col("whole_lang")))
    sketches = [*names, *(f"all_{k}" for k in names)]
    limits = limits.withColumns({k: F.kll_sketch_get_quantile_double(k, F.array(F.lit(0.25), F.lit(0.75))) for k in sketches})
    ranges = []
    for k in names:
        (low, high), (all_low, all_high) = _fences(F.col(k), LEAST_DISTANCE[k]), _fences(F.col(f"all_{k}"), LEAST_DISTANCE[k])
        ranges += [F.least(low, all_low).alias(f"{k}_from"), F.greatest(high, all_high).alias(f"{k}_to")]
    return limits.select("lang", "source", *ranges)


def _fences(quartiles: Column, least_distance: float) -> tuple[Column, Column]:
    low, high = quartiles[0], quartiles[1]
    distance = F.greatest(FENCE * (high - low), F.lit(least_distance))
    return low - distance, high + distance


def _within_limits() -> Column:
    inside = F.lit(True)
    for k, m in _measures().items():
        inside = inside & m.between(F.col(f"{k}_from"), F.col(f"{k}_to"))
    return inside


def judged(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """``rows`` (from :func:`measured`) with ``kept``: false for documents that
    fail a fixed rule or lie outside the limits of their language and source."""
    limits = limits.withColumnsRenamed({"lang": "limits_lang", "source": "limits_source"})
    same_group = rows["lang"].eqNullSafe(limits["limits_lang"]) & rows["source"].eqNullSafe(limits["limits_source"])
    return rows.join(limits, same_group, "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(_within_limits(), F.lit(True))).select(*rows.columns, "kept")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored. A null or empty text fails the word minimum. Repeated rows are
    judged one by one and alike. An empty table gives an empty result.
    """
    rows = stored(measured(docs), "quality-counts")
    return judged(rows, stored(adaptive_limits(rows), "quality-limits"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with the columns of ``docs``.

    Texts are measured again next to their row instead of being joined by id,
    so repeated or null ids cannot mix up verdicts and texts stay in place.
    """
    limits = stored(adaptive_limits(measured(docs)), "quality-limits")
    wide = docs.select(F.struct(*docs.columns).alias("row"), F.col("lang"), F.col("source"),
                       text_counts("text").alias("counts"))
    rows = wide.select("row", "lang", "source", "counts.*").withColumn("base_failed", _base_failed())
    return judged(rows, limits).where("kept").select("row.*")
