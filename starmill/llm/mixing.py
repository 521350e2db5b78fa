"""Mix sources to target weights with hash thresholds.

Every document gets a pseudo-random position from a hash of its id and text. A source
that needs a fraction of its words takes the documents below a threshold; the
threshold comes from a histogram of words per (source, hash bucket). Only the
bucket in which the budget runs out is split further, so nothing is sorted and
a rerun, or a larger budget, keeps the documents taken before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.tables import stored

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
BUCKET_BITS = 10
#: One histogram over all documents, one over the boundary bucket. The budget
#: is then missed by less than a millionth of the source or by one document.
LEVELS = 2


def word_count(text: Column) -> Column:
    """Words in a text, for a null text 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source, one row per source.

    ``sizes`` has ``source`` and ``size`` per document. Sources in code-point
    order, null last, get the weights in turn. A target stops at
    ``max_repeats`` times the source's size and the excess goes to the others
    by weight. That is one common level: a source takes weight * level or its
    cap. Filling sources in the order of cap / weight finds the level in one
    pass over the per-source totals.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    ranked = (totals.withColumn("weight", weight)
              .withColumn("cap", F.lit(float(max_repeats)) * F.col("source_size"))
              .withColumn("ratio", F.col("cap") / F.col("weight"))
              .withColumn("capped_before", F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("weight_left", F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("budget", total_share * F.sum("source_size").over(everything))
              .withColumn("level", (F.col("budget") - F.col("capped_before")) / F.col("weight_left")))
    level = F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything)
    target = F.least(F.col("cap"), F.coalesce(F.col("weight") * level, F.col("cap")))
    return ranked.select("source", "source_size", target.alias("target"))


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole rounds over all its documents, and the hash position
    below which documents are taken once more."""
    plan = targets.withColumn("rounds", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")) \
        .withColumn("left", F.col("target") - F.col("rounds") * F.col("source_size")) \
        .withColumn("threshold", F.lit(0).cast("long"))
    plan = stored(plan, "mix-targets")
    for level in range(1, LEVELS + 1):
        width = 1 << BUCKET_BITS * (LEVELS - level)  # positions per bucket at this level
        own = plan.select(F.col("source").alias("own"), "threshold")
        inside = rows.join(own, rows["source"].eqNullSafe(own["own"])).where(
            (F.col("position") >= F.col("threshold")) & (F.col("position") < F.col("threshold") + width * (1 << BUCKET_BITS)))
        histogram = inside.groupBy("own", F.floor((F.col("position") - F.col("threshold")) / width).alias("bucket")).agg(
            F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("own").orderBy("bucket"))
        budget = plan.select(F.col("source").alias("for_source"), "left")
        whole = histogram.withColumn("through", running).join(budget, F.col("own").eqNullSafe(F.col("for_source")))
        spent = whole.groupBy("for_source").agg(
            F.coalesce(F.max(F.when(F.col("through") <= F.col("left"), F.col("through"))), F.lit(0)).alias("spent"),
            F.min(F.when(F.col("through") > F.col("left"), F.col("bucket"))).alias("boundary"))
        plan = stored(plan.join(spent, F.col("source").eqNullSafe(F.col("for_source")), "left").select(
            "source", "source_size", "target", "rounds",
            (F.col("left") - F.coalesce("spent", F.lit(0))).alias("left"),
            (F.col("threshold") + width * F.coalesce("boundary", F.lit(0))).alias("threshold")),
            "mix-thresholds")
    return plan


def _positions(docs: DataFrame, seed: int) -> Column:
    bits = BUCKET_BITS * LEVELS
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), 64 - bits)


def mix_plan(docs: DataFrame, seed: int = 0, **targets) -> tuple[DataFrame, DataFrame]:
    """Sizes and positions of the documents, and the plan of each source."""
    rows = stored(docs.select("doc_id", "source", word_count(docs["text"]).alias("size"),
                              _positions(docs, seed).alias("position")), "mix-sizes")
    return rows, _thresholds(rows, source_targets(rows, **targets))


def _copies() -> Column:
    return F.col("rounds") + (F.col("position") < F.col("threshold")).cast("int")


def mixed_sizes(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """What the mix takes of every document, in words, repeats counted.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. A null source is a
    source of its own, a null text has no words, equal rows share one fate.
    Nothing is taken from a source without words.
    An empty table gives an empty result.
    """
    rows, plan = mix_plan(docs, seed, **targets)
    plan = plan.withColumnRenamed("source", "for_source")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("for_source"))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"))


def mix_documents(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it."""
    _, plan = mix_plan(docs, seed, **targets)
    plan = plan.select(F.col("source").alias("for_source"), "rounds", "threshold")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("source").alias("own"), _positions(docs, seed).alias("position"))
    return rows.join(plan, F.col("own").eqNullSafe(F.col("for_source"))).select(
        "row", F.explode(F.array_repeat(F.lit(0), _copies())).alias("copy")).select("row.*")
