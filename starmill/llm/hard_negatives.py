"""Hard negatives for contrastive training, mined exactly.

Anchors are clustered by direction. For each cluster, candidates are sorted once
by an upper bound on their score with any member: the angle between a candidate
and a member is at least the candidate's angle to the centre less that of the
farthest member. Every member walks down that shared list and stops when the
bound proves that nothing below can enter its result.

The table is cut into stripes of bounded size, each with lists of its own, and
the anchors into chunks. Every chunk meets every stripe in a task of its own, so
memory does not grow with the table; the best of all stripes are then merged.
Scores are inner products of vectors rounded down to fixed-point numbers, so they
are whole numbers that do not depend on the order of adding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.tables import bounded_sample, stored

CLUSTERS = 32
CENTRE_SAMPLE = 4096
GROUP_COMPONENTS = 1 << 20
#: Small tables are still spread over this many stripes.
LEAST_STRIPES = 24
SCORES_AT_ONCE = 1 << 21
#: Above this, sums of doubles are no longer exact.
EXACT = 2 ** 53


def fixed_point(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down to whole numbers."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * scale))


def finite(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return np.asarray(rows.flatten(), np.int64).reshape(len(rows), -1) if len(rows) else np.zeros((0, 0), np.int64)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and lengths; a zero vector stays zero."""
    lengths = np.sqrt(np.square(vectors.astype(np.float64)).sum(axis=1))
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def direction_centres(sample: np.ndarray, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """Centres of spherical k-means."""
    points, _ = _directions(sample)
    pick = np.random.default_rng(seed).choice(len(points), min(CLUSTERS, len(points)), replace=False)
    centres = points[np.sort(pick)]
    for _ in range(rounds):
        nearest = np.argmax(points @ centres.T, axis=1)
        centres, _ = _directions(np.stack([points[nearest == k].sum(axis=0) for k in np.unique(nearest)]))
    return centres


def shared_lists(centres: np.ndarray, members: np.ndarray, candidates: np.ndarray) -> Iterator[tuple]:
    """For each cluster its members, the candidates in the order of their bound,
    and the bounds, to be multiplied by a member's length."""
    units, _ = _directions(members)
    points, lengths = _directions(candidates)
    angle = lambda cosines: np.arccos(np.clip(cosines, -1, 1))
    home = np.argmax(units @ centres.T, axis=1)
    for cluster in np.unique(home):
        rows = np.flatnonzero(home == cluster)
        moving = rows[units[rows].any(axis=1)]  # a zero member scores 0 everywhere
        widest = angle(units[moving] @ centres[cluster]).max(initial=0)
        bounds = lengths * (np.cos(np.maximum(angle(points @ centres[cluster]) - widest, 0)) + 1e-6)
        order = np.argsort(-bounds, kind="stable")
        yield rows, order, bounds[order]


def best_rows(ask: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best entries of each ask, ties by smaller id."""
    order = np.lexsort((ids, -scores, ask))
    in_order = ask[order]
    return order[np.arange(len(order)) - np.searchsorted(in_order, in_order) < k]


def walk(members: dict[str, np.ndarray], candidates: dict[str, np.ndarray], centres: np.ndarray, same_label: bool,
         k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of each member with its label (or with another)
    and a score from ``low`` to ``high``: member places, candidate ids, scores."""
    vectors, asking = candidates["vectors"], members["vectors"]
    longest = max((np.abs(v).max(initial=0) for v in (vectors, asking)), default=0)
    kind = np.float64 if int(longest) ** 2 * max(vectors.shape[1], 1) < EXACT else np.int64
    vectors, asking = vectors.astype(kind), asking.astype(kind)
    lengths = _directions(members["vectors"])[1]
    found = [(np.zeros(0, np.int64),) * 3]
    for rows, order, bounds in shared_lists(centres, members["vectors"], candidates["vectors"]):
        least = members["low"][rows].astype(np.float64)  # what an entry must reach to matter
        best, active, start = (np.zeros(0, np.int64),) * 3, np.arange(len(rows)), 0
        while start < len(order):
            active = active[bounds[start] * lengths[rows[active]] >= least[active]]
            if not len(active):
                break  # certified: nothing further down can enter any result
            part = order[start:start + max(64, SCORES_AT_ONCE // len(active))]
            start += len(part)
            asked = rows[active]
            scores = asking[asked] @ vectors[part].T
            fits = (members["labels"][asked][:, None] == candidates["labels"][part]) == same_label
            fits &= (scores >= least[active][:, None]) & (scores <= members["high"][asked][:, None])
            fits &= members["ids"][asked][:, None] != candidates["ids"][part]
            row, column = np.nonzero(fits)
            new = active[row], candidates["ids"][part[column]], scores[row, column].astype(np.int64)
            best = tuple(np.concatenate(pair) for pair in zip(best, new))
            keep = best_rows(*best, k)
            best = tuple(b[keep] for b in best)
            full = np.flatnonzero(np.bincount(best[0], minlength=len(rows)) == k)
            least[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
        found.append((rows[best[0]], best[1], best[2]))
    return tuple(np.concatenate(column) for column in zip(*found))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, scale: int = 256) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` is a
    condition that picks the anchor rows. An anchor's positives are the best
    other rows of its label. For each of them come the best rows of other labels
    that score from ``low`` to ``high`` percent of the positive. Ties go to the
    smaller id; where there are fewer rows, all are returned.

    Rows without an id, a label or a vector, with null or not finite components,
    or with another number of components than most take no part. Of rows that
    repeat an id, the one with the smallest label and vector counts. Scores must
    fit a long. Other columns are ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    result = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("embedding")))
    one = usable.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(F.struct(
        F.col("label").cast("bigint").alias("label"), fixed_point(F.col("embedding"), scale).alias("vector"))).alias("row"))
    rows = stored(one.select("vec_id", "row.label", "row.vector", F.coalesce(anchors, F.lit(False)).alias("is_anchor")), "vectors")
    sizes = rows.groupBy(F.size("vector").alias("d")).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_anchor").alias("anchors"))
    most = sizes.orderBy(F.desc("n"), "d").first()
    if most is None or not most["anchors"]:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("vector") == most["d"])
    asking = rows.where("is_anchor")
    sample = bounded_sample(asking, CENTRE_SAMPLE, most["anchors"], "vec_id").select("vector").toPandas()["vector"]
    centres = direction_centres(np.stack(sample.to_list())) if len(sample) else np.zeros((1, most["d"]))

    in_group = max(GROUP_COMPONENTS // max(most["d"], 1), 1)
    stripes, chunks = max(-(-most["n"] // in_group), LEAST_STRIPES), -(-most["anchors"] // in_group)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    candidates = rows.select("vec_id", "label", "vector", dealt(stripes).alias("stripe"), each(chunks).alias("chunk"))
    candidates = candidates.toDF(*candidates.columns)  # columns of its own, apart from the anchors'

    def search(asks: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The best rows for each anchor and score window of ``asks``."""
        def meet(table: pa.Table, asked: pa.Table) -> pa.Table:
            column = lambda t, name: t[name].to_numpy()
            windows = np.diff(asked["windows"].combine_chunks().offsets.to_numpy())
            window = asked["windows"].combine_chunks().flatten()
            bound = lambda name: np.asarray(window.field(name), np.int64)
            repeated = lambda values: np.repeat(values, windows, axis=0)
            ids = repeated(column(asked, "vec_id"))
            members = {"ids": ids, "labels": repeated(column(asked, "label")), "vectors": repeated(_matrix(asked["vector"])),
                       "low": bound("low"), "high": bound("high")}
            listed = {"ids": column(table, "vec_id"), "labels": column(table, "label"), "vectors": _matrix(table["vector"])}
            found = walk(members, listed, centres, same_label, k) if len(ids) and len(listed["ids"]) else [np.zeros(0, np.int64)] * 3
            return pa.table([pa.array(c) for c in (ids[found[0]], bound("positive_id")[found[0]], found[1], found[2])],
                            names=["anchor_id", "positive_id", "vec_id", "score"])

        spread = asks.select("vec_id", "label", "vector", "windows", each(stripes).alias("stripe"), dealt(chunks).alias("chunk"))
        key = ["stripe", "chunk"]
        met = candidates.groupBy(*key).cogroup(spread.groupBy(*key)).applyInArrow(
            meet, "anchor_id bigint, positive_id bigint, vec_id bigint, score bigint")
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    everything = F.array(F.struct(F.lit(0).cast("bigint").alias("positive_id"), F.lit(-2 ** 62).alias("low"), F.lit(2 ** 62).alias("high")))
    best = stored(search(asking.withColumn("windows", everything), True, positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score").cast("decimal(38,0)")
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        "positive_id", F.ceil(score * low / 100).cast("bigint").alias("low"),
        F.floor(score * high / 100).cast("bigint").alias("high"))).alias("windows"))
    mined = search(asking.join(windows, "vec_id"), False, negatives)
    return mined.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
