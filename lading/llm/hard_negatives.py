"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products of vectors of whole numbers. An anchor's positives
are the best rows of its own label. The negatives of a positive are the best
rows of other labels within a window of scores below the positive's.

Both are threshold joins of a stated set of anchors with all rows. The rows
stay where they are read, and bounded blocks of anchors are sent to them. In
a task, the anchors form an inverted index that leaves out their first
dimensions as long as the norms there can make up only a small share of the
threshold. Partial scores over the listed dimensions plus the norms of the
rest discard most pairs, and what remains is scored exactly. Thresholds start
high and are lowered until an anchor's windows are full. A full window's last
score is the threshold for all later rows, so a task sends on only a few rows
for each anchor, whatever the number of near copies.

Rows without an id or a label, and vectors that are null or have null or
non-finite components, take no part. A shorter vector counts as filled with
zeros. Equal scores rank by the smaller id. A repeated row counts as often as
it occurs, but never for an anchor of its own id. An anchor without rows in
its window has no result row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lading.llm.vectors import complete, parts, whole_vectors
from lading.session import fresh_dir, stored

#: Anchors sent to the tasks at once: 16 MB at 64 dimensions.
BLOCK = 1 << 15
#: Thresholds tried in turn, as shares of the highest score that an anchor can reach.
LEVELS = (0.8, 0.5, 0.3, 0.1, -np.inf)
#: Share of a threshold that dimensions missing from the index may cover.
UNLISTED = 0.25
#: Dimensions that enter or leave the index together.
STEP = 4
#: Pairs compared, and pairs scored, at once.
PAIRS, SCORED = 1 << 22, 1 << 16
LOWEST, HIGHEST = -(1 << 62), 1 << 62


class Vectors:
    """A matrix with the norms of each row's first dimensions."""

    def __init__(self, matrix: np.ndarray, width: int):
        self.exact = np.zeros((len(matrix), width))
        self.exact[:, :matrix.shape[1]] = matrix[:, :width]
        self.fast = self.exact.astype(np.float32)
        squares = np.cumsum(np.pad(self.exact ** 2, ((0, 0), (1, 0))), axis=1)
        self.heads = np.sqrt(squares[:, ::STEP])
        self.norm = np.sqrt((matrix ** 2).sum(axis=1))


class Best:
    """The best rows found so far in the windows of each anchor."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high = low, high
        self.scores = np.full((*low.shape, k), LOWEST)
        self.ids = np.zeros((*low.shape, k), np.int64)

    def least(self) -> np.ndarray:
        """For each anchor, the lowest score that can still enter one of its windows."""
        return np.maximum(self.low, self.scores[..., -1]).min(axis=1)

    def add(self, anchor: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        k = self.scores.shape[2]
        for w in range(self.low.shape[1]):
            last = np.maximum(self.low[anchor, w], self.scores[anchor, w, -1])
            fits = (score >= last) & (score <= self.high[anchor, w])
            touched, group = np.unique(anchor[fits], return_inverse=True)
            group = np.concatenate([group, np.repeat(np.arange(len(touched)), k)])
            scores = np.concatenate([score[fits], self.scores[touched, w].ravel()])
            ids = np.concatenate([row[fits], self.ids[touched, w].ravel()])
            order = np.lexsort((ids, -scores, group))
            group = group[order]
            rank = np.arange(len(order)) - np.searchsorted(group, np.arange(len(touched)))[group]
            first = rank < k
            to = touched[group[first]], w, rank[first]
            self.scores[to], self.ids[to] = scores[order][first], ids[order][first]


def candidates(anchors: Vectors, some: np.ndarray, rows: Vectors, least: np.ndarray,
               wanted) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of ``some`` anchors and rows that may reach the anchor's ``least`` score.

    ``wanted`` tells for a run of anchors which rows count at all.
    """
    # Room for the rounding of the 32-bit products.
    room = 1e-5 * anchors.norm * rows.norm.max() + 1e-3
    covered = anchors.heads[some] * rows.heads.max(axis=0) <= UNLISTED * least[some, None]
    starts = np.maximum(covered.sum(axis=1) - 1, 0)
    step = max(1, PAIRS // len(rows.fast))
    for start in np.unique(starts).tolist():
        alike = some[starts == start]
        for at in range(0, len(alike), step):
            run = alike[at:at + step]
            score = anchors.fast[run, start * STEP:] @ rows.fast[:, start * STEP:].T
            if start:
                score += np.outer(anchors.heads[run, start], rows.heads[:, start]).astype(np.float32)
            near = score >= (least - room)[run, None].astype(np.float32)
            near &= wanted(run)
            a, r = np.nonzero(near)
            yield run[a], r


def search(best: Best, anchors: Vectors, anchor_ids: np.ndarray, anchor_labels: np.ndarray, rows: Vectors,
           ids: np.ndarray, labels: np.ndarray, same: bool) -> None:
    """Add to ``best`` the rows that belong there, lowering thresholds until no other row can."""
    def wanted(run):
        equal = anchor_labels[run, None] == labels
        return equal & (anchor_ids[run, None] != ids) if same else ~equal

    top = np.minimum(best.high.max(axis=1), anchors.norm * rows.norm.max())
    above = np.full(len(anchor_ids), np.inf)
    open_ = np.arange(len(anchor_ids))
    for level in LEVELS:
        share = np.full(len(top), -np.inf) if level < 0 else np.ceil(level * top)
        least = np.maximum(best.least(), share)
        for a, r in candidates(anchors, open_, rows, least, wanted):
            for at in range(0, len(a), SCORED):
                x, y = a[at:at + SCORED], r[at:at + SCORED]
                score = np.einsum("ij,ij->i", anchors.exact[x], rows.exact[y])
                new = (score >= least[x]) & (score < above[x])
                best.add(x[new], score[new].astype(np.int64), ids[y[new]])
        above[open_] = least[open_]
        open_ = open_[best.least()[open_] < least[open_]]
        if not len(open_):
            return


def best_rows(vectors: DataFrame, anchors: pa.Table, low: np.ndarray, high: np.ndarray, k: int, same: bool,
              scale: int) -> DataFrame:
    """The ``k`` best rows in each window of each anchor: anchor_id, place, rank, vec_id, score.

    ``low`` and ``high`` hold the bounds of an anchor's windows, by place. Rows
    of the anchor's own label are searched, or those of others if not ``same``.
    """
    packed = vectors.sparkSession.sparkContext.broadcast((
        anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(),
        whole_vectors(anchors["embedding"].combine_chunks(), scale)[1], low, high))

    def run(batches):
        anchor_ids, anchor_labels, matrix, low, high = packed.value
        best, index = Best(low, high, k), Vectors(matrix, matrix.shape[1])
        for batch in parts(batches):
            places, found = whole_vectors(batch.column("embedding"), scale)
            if len(places) and len(anchor_ids):
                ids, labels = (batch.column(c).to_numpy()[places] for c in ("vec_id", "label"))
                search(best, index, anchor_ids, anchor_labels, Vectors(found, matrix.shape[1]), ids, labels, same)
        a, w, rank = np.nonzero(best.scores > LOWEST)
        yield pa.RecordBatch.from_pydict({
            "anchor_id": anchor_ids[a], "place": w.astype(np.int32), "vec_id": best.ids[a, w, rank],
            "score": best.scores[a, w, rank]})

    found = vectors.mapInArrow(run, "anchor_id bigint, place int, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def windows(anchor_ids: np.ndarray, positives: pa.Table, k: int, low: int,
            high: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the scores from ``low`` to ``high`` percent of each positive's; low above high where there is none."""
    bounds = np.full((2, len(anchor_ids), k), HIGHEST)
    bounds[1] = LOWEST
    order = np.argsort(anchor_ids)
    at = order[np.searchsorted(anchor_ids, positives["anchor_id"].to_numpy(), sorter=order)]
    score, place = positives["positive_score"].to_numpy(), positives["place"].to_numpy()
    bounds[0, at, place], bounds[1, at, place] = -(-low * score // 100), high * score // 100
    return bounds[0], bounds[1]


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80,
                   high: int = 100, scale: int = 256) -> DataFrame:
    """Hard negatives of each anchor and positive, best first.

    ``vectors`` has ``vec_id``, ``label`` (both whole numbers) and ``embedding``,
    whose components x count as floor(scale * x). A negative scores from ``low``
    to ``high`` percent of its positive. Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    rows = vectors.where("vec_id is not null and label is not null and embedding is not null").select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), "embedding")
    anchors = stored(rows.where(is_anchor).where(complete("embedding")).groupBy("vec_id").agg(
        F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"), "anchors")
    blocks = max(1, -(-anchors.count() // BLOCK))
    folder = fresh_dir(spark, "hard-negatives")
    for block in range(blocks):
        some = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        ids = some["vec_id"].to_numpy()
        anywhere = np.full((len(ids), 1), LOWEST), np.full((len(ids), 1), HIGHEST)
        own = stored(best_rows(rows, some, *anywhere, positives, True, scale).select(
            "anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"),
            F.col("score").alias("positive_score")), "positives")
        bounds = windows(ids, own.toArrow(), positives, low, high)
        other = best_rows(rows, some, *bounds, negatives, False, scale)
        other.join(own, ["anchor_id", "place"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)
