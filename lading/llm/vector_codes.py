"""Compress vectors to short codes with one codebook for each part of a vector.

A vector of whole numbers is cut into equal parts, and each part is replaced
by the number of the nearest entry of that part's codebook. The codebooks
start as the parts of the first vectors by id. Each round assigns all vectors
and moves every entry to the rounded-down mean of its parts.

Nearest entries are found with a geometric near-neighbour access tree (GNAT).
A node holds split points and, for each pair of a split point and a child, the
range of distances from that point to the child's entries. A query's distances
to the split points rule out whole children. Only a child that must lie
farther away than the best entry so far is left out, with ranges widened by
more than any rounding, and distances are compared as whole numbers. So the
result equals a full search: equal distances go to the lower entry.

Tasks return sums and counts by entry, and only those reach the driver, with
a size that depends on the codebooks alone.

Vectors that are null or have null or non-finite components are left out. One
of another length than the first by id gets no code. A null id sorts last.
Repeated rows are coded each. With fewer vectors than entries the codebooks
are shorter, and without any the result is empty.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.llm.vectors import complete, parts, whole_vectors
from lading.session import stored

#: Split points of a node; a node with at most LEAF entries has no children.
SPLITS, LEAF = 16, 24
#: Relative widening of distances, far above the rounding of a 64-bit float.
ROOM = 1e-12


def squares(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances, which are exact for whole numbers."""
    return ((queries ** 2).sum(axis=1)[:, None] - 2 * (queries @ points.T)) + (points ** 2).sum(axis=1)


@dataclass
class Node:
    """Split points by entry number, their children, and distances from each point to each child's entries."""

    splits: np.ndarray
    children: list[Node | None]
    low: np.ndarray
    high: np.ndarray


def build(entries: np.ndarray, members: np.ndarray) -> Node:
    """The tree over the entries numbered ``members``, in ascending order."""
    if len(members) <= LEAF:
        return Node(members, [], np.empty(0), np.empty(0))
    # Each next split point is the entry farthest from those chosen before.
    chosen = [0]
    far = squares(entries[members], entries[members[:1]])[:, 0]
    while len(chosen) < SPLITS and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, squares(entries[members], entries[members[chosen[-1:]]])[:, 0])
    if len(chosen) == 1:
        # Equal entries: the first stands for all.
        return Node(members[:1], [], np.empty(0), np.empty(0))
    splits = np.sort(members[chosen])
    distance = squares(entries[members], entries[splits])
    child, distance = distance.argmin(axis=1), np.sqrt(distance)
    rest = ~np.isin(members, splits)
    children, (low, high) = [], np.zeros((2, len(splits), len(splits)))
    for j in range(len(splits)):
        below = rest & (child == j)
        children.append(build(entries, members[below]) if below.any() else None)
        if below.any():
            low[:, j] = distance[below].min(axis=0) * (1 - ROOM)
            high[:, j] = distance[below].max(axis=0) * (1 + ROOM)
    return Node(splits, children, low, high)


def nearest(tree: Node, entries: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each query and its squared distance."""
    best = np.full(len(queries), np.inf)
    entry = np.full(len(queries), len(entries))

    def visit(node: Node, some: np.ndarray) -> None:
        square = squares(queries[some], entries[node.splits])
        place = square.argmin(axis=1)
        least, number = square[np.arange(len(some)), place], node.splits[place]
        closer = (least < best[some]) | ((least == best[some]) & (number < entry[some]))
        best[some[closer]], entry[some[closer]] = least[closer], number[closer]
        if not node.children:
            return
        distance = np.sqrt(square)
        # The child of the nearest split point comes first, as it brings the best distance down.
        for own in (True, False):
            for j, child in enumerate(node.children):
                if child is None:
                    continue
                left = np.flatnonzero((place == j) == own)
                reach = np.sqrt(best[some[left]])[:, None] * (1 + ROOM)
                near = distance[left] * (1 - ROOM) - node.high[:, j] <= reach
                near &= node.low[:, j] - distance[left] * (1 + ROOM) <= reach
                left = left[near.all(axis=1)]
                if len(left):
                    visit(child, some[left])

    if len(queries):
        visit(tree, np.arange(len(queries)))
    return entry, best


def assign(vectors: np.ndarray, codebooks: np.ndarray, trees: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and part, the nearest entry and its squared distance."""
    cut = vectors.reshape(len(vectors), len(codebooks), -1)
    found = [nearest(tree, book, cut[:, p]) for p, (tree, book) in enumerate(zip(trees, codebooks))]
    return np.stack([e for e, _ in found], axis=1), np.stack([s for _, s in found], axis=1)


def trees_of(codebooks: np.ndarray) -> list[Node]:
    return [build(book, np.arange(len(book))) for book in codebooks]


def improved(vectors: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """The codebooks with each entry moved to the mean of the parts that it is nearest to."""
    n_parts, n_entries, width = codebooks.shape

    def run(batches):
        trees = trees_of(codebooks)
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((n_parts, n_entries), np.int64)
        for batch in parts(batches):
            matrix = whole_vectors(batch.column("embedding"), scale)[1]
            if len(matrix):
                entries, _ = assign(matrix, codebooks, trees)
                whole = matrix.reshape(len(matrix), n_parts, width).astype(np.int64)
                for p in range(n_parts):
                    np.add.at(sums[p], entries[:, p], whole[:, p])
                    counts[p] += np.bincount(entries[:, p], minlength=n_entries)
        p, e = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "part": p.astype(np.int32), "entry": e.astype(np.int32), "n": counts[p, e], "sums": list(sums[p, e])})

    found = vectors.select("embedding").mapInArrow(run, "part int, entry int, n bigint, sums array<bigint>")
    totals = found.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    moved = codebooks.copy()
    for row in totals.collect():
        moved[row["part"], row["entry"]] = [s // row["n"] for s in row["sums"]]
    return moved


def train(vectors: DataFrame, n_parts: int = 4, n_entries: int = 256, rounds: int = 4,
          scale: int = 1024) -> np.ndarray:
    """Codebooks by part, entry and component, from complete vectors (``vec_id``, ``embedding``) of one length."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(n_entries).select("embedding").toArrow()
    _, start = whole_vectors(first["embedding"].combine_chunks(), scale)
    if start.shape[1] % n_parts:
        raise ValueError(f"vectors of {start.shape[1]} components cannot be cut into {n_parts} equal parts")
    codebooks = start.reshape(len(start), n_parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = improved(vectors, codebooks, scale)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray, scale: int = 1024) -> DataFrame:
    """(vec_id, label, code, error) of complete vectors: entry numbers in hex by part, and the squared error."""
    digits = len(f"{codebooks.shape[1] - 1:x}")
    digits += digits % 2

    def run(batches):
        trees = trees_of(codebooks)
        for batch in parts(batches):
            entries, square = assign(whole_vectors(batch.column("embedding"), scale)[1], codebooks, trees)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), batch.column("label"),
                pa.array(["".join(f"{e:0{digits}x}" for e in row) for row in entries.tolist()], pa.string()),
                pa.array(square.sum(axis=1).astype(np.int64))], ["vec_id", "label", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        run, f"vec_id {types['vec_id']}, label {types['label']}, code string, error bigint")


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.astype(np.int64).ravel().tolist())).encode()).hexdigest()


def vector_codes(vectors: DataFrame, n_parts: int = 4, n_entries: int = 256, rounds: int = 4,
                 scale: int = 1024) -> DataFrame:
    """Train codebooks on ``vectors`` and encode them.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``, whose components x
    count as floor(scale * x). Returns ``vec_id``, ``code``, ``error``,
    ``label_error`` (errors summed over the rows of a label, nulls together)
    and ``codebooks_sha256``.
    """
    kept = vectors.where(complete("embedding")).select("vec_id", "label", "embedding")
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").select(F.size("embedding")).first()
    width = first[0] if first else 0
    alike = kept.where(F.size("embedding") == width)
    codebooks = train(alike, n_parts, n_entries, rounds, scale) if first else np.empty((n_parts, 0, 0))
    nothing = F.lit(None)
    others = kept.where(F.size("embedding") != width).select(
        "vec_id", "label", nothing.cast("string").alias("code"), nothing.cast("bigint").alias("error"))
    coded = stored(encode(alike, codebooks, scale).unionByName(others), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.expr("label <=> of_label")).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256"))
