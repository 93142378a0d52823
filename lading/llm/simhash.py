"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, voted by the XXH64 hashes of its word
shingles. Fingerprints that differ in few bits are linked, and linked
documents form a component.

Copies share a fingerprint and collapse first, so a group of any size costs
one row. The distinct fingerprints are cut into blocks of bits: two that
differ in at most d bits agree on some 3 of d + 3 blocks, which gives the
buckets to search. In a bucket, a table of Hamming distances to fixed
reference fingerprints (pivots) discards pairs: by the triangle inequality,
near fingerprints have near distances to every pivot. Survivors are compared
bit by bit. Each bucket returns a spanning star of its links, never all pairs,
and the stars are merged into components by repeated joins.

Words are split at ASCII white space with A-Z lower-cased. A text with fewer
words than a shingle is one shingle; a null text or one without words has
fingerprint zero and is linked like any other. Rows that repeat a ``doc_id``
are fingerprinted each by its own text; a null ``doc_id`` takes part in links
but never names a component while another id is reachable.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.llm.batches import map_slices, texts
from lading.session import stored

SEED = 42
#: Shingles whose bits are counted at once.
VOTES = 1 << 16
#: Reference fingerprints: hashes of the numbers from 0.
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i), SEED) for i in range(16)], np.uint64)
#: Links held before they are folded into labels.
HELD_LINKS = 1 << 20


def fingerprint(text: str, words: int) -> int:
    """The SimHash of ``text`` over shingles of ``words`` words."""
    split = text.encode().lower().split()
    if not split:
        return 0
    joined = b" ".join(split)
    ends = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)) + 1)
    if len(split) <= words:
        spans = [(0, len(joined))]
    else:
        starts = np.concatenate(([0], ends[:-words]))
        spans = zip(starts.tolist(), (ends[words - 1:] - 1).tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTES):
        part = hashes[start:start + VOTES].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every document, the 64 bits as a signed long."""
    def make():
        def run(batch):
            found = np.array([fingerprint(t, words) for t in texts(batch)], np.uint64)
            return {"doc_id": batch.column("doc_id"), "fingerprint": found.view(np.int64)}
        return run

    return map_slices(docs.select("doc_id", "text"), make, "doc_id bigint, fingerprint bigint")


def block_masks(max_bits: int) -> list[int]:
    """Masks of 3 of the max_bits + 3 blocks; fingerprints within max_bits agree on one of them."""
    edges = np.linspace(0, 64, max_bits + 4).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    return [signed(a | b | c) for a, b, c in combinations(blocks, 3)]


def smallest_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest node that the links connect it with."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def bucket_links(keys: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within buckets of equal, adjacent ``keys``, as (value, smallest place's value)."""
    n = len(values)
    distances = np.bitwise_count(values[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    left, right, held, step = [], [], 0, 1
    at = np.flatnonzero(keys[1:] == keys[:-1])
    while len(at):
        near = at
        for pivot in range(len(PIVOTS)):
            apart = np.abs(distances[near, pivot] - distances[near + step, pivot])
            near = near[apart <= max_bits]
        near = near[np.bitwise_count(values[near] ^ values[near + step]) <= max_bits]
        left.append(near)
        right.append(near + step)
        held += len(near)
        if held > HELD_LINKS:
            label = smallest_linked(n, np.concatenate(left), np.concatenate(right))
            linked = np.flatnonzero(label != np.arange(n))
            left, right, held = [linked], [label[linked]], 0
        step += 1
        at = at[at + step < n]
        at = at[keys[at] == keys[at + step]]
    if not left:
        return values[:0], values[:0]
    label = smallest_linked(n, np.concatenate(left), np.concatenate(right))
    linked = np.flatnonzero(label != np.arange(n))
    return values[linked], values[label[linked]]


def links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """(a, b) links that connect all distinct fingerprints within ``max_bits`` of each other."""
    masks = block_masks(max_bits)
    rows = distinct.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("table", "bits"))
    keyed = rows.select("fingerprint", F.xxhash64("table", "bits").alias("bucket"))

    def search(batches):
        # The last bucket of a batch may go on in the next one.
        rest = [np.empty(0, np.int64), np.empty(0, np.uint64)]
        for batch in batches:
            keys = np.concatenate([rest[0], batch.column("bucket").to_numpy()])
            values = np.concatenate([rest[1], batch.column("fingerprint").to_numpy().view(np.uint64)])
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            rest = [keys[cut:], values[cut:]]
            yield link_batch(*bucket_links(keys[:cut], values[:cut], max_bits))
        yield link_batch(*bucket_links(*rest, max_bits))

    return (keyed.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(search, "a bigint, b bigint").distinct())


def link_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for each linked node, root the smallest node that it is connected with.

    Each round hangs the larger neighbours of a node, then the node itself,
    on its smallest neighbour. Rounds are written to the shared folder, and
    only their row count and checksum reach the driver.
    """
    oriented = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    current, before = stored(oriented.distinct(), "links"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionAll(low.select("a", F.col("low").alias("b"))).where("a != b").distinct())
        current = stored(small, "links")


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints that differ in at most ``max_bits`` bits.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(links(distinct, max_bits))
    rooted = stored(distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "roots")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
