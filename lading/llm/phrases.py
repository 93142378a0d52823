"""Find benchmark passages in training text with a positional inverted index.

The index covers every document. It is cut into segments of a few MB of text;
each holds, for every word that the benchmark uses, the list of its positions.
Segments are stored as rows, so a search is one pass over them and ships no
postings between machines.

An item is searched by its windows: each run of ``length`` words, or the whole
item if it is shorter. For each window a segment starts from the rarest of the
window's words, shifts that word's positions to where the window would begin,
and intersects them with the next rarest, and so on. What remains is an exact
phrase match. A proximity match lets each further word stand up to ``slack``
places off.

Words are runs of characters other than ASCII punctuation, blanks and control
characters, with A-Z lower-cased. A null or wordless text matches nothing, on
either side. Items that repeat an id count once. An item with a null id marks
words but is not listed. Every input row gets its own result row.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lading.llm.batches import map_slices, texts
from lading.session import stored

#: Turns every ASCII character that is no digit or small letter into a blank.
BLANKED = bytes(c if c >= 0x80 or chr(c).isalnum() and not chr(c).isupper() else 0x20 for c in range(256))
#: Benchmark text held by every task at once; a larger benchmark is searched in blocks.
BLOCK_BYTES = 32 << 20
#: Candidate places checked at once.
CANDIDATES = 1 << 21


def words(text: str) -> list[bytes]:
    return text.encode().lower().translate(BLANKED).split()


class Windows:
    """The distinct windows of some benchmark items.

    ``terms`` numbers their words. ``ids`` has a row of word numbers for each
    window, filled up with -1, and ``items`` lists the item ids of each.
    """

    def __init__(self, rows: list[tuple[int | None, str]], length: int):
        self.terms: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[int | None]] = {}
        for item, text in rows:
            ids = [self.terms.setdefault(w, len(self.terms)) for w in words(text or "")]
            for start in range(max(1, len(ids) - length + 1) if ids else 0):
                found.setdefault(tuple(ids[start:start + length]), set()).add(item)
        self.ids = np.full((len(found), length), -1, np.int32)
        for row, window in enumerate(found):
            self.ids[row, :len(window)] = window
        self.lengths = (self.ids >= 0).sum(axis=1)
        self.items = [sorted(x for x in items if x is not None) for items in found.values()]


def build_index(docs: DataFrame, terms: dict[bytes, int], gap: int) -> DataFrame:
    """Index segments: documents, their places in the segment and the postings of ``terms``.

    Documents lie ``gap`` places apart, so that no window crosses two of them.
    Postings are sorted by term and place; ``sizes`` counts them by term.
    """
    def make():
        def index(batch):
            split = [words(t) for t in texts(batch)]
            counts = np.fromiter(map(len, split), np.int64, len(split))
            starts = gap + np.cumsum(counts + gap) - counts - gap
            ids = np.fromiter((terms.get(w, -1) for ws in split for w in ws), np.int32, int(counts.sum()))
            places = np.arange(len(ids)) + np.repeat(starts - np.cumsum(counts) + counts, counts)
            known = np.flatnonzero(ids >= 0)
            order = known[np.argsort(ids[known], kind="stable")]
            return {"doc_ids": [batch.column("doc_id").to_pylist()],
                    "text_hashes": [batch.column("text_hash").to_pylist()],
                    "counts": [counts.tobytes()],
                    "sizes": [np.bincount(ids[known], minlength=len(terms)).astype(np.int32).tobytes()],
                    "places": [places[order].astype(np.int32).tobytes()]}
        return index

    named = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return map_slices(named, make, "doc_ids array<bigint>, text_hashes array<bigint>, "
                      "counts binary, sizes binary, places binary")


def matches(windows: Windows, sizes: np.ndarray, places: np.ndarray, end: int, slack: int):
    """(window, start, exact) of every phrase and proximity match in a segment."""
    at = np.full(end, -1, np.int32)
    at[places] = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    lists = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    # Words of each window from the rarest on; the filling comes last.
    often = np.where(windows.ids >= 0, sizes[windows.ids], np.iinfo(np.int32).max)
    rank = np.argsort(often, axis=1, kind="stable")
    rarest = windows.ids[np.arange(len(rank)), rank[:, 0]]
    some = np.flatnonzero(sizes[rarest] > 0)
    for block in np.split(some, np.flatnonzero(np.diff(np.cumsum(sizes[rarest[some]], dtype=np.int64)
                                                       // CANDIDATES)) + 1):
        counts = sizes[rarest[block]].astype(np.int64)
        window = np.repeat(block, counts)
        posting = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = places[np.repeat(lists[rarest[block]], counts) + posting] - rank[window, 0]
        exact = np.ones(len(start), bool)
        for step in range(1, windows.ids.shape[1]):
            offset = rank[window, step]
            word = windows.ids[window, offset]
            place = start + offset
            here = (word < 0) | (at[place] == word)
            near = here.copy()
            for shift in range(1, slack + 1):
                near |= (at[place - shift] == word) | (at[place + shift] == word)
            window, start, exact = window[near], start[near], (exact & here)[near]
        yield window, start, exact


def search(index: DataFrame, windows: Windows, length: int, slack: int) -> DataFrame:
    """Matches in every document of an index built over the words of ``windows``."""
    gap = length + slack

    def find(segment):
        counts = np.frombuffer(segment["counts"], np.int64)
        starts = gap + np.cumsum(counts + gap) - counts - gap
        spans = [[] for _ in counts]
        items, near = [set() for _ in counts], [set() for _ in counts]
        if len(windows.ids):
            found = matches(windows, np.frombuffer(segment["sizes"], np.int32),
                            np.frombuffer(segment["places"], np.int32), int((counts + gap).sum()) + 2 * gap, slack)
            for window, start, exact in found:
                doc = np.searchsorted(starts, start + windows.lengths[window] - 1, side="right") - 1
                first = start - starts[doc]
                for w, d, s, e in zip(window.tolist(), doc.tolist(), first.tolist(), exact.tolist()):
                    (items if e else near)[d].update(windows.items[w])
                    if e:
                        spans[d].append({"start": s, "end": s + int(windows.lengths[w])})
        return {"doc_id": segment["doc_ids"], "text_hash": segment["text_hashes"], "n_words": counts.tolist(),
                "spans": spans, "items": [sorted(x) for x in items],
                "near_items": [sorted(n - x) for n, x in zip(near, items)]}

    arrow = to_arrow_schema(StructType.fromDDL(RESULT))

    def run(batches):
        for batch in batches:
            for segment in batch.to_pylist():
                found = find(segment)
                yield pa.RecordBatch.from_arrays([pa.array(found[f.name], f.type) for f in arrow], schema=arrow)

    return index.mapInArrow(run, RESULT)


RESULT = ("doc_id bigint, text_hash bigint, n_words bigint, spans array<struct<start: bigint, end: bigint>>, "
          "items array<bigint>, near_items array<bigint>")


def find_phrases(docs: DataFrame, benchmark: DataFrame, length: int = 10, slack: int = 2,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Benchmark passages in every document.

    Returns ``doc_id``, the ``text_hash`` that tells rows of one id apart,
    ``n_words``, the ``spans`` of words that match exactly, the ``items``
    behind them and ``near_items``, those found only by proximity.

    Every task holds a block of the benchmark, at most about ``block_bytes`` of
    its text. A larger benchmark takes several blocks, each with an index and a
    search of its own, and their results are merged by document.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = []
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        windows = Windows([tuple(r) for r in part.select("item_id", "text").collect()], length)
        index = stored(build_index(docs, windows.terms, length + slack), "phrase-index")
        found.append(search(index, windows, length, slack))
    if blocks == 1:
        return found[0]
    every = reduce(DataFrame.unionAll, found)
    gathered = {c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("spans", "items", "near_items")}
    merged = every.groupBy("doc_id", "text_hash", "n_words").agg(
        *gathered.values(), (F.count("*") / blocks).cast("int").alias("rows"))
    # Rows that are equal in id and text were merged too; each comes back.
    return merged.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "doc_id", "text_hash", "n_words", "spans", "items",
        F.array_except("near_items", "items").alias("near_items"))


def covered_words(spans) -> F.Column:
    """Number of words in the union of ``spans``."""
    start = F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(0).cast("bigint").alias("reach"))
    return F.aggregate(F.array_sort(spans), start, lambda done, span: F.struct(
        (done["total"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["reach"]))).alias("total"),
        F.greatest(done["reach"], span["end"]).alias("reach")), lambda done: done["total"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = find_phrases(docs, benchmark)
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    n_hit = covered_words(F.col("spans"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"))
