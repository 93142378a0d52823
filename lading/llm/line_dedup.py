"""Drop lines that recur across documents, keeping each in one document.

A line's key is the line stripped of ASCII white space with A-Z lower-cased.
A key is judged if it has ``least_length`` code points or more and occurs in
at least ``least_documents`` documents; it then stays only in the largest
``doc_id`` that holds it, with all its occurrences there.

Text is read twice but never shuffled to find repeats: each line travels as a
128-bit hash with its document and position. The hashes are range-partitioned
and sorted by document (largest first) and position, so that one pass over a
partition sees the first occurrence before the others. The range columns
include the document, so a line held by a third of all documents spreads over
many partitions; the few keys that cross a partition's edge are settled
afterwards from partial counts. The result is a compressed bitmap of kept
lines per document, which ``keep_lines`` applies to the text.

A null or empty text is one empty line. A null ``doc_id`` counts as one
document below all others. Rows that repeat a ``doc_id`` count as one document
for the number of holders, and each is answered by its own lines.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.llm.batches import map_slices, texts
from lading.session import stored

SPACE = b" \t\n\x0b\x0c\r"
#: Lines of one range partition: about 40 MB of hashes and positions.
PARTITION_LINES = 1_000_000
NO_ID = -(1 << 63)


def named(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``doc`` and ``text_hash`` that name a document here."""
    return docs.withColumns({"doc": F.coalesce("doc_id", F.lit(NO_ID)), "text_hash": F.xxhash64("text")})


def line_keys(docs: DataFrame, least_length: int = 20) -> DataFrame:
    """A row for each line with a long enough key: its 128-bit hash, document and position."""
    def make():
        def hashes(batch):
            rows, positions, digests = [], [], []
            for row, text in enumerate(texts(batch)):
                for position, line in enumerate(text.encode().lower().split(b"\n")):
                    key = line.strip(SPACE)
                    if len(key) >= least_length and (key.isascii() or len(key.decode()) >= least_length):
                        rows.append(row)
                        positions.append(position)
                        digests.append(xxhash.xxh3_128_digest(key))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            at = pa.array(rows, pa.int64())
            return {"high": halves[:, 0], "low": halves[:, 1], "doc": batch.column("doc").take(at),
                    "text_hash": batch.column("text_hash").take(at), "position": positions}
        return hashes

    return map_slices(named(docs).select("doc", "text_hash", "text"), make,
                      "high bigint, low bigint, doc bigint, text_hash bigint, position int")


def judge_partition(columns: dict[str, np.ndarray], least_documents: int) -> dict[str, np.ndarray]:
    """Lines of one sorted partition that are dropped or that its edges leave open.

    The first and the last key may go on in other partitions, so their lines
    come back with ``open`` set; those of other keys only if dropped.
    """
    high, low, doc = columns["high"], columns["low"], columns["doc"]
    n = len(high)
    new_key = np.ones(n, bool)
    new_key[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    new_doc = new_key.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    key = np.cumsum(new_key) - 1
    holders = np.bincount(key, weights=new_doc).astype(np.int64)
    largest = doc[np.flatnonzero(new_key)]
    is_open = (key == 0) | (key == key[-1])
    dropped = ~is_open & (holders[key] >= least_documents) & (doc != largest[key])
    chosen = dropped | is_open
    return {name: values[chosen] for name, values in columns.items()} | {"open": is_open[chosen]}


def dropped_lines(docs: DataFrame, least_length: int = 20, least_documents: int = 3) -> DataFrame:
    """(doc, text_hash, position) of every line to drop."""
    lines = stored(line_keys(docs, least_length), "line-keys")
    parts = max(lines.count() // PARTITION_LINES + 1,
                int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    order = [F.col("high"), F.col("low"), F.col("doc").desc(), F.col("position")]
    schema = "high bigint, low bigint, doc bigint, text_hash bigint, position int, open boolean"

    def judge(batches):
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            found = judge_partition({c: table.column(c).to_numpy() for c in table.column_names},
                                    least_documents)
            yield pa.RecordBatch.from_pydict(found)

    judged = stored(lines.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                    .mapInArrow(judge, schema), "judged-lines")
    edge = judged.where("open")
    holders = edge.select("high", "low", "doc").distinct()
    settled = (holders.groupBy("high", "low").agg(F.count("*").alias("holders"), F.max("doc").alias("largest"))
               .where(F.col("holders") >= least_documents))
    # At most two keys of each partition are open, so their totals fit every task.
    crossing = edge.join(F.broadcast(settled), ["high", "low"]).where("doc != largest")
    columns = ["doc", "text_hash", "position"]
    return judged.where("not open").select(*columns).unionAll(crossing.select(*columns))


def keep_bitmaps(docs: DataFrame, least_length: int = 20, least_documents: int = 3) -> DataFrame:
    """(doc, text_hash, keep, n_dropped) for each document that loses lines.

    ``keep`` is a compressed bitmap with a bit for each line, 1 where the line
    stays; lines beyond its end stay too.
    """
    @F.pandas_udf("binary")
    def pack(positions: pd.Series) -> pd.Series:
        return positions.map(bitmap)

    drops = dropped_lines(docs, least_length, least_documents)
    return (drops.groupBy("doc", "text_hash").agg(F.collect_set("position").alias("positions"))
            .select("doc", "text_hash", pack("positions").alias("keep"),
                    F.size("positions").cast("bigint").alias("n_dropped")))


def bitmap(dropped: np.ndarray) -> bytes:
    keep = np.ones((max(dropped) // 8 + 1) * 8, np.uint8)
    keep[np.asarray(dropped)] = 0
    return zlib.compress(np.packbits(keep).tobytes(), 1)


def dropped_positions(keep: bytes) -> set[int]:
    flags = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    return set(np.flatnonzero(flags == 0).tolist())


def drop_repeated_lines(docs: DataFrame, least_length: int = 20, least_documents: int = 3) -> DataFrame:
    """``docs`` without the dropped lines in ``text``; a null text without drops stays null.

    Adds ``n_lines`` (before dropping) and ``n_dropped``, replacing columns of
    those names. All other columns and all rows stay.
    """
    @F.pandas_udf("string")
    def cut(text: pd.Series, keep: pd.Series) -> pd.Series:
        def kept(value, bits):
            if bits is None:
                return None
            gone = dropped_positions(bits)
            return "\n".join(x for i, x in enumerate(value.split("\n")) if i not in gone)
        return pd.Series([kept(*pair) for pair in zip(text, keep)], dtype=object)

    def breaks(text):
        return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))

    bits = keep_bitmaps(docs, least_length, least_documents).select(
        F.col("doc").alias("__doc"), F.col("text_hash").alias("__text_hash"), F.col("keep").alias("__keep"),
        F.col("n_dropped").alias("__lost"))
    rows = docs.withColumns({"__d": F.coalesce("doc_id", F.lit(NO_ID)), "__t": F.xxhash64("text")})
    found = rows.join(bits.hint("shuffle_hash"), F.expr("__d = __doc and __t = __text_hash"), "left")
    # Only texts that lose lines are handed to Python.
    marked = found.withColumn("__cut", cut(F.when(F.col("__keep").isNotNull(), F.col("text")), "__keep"))
    n_lines = F.coalesce(breaks(F.col("text")), F.lit(0)) + 1
    return marked.withColumns({
        "n_lines": n_lines.cast("bigint"), "n_dropped": F.coalesce("__lost", F.lit(0).cast("bigint")),
        "text": F.coalesce("__cut", "text"),
    }).drop("__d", "__t", "__doc", "__text_hash", "__keep", "__lost", "__cut")
