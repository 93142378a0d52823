"""Encode text to token ids in flat binary files that readers can memory-map.

A token file holds the ids of many documents as unsigned integers, 16 bits
wide if the vocabulary fits and 32 otherwise, with nothing between them.
Beside it lies an offsets file of 64-bit integers: the first token of each
document and the end of the last, then the documents' ids. Files follow each
other in ascending ``doc_id`` order. A manifest lists them with the number of
tokens in all files before each, a prefix sum over their sizes, so that a
token's place in the whole corpus is known without reading other files.

A null text counts as empty and gets only the end id. A null ``doc_id`` sorts
first. Rows that repeat a ``doc_id`` are all written, ordered by text hash.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lading.llm.batches import slices, texts
from lading.session import fresh_dir

NO_ID = -(1 << 63)
#: Words whose ids a process remembers, first words of lines apart: about 100 MB.
MEMO_WORDS = 500_000


def id_type(tokenizer: Tokenizer) -> str:
    return "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


class Whole(Exception):
    """A text that must be encoded in one piece."""


class WordIds(dict):
    """Ids of words as bytes, encoded when first asked for; the first ones are remembered.

    A byte-level vocabulary encodes text piece by piece, and a new piece starts
    at a space before a word, at a line break between words, and at a mark
    after a letter or digit. So a word has the same ids wherever it stands.
    Blanks beside blanks form other pieces: they raise ``Whole``.
    """

    def __init__(self, encode: Callable[[str], bytes], lead: str, bare: WordIds | None = None):
        self.encode, self.lead, self.bare = encode, lead, self if bare is None else bare

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise Whole
        if "\n" in word:
            first, *rest = word.split("\n")
            return self.encode("\n").join([self[first], *[self.bare[w] for w in rest]])
        if word[-1] in ".," and word[-2:-1].isalnum():
            ids = self[word[:-1]] + self.bare[word[-1]]
        else:
            ids = self.encode(self.lead + word)
        if len(self) < MEMO_WORDS:
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def encoder(tokenizer_path: str) -> tuple[Callable[[str], bytes], str]:
    """A function from a text to its ids as bytes, and the integer type of those ids.

    One process keeps it, and the words it remembers, for all its tasks.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    # Names of special tokens in a text become those tokens, wherever they stand.
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    kind = id_type(tokenizer)
    code = "H" if kind == "<u2" else "I"

    def whole(text: str) -> bytes:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}{code}", *ids)

    line_break = whole("\n")
    piece = lambda text: line_break if text == "\n" else whole(text)
    first = WordIds(piece, "")
    later = WordIds(piece, " ", first)

    def encode(text: str) -> bytes:
        if any(name in text for name in special):
            return whole(text)
        words = text.split(" ")
        try:
            return first[words[0]] + b"".join(map(later.__getitem__, words[1:]))
        except Whole:
            return whole(text)

    return encode, kind


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int | None = None) -> DataFrame:
    """Write the token files of ``docs`` to ``folder`` and return their manifest.

    Its rows are ``file``, ``kind`` (integer type), ``n_docs``, ``n_tokens`` and
    ``base``, the tokens of all files before. ``folder`` is a path or URI that
    every executor reaches. A repeated task writes files under new names, and
    only those of the attempt that counted are in the manifest.
    """
    def write(batches):
        encode, kind = encoder(tokenizer_path)
        end = b"" if end_id is None else np.array([end_id], kind).tobytes()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, ends, ids = f"tokens-{uuid.uuid4().hex}", [0], []
        with store.open_output_stream(f"{root}/{name}.bin") as out:
            for batch in batches:
                for part in slices(batch):
                    for doc, text in zip(part.column("doc").to_pylist(), texts(part)):
                        data = encode(text) + end
                        out.write(data)
                        ids.append(doc)
                        ends.append(ends[-1] + len(data) // np.dtype(kind).itemsize)
        if ids:
            with store.open_output_stream(f"{root}/{name}.idx") as out:
                out.write(np.array(ends + ids, "<i8").tobytes())
            yield pa.RecordBatch.from_pydict({"file": [name], "kind": [kind],
                                              "n_docs": [len(ids)], "n_tokens": [ends[-1]]})

    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("hash"), "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = (rows.repartitionByRange(parts, "doc", "hash").sortWithinPartitions("doc", "hash")
             .mapInArrow(write, "file string, kind string, n_docs bigint, n_tokens bigint"))
    # One row for each file. They are put in order here, as a sort in Spark would run the encoding twice.
    found = sorted(files.withColumn("part", F.spark_partition_id()).collect(), key=lambda r: r["part"])
    base = np.cumsum([0, *[r["n_tokens"] for r in found]]).tolist()
    manifest = [(f"{folder}/{r['file']}", r["kind"], r["n_docs"], r["n_tokens"], b) for r, b in zip(found, base)]
    return docs.sparkSession.createDataFrame(
        manifest, "file string, kind string, n_docs bigint, n_tokens bigint, base bigint")


def open_file(uri: str) -> pa.Buffer:
    """The bytes of a file, memory-mapped where the file system is local."""
    store, path = fs.FileSystem.from_uri(uri)
    if store.type_name == "local":
        return pa.memory_map(path).read_buffer()
    with store.open_input_file(path) as source:
        return source.read_buffer()


def read_tokens(manifest: DataFrame, function: Callable[[np.ndarray], dict], schema: str) -> DataFrame:
    """Apply ``function`` to each document's ids, read from the token files.

    Returns ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and the columns of ``schema`` that ``function`` gives by name.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(open_file(row["file"] + ".bin"), row["kind"])
                index = np.frombuffer(open_file(row["file"] + ".idx"), "<i8")
                ends, docs = index[:row["n_docs"] + 1], index[row["n_docs"] + 1:]
                more = [function(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(docs, mask=docs == NO_ID), "start": row["base"] + ends[:-1],
                    "n_tokens": np.diff(ends), **{n: [m[n] for m in more] for n in names}})

    files = manifest.repartition(max(1, manifest.count()))
    return files.mapInArrow(read, f"doc_id bigint, start bigint, n_tokens bigint, {schema}")


def token_checksums(docs: DataFrame, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Write the token files of ``docs`` and return each document's place, length and CRC-32.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    folder = fresh_dir(docs.sparkSession, "tokens")
    manifest = write_tokens(docs, folder, tokenizer_path, end_id)
    return read_tokens(manifest, lambda ids: {"ids_crc32": zlib.crc32(ids.astype("<u4").tobytes())},
                       "ids_crc32 bigint")
