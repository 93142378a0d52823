"""Sample segmentations of text into SentencePiece pieces, and decode them.

The pieces of a vocabulary that occur in a word form a lattice: its nodes are
places in the word, its arcs the pieces. A piece's weight falls with its rank
in the vocabulary, as word frequencies do. Forward filtering sums the weight
of all paths to each place; backward sampling then draws a path from the end,
each piece in proportion to the weight of the paths through it. So every
segmentation is drawn with its exact share of the weight, and ``sharpness``
moves between near-even draws (0) and always the best path (large values).

Draws come from a counter-based generator seeded by the row key, so a document
gets the same ids in every run, however the table is partitioned.

Pieces do not cross a space, so words are independent, and the lattices of all
distinct words of a slice are filtered together in numpy. Characters that the
vocabulary lacks are written as UTF-8 bytes, which keeps decoding lossless for
any text. A null text counts as empty and has no ids. A null row key is a key
of its own; rows that repeat a key and a text get equal ids.
"""

from __future__ import annotations

import bisect
import math
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame

from lading.llm.batches import map_slices, texts

#: How SentencePiece writes a space, and what stands for that sign where a text has it.
SPACE, LITERAL = "▁", "\ud800"
#: Text bytes whose lattices are held at once; each takes about a hundred times as much memory.
LATTICE_BYTES = 1 << 19
#: Words are worked on together place by place; with fewer of them left than this, one after the other is faster.
FEW_WORDS = 16
#: Random numbers made at once for a single word.
DRAWS = 64


class Pieces:
    """Piece texts, weights and byte pieces of a SentencePiece model."""

    def __init__(self, model_path: str, sharpness: float):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.automaton = ahocorasick.Automaton()
        self.lengths = np.zeros(len(model), np.int64)
        self.log_weights = np.zeros(len(model))
        self.decoded, self.byte_ids, rank = [b""] * len(model), np.zeros(256, np.int32), 0
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.decoded[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or SPACE in piece[1:]):
                rank += 1
                self.automaton.add_word(piece, i)
                self.lengths[i] = len(piece)
                self.log_weights[i] = -sharpness * np.log(rank)
                self.decoded[i] = piece.replace(SPACE, " ").encode()
        self.automaton.make_automaton()
        #: A character written as bytes weighs less than any piece.
        self.fallback = -sharpness * np.log(rank + 1) * 2

    def decode(self, ids) -> str:
        return b"".join([self.decoded[i] for i in ids])[1:].decode()


def uniform(seeds: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) that depend on seed and counter alone (the SplitMix64 finaliser)."""
    x = seeds + (counters.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def lattice(joined: str, starts: np.ndarray, pieces: Pieces):
    """Arcs of all words in ``joined`` sorted by end, with their chance at that end.

    Returns the arcs' start places, piece ids (negative for a character to be
    written as bytes), and a rising array of end place + cumulative chance.
    """
    n = len(joined)
    pairs = np.fromiter(chain.from_iterable(pieces.automaton.iter(joined)), np.int64).reshape(-1, 2)
    end, piece = pairs[:, 0] + 1, pairs[:, 1]
    start = end - pieces.lengths[piece]
    missing = np.ones(n, bool)
    missing[start[pieces.lengths[piece] == 1]] = False
    missing = np.flatnonzero(missing)
    weight = np.concatenate((pieces.log_weights[piece], np.full(len(missing), pieces.fallback)))
    start, end = np.concatenate((start, missing)), np.concatenate((end, missing + 1))
    piece = np.concatenate((piece, -1 - missing))
    order = np.argsort(end, kind="stable")
    start, end, piece, weight = start[order], end[order], piece[order], weight[order]

    # Every place but 0 ends an arc: arcs of place p are first[p-1]:first[p].
    first = np.searchsorted(end, np.arange(1, n + 2))
    depth = np.arange(1, n + 1) - starts[np.searchsorted(starts, np.arange(n), side="right") - 1]
    by_depth = np.argsort(depth, kind="stable")
    bounds = np.searchsorted(depth[by_depth], np.arange(1, depth.max() + 2)) if n else np.zeros(1, int)
    del depth
    # The place where a word starts also ends the word before; paths start there at weight 1.
    total, word_start = np.zeros(n + 1), np.zeros(n + 1, bool)
    word_start[starts] = True
    few = int(np.argmax(np.append(np.diff(bounds), 0) < FEW_WORDS))
    for low, high in zip(bounds[:few], bounds[1:few + 1]):
        places = by_depth[low:high]
        counts = first[places + 1] - first[places]
        heads = np.cumsum(counts) - counts
        arcs = np.arange(counts.sum()) + np.repeat(first[places] - heads, counts)
        paths = np.where(word_start[start[arcs]], 0.0, total[start[arcs]]) + weight[arcs]
        most = np.maximum.reduceat(paths, heads)
        total[places + 1] = most + np.log(np.add.reduceat(np.exp(paths - np.repeat(most, counts)), heads))
    filter_singly(np.sort(by_depth[bounds[few]:]), first, start, weight, word_start, total)
    if n:
        weight += np.where(word_start[start], 0.0, total[start])
        weight -= total[end]
        share = np.exp(weight, out=weight)
        running = np.cumsum(share)
        counts = np.diff(first)
        running -= np.repeat(running[first[:-1]] - share[first[:-1]], counts)
        running /= np.repeat(running[first[1:] - 1], counts)
        np.minimum(running, 1.0, out=running)
        running += end
        return start, piece, running
    return start, piece, np.empty(0)


def filter_singly(places: np.ndarray, first, start, weight, word_start, total) -> None:
    """Sum the weight of all paths to each of ``places``, which are in text order, into ``total``."""
    sums, exp, log = memoryview(total), math.exp, math.log
    begin, weights, is_start = memoryview(start), memoryview(weight), memoryview(word_start)
    for place, low, high in zip(places.tolist(), first[places].tolist(), first[places + 1].tolist()):
        paths = [weights[arc] if is_start[begin[arc]] else sums[begin[arc]] + weights[arc] for arc in range(low, high)]
        most = max(paths)
        sums[place + 1] = most + log(sum([exp(path - most) for path in paths]))


def draw_singly(seed: int, counter: int, at: int, word_start: int, start, piece, reach) -> list[int]:
    """Draw one word's pieces from place ``at`` back to the word's start; draws are numbered from ``counter`` on."""
    found: list[int] = []
    while at > word_start:
        if len(found) % DRAWS == 0:
            chances = uniform(np.uint64(seed), np.arange(counter + len(found), counter + len(found) + DRAWS)).tolist()
        arc = bisect.bisect_right(reach, at + chances[len(found) % DRAWS])
        found.append(piece[arc])
        at = start[arc]
    return found


def sample_batch(rows: list[str], seeds: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Sampled ids of all rows in one array, and the number of ids of each row."""
    numbers: dict[str, int] = {}
    split = [t.replace(SPACE, LITERAL).split(" ") if t else [] for t in rows]
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for ws in split for w in ws), np.int64)
    counts = np.fromiter(map(len, split), np.int64, len(split))
    if not len(words):
        return np.empty(0, np.int32), np.zeros(len(rows), np.int64)
    joined = SPACE + SPACE.join(numbers)
    sizes = np.fromiter(map(len, numbers), np.int64, len(numbers)) + 1
    ends = np.cumsum(sizes)
    start, piece, reach = lattice(joined, ends - sizes, pieces)

    row_seeds = np.repeat(seeds, counts)
    order = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    live, at, drawn, lengths = np.arange(len(words)), ends[words], [], np.zeros(len(words), np.int64)
    while len(live) >= FEW_WORDS:
        # The first draws of a word and its further ones never share a counter.
        chance = uniform(row_seeds[live], (order[live] << 24) + lengths[live])
        arc = np.searchsorted(reach, at + chance, side="right")
        drawn.append((live, piece[arc]))
        lengths[live] += 1
        at = start[arc]
        going = at > (ends - sizes)[words[live]]
        live, at = live[going], at[going]
    tails, views = [], [memoryview(a) for a in (start, piece, reach)]
    for word, place in zip(live.tolist(), at.tolist()):
        done, begin = int(lengths[word]), int((ends - sizes)[words[word]])
        tails.append((word, done, draw_singly(row_seeds[word], (int(order[word]) << 24) + done, place, begin, *views)))
        lengths[word] += len(tails[-1][2])
    last, ids = np.cumsum(lengths) - 1, np.empty(int(lengths.sum()), np.int64)
    for word, done, found in tails:
        ids[last[word] - done - len(found) + 1:last[word] - done + 1] = found[::-1]
    for step, (word, found) in enumerate(drawn):
        ids[last[word] - step] = found
    owner = np.repeat(np.repeat(np.arange(len(rows)), counts), lengths)
    return written_as_bytes(ids, owner, joined, pieces, len(rows))


def written_as_bytes(ids, owner, joined: str, pieces: Pieces, n_rows: int):
    """Replace the marks of characters that the vocabulary lacks by byte pieces."""
    marks = np.flatnonzero(ids < 0)
    codes = [(SPACE if joined[p] == LITERAL else joined[p]).encode() for p in (-1 - ids[marks]).tolist()]
    width = np.ones(len(ids), np.int64)
    width[marks] = np.fromiter(map(len, codes), np.int64, len(codes))
    out, places = np.repeat(ids, width), np.cumsum(width) - width
    held = np.frombuffer(b"".join(codes), np.uint8)
    shift = np.arange(len(held)) - np.repeat(np.cumsum(width[marks]) - width[marks], width[marks])
    out[np.repeat(places[marks], width[marks]) + shift] = pieces.byte_ids[held]
    return out.astype(np.int32), np.bincount(np.repeat(owner, width), minlength=n_rows)


def sample_pieces(docs: DataFrame, model_path: str, sharpness: float = 1.0, seed: int = 0) -> DataFrame:
    """``doc_id``, sampled ``token_ids``, ``n_tokens`` and whether they decode to the text.

    ``doc_id`` and ``seed`` fix the draws of a document.
    """
    def make():
        pieces = Pieces(model_path, sharpness)

        def sample(batch):
            rows, keys = texts(batch), batch.column("doc_id").to_pylist()
            seeds = np.array([xxhash.xxh64_intdigest(str(k), seed) for k in keys], np.uint64)
            ids, counts = sample_batch(rows, seeds, pieces)
            ends = np.concatenate(([0], np.cumsum(counts)))
            plain = ids.tolist()
            same = [pieces.decode(plain[a:b]) == t for t, a, b in zip(rows, ends[:-1].tolist(), ends[1:].tolist())]
            return {"doc_id": batch.column("doc_id"), "n_tokens": counts, "lossless": same,
                    "token_ids": pa.ListArray.from_arrays(ends.astype(np.int32), ids)}
        return sample

    return map_slices(docs.select("doc_id", "text"), make,
                      "doc_id bigint, n_tokens bigint, lossless boolean, token_ids array<int>", LATTICE_BYTES)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, text) from rows with ``token_ids``; a null list gives a null text."""
    def decode(batches):
        pieces = Pieces(model_path, 1.0)
        for batch in batches:
            rows = batch.column("token_ids").to_pylist()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "text": pa.array([None if r is None else pieces.decode(r) for r in rows], pa.string())})

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id bigint, text string")
