"""Quality rules for text, led by how much of a text repeats itself.

The repetition rules sort the suffixes of each text. Over its words, the
longest common prefix of neighbouring suffixes gives, for every position, the
longest passage starting there that occurs elsewhere in the text too; a text
fails if its longest repeat is too long. Over its characters, suffixes that
agree in their first characters mark repeated passages wherever they start and
end, also inside long unspaced strings; a text fails if they cover too much.

Many texts are sorted together: words of different texts never compare equal,
so no repeat crosses a text. Sorting goes by prefix doubling, and only
suffixes that still tie take part in the next round.

A null or blank text has no words and fails the length rule. Repeated rows
each get their own row, and a null ``doc_id`` passes through.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from lading.llm.batches import map_slices, texts

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"


def repeat_lengths(words: np.ndarray, shortest: int) -> np.ndarray:
    """For each position the length of the longest passage there that occurs again.

    ``words`` holds numbers that are equal for equal words of one text and
    differ between texts. Lengths under ``shortest`` may be given as 0.
    """
    n = len(words)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    order = np.argsort(words, kind="stable")
    ranks = np.empty(n + 1, np.int64)
    ranks[order] = first_of_run(words[order])
    ranks[n] = n
    width = 1
    tied = tied_positions(ranks, order)
    del order
    kept = None
    while len(tied):
        if kept is None and 2 * width > shortest:
            kept, kept_width = np.sort(tied), width  # their first `width` words occur elsewhere, and width <= shortest
        old = ranks[tied]
        key = old * (n + 1) + ranks[np.minimum(tied + width, n)]
        by_key = np.argsort(key, kind="stable")
        tied, old, key = tied[by_key], old[by_key], key[by_key]
        ranks[tied] = old + first_of_run(key) - first_of_run(old)
        width *= 2
        tied = tied_positions(ranks, tied)
    if kept is None:
        return longest
    # What follows a common prefix has the rest of that prefix in common, so in text order each
    # prefix goes on where the last one ended: no word is compared more than about twice.
    before = np.empty_like(kept)
    by_rank = np.argsort(ranks[kept])
    before[by_rank[1:]] = kept[by_rank[:-1]]
    before[by_rank[0]] = -1
    del ranks, by_rank
    text, common, last, length = memoryview(words), np.zeros(len(kept), np.int64), -1, 0
    for place, (here, there) in enumerate(zip(memoryview(kept), memoryview(before))):
        length -= here - last
        last = here
        if length < kept_width:
            length = 0
        if there < 0:
            length = 0
            continue
        end = n - max(here, there)
        while length < end and text[here + length] == text[there + length]:
            length += 1
        common[place] = length
    longest[kept] = common
    paired = before >= 0
    np.maximum.at(longest, before[paired], common[paired])
    longest[longest < shortest] = 0
    return longest


def recurring(symbols: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` symbols from each position on occur again in the same text.

    ``symbols`` holds the texts one after another, ``counts`` their lengths.
    Suffixes are sorted by as many symbols as fit one number; only those that
    tie are then sorted by the symbols after them.
    """
    n = len(symbols)
    found = np.zeros(n, bool)
    if n == 0:
        return found
    used = np.zeros(int(symbols.max()) + 1, bool)
    used[symbols] = True
    codes = (np.cumsum(used) - 1).astype(np.uint32)[symbols]
    bits = max(1, int(codes.max()).bit_length())
    first = width = max(1, min(length, (63 - len(counts).bit_length()) // bits))
    key = np.repeat(np.arange(len(counts)), counts)
    for shift in range(width):
        key <<= bits
        key[:max(0, n - shift)] |= codes[shift:]
    del codes
    order = np.argsort(key)
    key = first_of_run(key[order])
    ranks = np.empty(n, np.int64)
    ranks[order] = key
    del key
    inside, ends = np.ones(n, bool), np.cumsum(counts)
    for rest in range(1, length):
        inside[ends[counts >= rest] - rest] = False
    tied = order[inside[order]]
    del order
    own = ranks[tied]
    while width < length and len(tied):
        again = shared(own)
        tied, own = tied[again], own[again]
        step = min(first, length - width)
        width += step
        key = own * n + ranks[tied + width - first]
        by_key = np.argsort(key)
        tied, own = tied[by_key], first_of_run(key[by_key])
    found[tied[shared(own)]] = True
    return found


def first_of_run(values: np.ndarray) -> np.ndarray:
    """For each place in a sorted array the first place with the same value."""
    places = np.arange(len(values))
    places[1:][values[1:] == values[:-1]] = 0
    return np.maximum.accumulate(places, out=places)


def tied_positions(ranks: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Those of the sorted ``suffixes`` whose rank another one shares."""
    return suffixes[shared(ranks[suffixes])]


def shared(values: np.ndarray) -> np.ndarray:
    """Whether each value of a sorted array occurs there more than once."""
    found = np.zeros(len(values), bool)
    found[1:] = values[1:] == values[:-1]
    found[:-1] |= found[1:]
    return found


def covered(lengths: np.ndarray) -> np.ndarray:
    """Whether each position lies in a passage of the given lengths."""
    places = np.arange(len(lengths))
    reach = places + lengths
    reach[lengths <= 0] = 0
    return np.maximum.accumulate(reach, out=reach) > places


def per_text(values: np.ndarray, starts: np.ndarray, counts: np.ndarray, how: np.ufunc) -> np.ndarray:
    """Reduce the values of each text; a text without words gives 0."""
    out = np.zeros(len(counts), np.int64)
    some = counts > 0
    if some.any():
        out[some] = how.reduceat(values.astype(np.int64), starts[some])
    return out


def covered_shares(rows: list[str], length: int) -> np.ndarray:
    """The part of each text that lies in repeated passages of ``length`` characters or more."""
    counts = np.fromiter(map(len, rows), np.int64, len(rows))
    symbols = np.frombuffer("".join(rows).encode("utf-32-le"), np.uint32)
    inside = covered(np.where(recurring(symbols, counts, length), length, 0))
    return per_text(inside, np.cumsum(counts) - counts, counts, np.add) / np.maximum(counts, 1)


def quality(docs: DataFrame, window: int = 5, passage: int = 10, characters: int = 20,
            most_covered: float = 0.5, longest_repeat: int = 60, fewest_words: int = 10) -> DataFrame:
    """Word, symbol and repetition figures of every document and whether it passes.

    ``n_repeat_words`` counts words in ``window``-word runs that occur twice or
    more. ``base_failed`` marks fewer than ``fewest_words`` words or over 20%
    such words. ``covered_share`` is the part of the text, with white space
    narrowed to single spaces, in passages of ``characters`` characters or more
    that occur twice or more. Set phrases alone cover up to about 0.45 of
    ordinary prose such as licences. ``longest_repeat`` is the longest repeated
    passage of ``passage`` words or more. A document is ``kept`` if it passes
    the base rule and neither figure exceeds its limit.
    """
    def make():
        def measure(batch):
            rows = texts(batch)
            raw = [t.encode() for t in rows]
            numbers: dict[bytes, int] = {}
            split = [b.split() for b in raw]
            counts = np.fromiter(map(len, split), np.int64, len(split))
            starts = np.cumsum(counts) - counts
            ids = np.fromiter((numbers.setdefault(w, len(numbers)) for ws in split for w in ws),
                              np.int64, int(counts.sum()))
            ids += np.repeat(np.arange(len(split)), counts) * (len(numbers) + 1)
            lengths = repeat_lengths(ids, window)
            repeated = per_text(covered(lengths), starts, counts, np.add)
            long = np.where(lengths >= passage, lengths, 0)
            longest = per_text(long, starts, counts, np.maximum)
            share = covered_shares([b" ".join(ws).decode() for ws in split], characters)
            failed = (counts < fewest_words) | (100 * repeated > 20 * counts)
            lines = [[x for x in t.split("\n") if x.strip(SPACE.decode())] for t in rows]
            return {
                "doc_id": batch.column("doc_id"), "n_words": counts,
                "word_chars": [len(t) - len(b) + len(b.translate(None, SPACE)) for t, b in zip(rows, raw)],
                "n_symbols": [len(b) - len(b.translate(None, SYMBOLS)) for b in raw],
                "n_dup_lines": [len(x) - len(set(x)) for x in lines],
                "n_repeat_words": repeated, "base_failed": failed,
                "kept": ~failed & (share <= most_covered) & (longest <= longest_repeat),
                "covered_share": share, "longest_repeat": longest}
        return measure

    return map_slices(docs.select("doc_id", "text"), make,
                      "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
                      "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, "
                      "covered_share double, longest_repeat bigint")
