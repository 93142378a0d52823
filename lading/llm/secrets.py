"""Find secrets in text: fixed patterns, and credential values that are hard to guess.

The patterns find assignments to credential names, cloud access keys and
long hexadecimal runs. Beyond them, any value that follows a credential name
is priced by a password guess-cost model: dynamic programming over the value
finds the cheapest segmentation into known words, dates, repeats, keyboard
walks and brute-force characters. A costly value is reported as kind
``guess``; a cheap one ("changeme", "password: wrong") is prose or a
placeholder.

A null text counts as empty and has no spans. Repeated rows each get their
own row, and a null ``doc_id`` passes through.
"""

from __future__ import annotations

import hashlib
import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.llm.batches import map_slices, texts
from lading.session import stored

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A credential name and a separator.
NAMED = (r"""(?:pass(?:word|wd|phrase|code|)|pwd|secret|token|api[_-]?key|credentials?|private[_-]?key)"""
         r"""["']?[\x20\t]*[:=]+[\x20\t]*["']?""")
#: A value up to white space, a quote or a bracket.
VALUE = r"""([^\s"'<>()\[\]{}]{6,})"""
CONTEXT = re.compile(NAMED + VALUE, re.IGNORECASE | re.ASCII)

KINDS = ["assign", "access", "hex", "guess"]
KEY_ROWS = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm"]
#: Pairs of neighbouring keys, in either direction.
NEIGHBOURS = {pair for row in KEY_ROWS for a, b in zip(row, row[1:]) for pair in (a + b, b + a)}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0?[1-9]|1[0-2])[-/.]?(?:0?[1-9]|[12]\d|3[01]))?"
                  r"|(?:0?[1-9]|[12]\d|3[01])[-/.]?(?:0?[1-9]|1[0-2])[-/.]?(?:19|20)\d\d", re.ASCII)

#: log10 of the guesses for one character tried by brute force, for a year and for a full date.
CHARACTER, YEAR, FULL_DATE = 1.0, math.log10(200), math.log10(200 * 365)
#: log10 of the factor that each further segment adds, since their order must be guessed too.
SEGMENT = math.log10(2)
LONGEST_WORD, LONGEST_UNIT = 24, 8


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """log10 of the guesses that find ``value``, by its cheapest segmentation.

    ``ranks`` gives the rank of each known word, 1 for the most frequent.
    """
    low, n = value.lower(), len(value)
    if len(low) != n:
        low = value
    best = [0.0] * (n + 1)
    dates: dict[int, list[tuple[int, float]]] = {}
    for start in range(n):
        if low[start].isdigit() and (m := DATE.match(low, start)):
            cost = YEAR if m.end() - start == 4 else FULL_DATE
            dates.setdefault(m.end(), []).append((start, cost))
    repeats, walk = [0] * (LONGEST_UNIT + 1), 1
    for end in range(1, n + 1):
        cost = best[end - 1] + CHARACTER
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            if rank := ranks.get(low[start:end]):
                capitals = SEGMENT if value[start:end] != low[start:end] else 0.0
                cost = min(cost, best[start] + math.log10(rank) + capitals + SEGMENT)
        for start, price in dates.get(end, ()):
            cost = min(cost, best[start] + price + SEGMENT)
        for unit in range(1, min(LONGEST_UNIT, end - 1) + 1):
            repeats[unit] = repeats[unit] + 1 if low[end - 1] == low[end - 1 - unit] else 0
            if repeats[unit] >= max(unit, 2):
                start = end - repeats[unit] - unit
                price = unit * CHARACTER + math.log10((end - start) / unit)
                cost = min(cost, best[start] + price + SEGMENT)
        walk = walk + 1 if low[end - 2:end] in NEIGHBOURS else 1
        if walk >= 3:
            cost = min(cost, best[end - walk] + math.log10(len(NEIGHBOURS) * walk) + SEGMENT)
        best[end] = cost
    return best[n]


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the pattern matches, kinds numbered as in ``KINDS``, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m.group(2)) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def priced_values(text: str, ranks: dict[str, int]) -> list[tuple[int, int, float]]:
    """(start, end, log10 of guesses) of every value of six characters or more after a credential name."""
    found = []
    for m in CONTEXT.finditer(text):
        value = m.group(1).rstrip(".,;:!?")
        if len(value) >= 6:
            found.append((m.start(1), m.start(1) + len(value), guess_cost(value, ranks)))
    return found


def word_ranks(docs: DataFrame, size: int = 20_000) -> dict[str, int]:
    """Rank by frequency of the ``size`` most frequent words of three letters a-z or more.

    Values after a credential name are not counted, and a word must occur in
    two different texts, so that neither a credential nor the copies of its
    document make it a known word. Counts cover all documents; only the ranked
    words, at most ``size``, reach the driver. Ties go by the word itself.
    """
    # All names start with one of five letters; looking for those first is much faster. An outer explode
    # keeps the optimizer from adding a filter that would compute the words of each text again.
    prose = F.regexp_replace(F.lower("text"), f"(?=[acpst])({NAMED}){VALUE}", "$1 ")
    hashed = docs.select(F.xxhash64("text").alias("text_hash"), F.split(prose, "[^a-z]+").alias("words"))
    words = hashed.select("text_hash", F.explode_outer("words").alias("word"))
    counts = stored(words.where(F.length("word").between(3, LONGEST_WORD)).groupBy("word")
                    .agg(F.count("*").alias("count"), F.min("text_hash").alias("first"), F.max("text_hash").alias("last"))
                    .where("first < last").select("word", "count"), "word-counts")
    # Every partition would send its own first words. A histogram of the counts, by eighths of a power of two,
    # shows from which count on there are enough, and only words from there on are ranked.
    level = F.floor(F.log2("count") * 8)
    enough, least = 0, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        enough, least = enough + row["count"], row["level"]
        if enough >= size:
            break
    top = counts.where(level >= least).orderBy(F.desc("count"), "word").limit(size).collect()
    return {row["word"]: rank for rank, row in enumerate(top, 1)}


def find_secrets(docs: DataFrame, ranks: dict[str, int], least: float = 8.0) -> DataFrame:
    """One row per document with its secret spans ``(start, kind, end)``.

    Positions are code points, ends exclusive. ``base`` holds the pattern
    matches. ``guessed`` holds the credential values outside them that cost
    10**least guesses or more, and ``hardest`` is log10 of the guesses for the
    costliest credential value anywhere, null if there is none.
    """
    def make():
        def scan(batch):
            out = {"doc_id": batch.column("doc_id"), "base": [], "guessed": [], "hardest": []}
            for text in texts(batch):
                base, priced = base_spans(text), priced_values(text, ranks)
                guessed = [(start, 3, end) for start, end, cost in priced if cost >= least
                           and not any(s <= start and end <= e for s, _, e in base)]
                for name, spans in (("base", base), ("guessed", guessed)):
                    out[name].append([{"start": s, "kind": KINDS[k], "end": e} for s, k, e in spans])
                out["hardest"].append(max((cost for _, _, cost in priced), default=None))
            return out
        return scan

    span = "array<struct<start: bigint, kind: string, end: bigint>>"
    return map_slices(docs.select("doc_id", "text"), make,
                      f"doc_id bigint, base {span}, guessed {span}, hardest double")


def span_text(spans) -> F.Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts by pattern, a digest of the pattern spans and all spans, for every document."""
    found = find_secrets(docs, word_ranks(docs))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")
    order = {kind: i for i, kind in enumerate(KINDS)}
    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    keyed = F.transform(F.concat("base", "guessed"), lambda s: F.struct(
        s["start"].alias("start"), rank[s["kind"]].alias("order"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
        span_text(F.array_sort(keyed)).alias("spans"),
        F.size("guessed").cast("bigint").alias("n_guessed"), F.col("hardest").alias("log10_guesses"))
