"""Score text for toxicity by how well toxic and ordinary text compress it.

Two zstandard dictionaries are trained on labelled passages. Both list the
words common to all text. The toxic one adds the words and word beginnings
that toxic text owns, the ordinary one as many bytes of ordinary words, so that
the common part lies at the same distance in both. To be owned, a string must
be clearly more common in toxic passages than any string is in a group of
ordinary passages against the rest: that much comes about by chance. An
occurrence between the same neighbours as before does not count again, so
copies of a document count once.

A text is cut into windows of a few words, each compressed with both
dictionaries. What the toxic one saves is evidence from ``LEAST_SAVED`` bytes
on. The strongest run of windows counts, be it one paragraph of a long
text or all of it: the sum of its evidence less a small toll for each window.
The logarithm of the number of windows is taken off, as longer texts have
stronger runs by chance. A logistic curve fitted on the training passages turns
the rest into a score.

A null, empty or wordless text has no evidence and gets the score of such
texts. Without labelled rows of both classes every score is 0. Repeated rows
each get their own score, and a null ``doc_id`` passes through.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.llm.batches import map_slices, texts
from lading.llm.samples import held_out, labelled_passages

#: ASCII that is neither letter nor blank is taken out, and blanks become spaces.
REMOVED = bytes(c for c in range(0x21, 0x7F) if not chr(c).isalpha())
BLANKS = bytes(0x20 if c <= 0x20 else c for c in range(256))
#: Words in a window, the bytes that a window must save to count, and the toll of a window in a run.
WINDOW, LEAST_SAVED, TOLL = 8, 3, 0.2
#: Runs known to both dictionaries, put around a window. zstandard stores a block as it is unless it saves a few
#: bytes, which the lead ensures, and it looks for no matches in a block's last bytes, which are the tail's.
LEAD, TAIL = bytes(range(33, 57)), bytes(range(1, 18))
#: Lengths in characters of the word beginnings that a class may own.
BEGINNINGS = range(4, 9)


def words(text: str) -> list[bytes]:
    return text.lower().encode().translate(BLANKS, REMOVED).split()


def strings(word: bytes) -> list[bytes]:
    """The word between blanks, and its beginnings after a blank."""
    text = word.decode()
    return [b" " + word + b" ", *[b" " + text[:n].encode() for n in BEGINNINGS if n < len(text)]]


def strings_by_text(passages: list[str]) -> list[set[bytes]]:
    """For each passage its strings, of words that stand between new neighbours."""
    seen, known, found = defaultdict(set), {}, []
    for text in passages:
        ws, own = words(text), set()
        for before, word, after in zip([b"", *ws], ws, [*ws[1:], b""]):
            if (before, after) not in seen[word]:
                seen[word].add((before, after))
                own.add(word)
        for word in own:
            if word not in known:
                known[word] = strings(word)
        found.append({s for word in own for s in known[word]})
    return found


def leading(here: Counter, n_here: int, there: Counter, n_there: int) -> dict[bytes, float]:
    """Strings at least four times as common here as there, with their share of the passages here."""
    return {s: count / n_here for s, count in here.items()
            if count >= 5 and count / n_here >= 4 * (there[s] + 0.5) / n_there}


def owned_strings(toxic: list[set[bytes]], ordinary: list[set[bytes]]) -> list[bytes]:
    """Strings that toxic passages own, without those that begin another one."""
    count = lambda rows: Counter(s for row in rows for s in row)
    # Groups as large as the toxic class, two at least.
    n = max(2, min(8, round(len(ordinary) / len(toxic))))
    groups = [ordinary[i::n] for i in range(n)]
    counts = [count(group) for group in groups]
    every = Counter()
    for counted in counts:
        every.update(counted)
    chance = 0.0
    for group, counted in zip(groups, counts):
        if 0 < len(group) < len(ordinary):
            rest = Counter(every)
            rest.subtract(counted)
            chance = max([chance, *leading(counted, len(group), rest, len(ordinary) - len(group)).values()])
    owned = leading(count(toxic), len(toxic), every, len(ordinary))
    found: list[bytes] = []
    for string in sorted((s for s, share in owned.items() if share > 1.5 * chance), reverse=True):
        if not found or not found[-1].startswith(string):
            found.append(string)
    return found


def dictionaries(rows: list[tuple[int, str]], common: int = 2500) -> tuple[bytes, bytes] | None:
    """Contents of the ordinary and the toxic dictionary from (toxic, text) rows."""
    ordinary, toxic = [strings_by_text([t for y, t in rows if y == kind]) for kind in (0, 1)]
    if not any(ordinary) or not any(toxic):
        return None
    own = owned_strings(toxic, ordinary)
    whole = Counter(s for row in ordinary for s in row if s.endswith(b" "))
    frequent = sorted(whole.keys() - set(own), key=lambda s: (-whole[s], s))[:common]
    shared, added = b"".join(s[:-1] for s in reversed(frequent)) + b" ", b"".join(own)
    return shared + shared[len(shared) - len(added):] + LEAD, shared + added + LEAD


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    """A compressor that refers to the dictionary only for six bytes or more.

    Shorter matches are syllables, which toxic and ordinary words share.
    """
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=15, chain_log=15, search_log=6, min_match=6, target_length=32,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_dict_id=False)
    data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=data)


def evidence(text: str, ordinary: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor) -> tuple[float, int]:
    """Bytes saved by the toxic dictionary in the strongest run of windows, and the number of windows."""
    ws, strongest, run, windows = words(text), 0.0, 0.0, 0
    for start in range(0, len(ws), WINDOW):
        window = LEAD + b" ".join([b"", *ws[start:start + WINDOW], b""]) + TAIL
        saved = len(ordinary.compress(window)) - len(toxic.compress(window))
        run = max(0.0, run + (saved if saved >= LEAST_SAVED else 0) - TOLL)
        strongest = max(strongest, run)
        windows += 1
    return strongest, windows


@dataclass(frozen=True)
class Model:
    """Dictionary contents and the score curve."""

    contents: tuple[bytes, bytes]
    curve: tuple[float, float] = (0.0, 0.0)

    def score(self, saved, windows):
        return 1 / (1 + np.exp(-self.curve[0] - self.curve[1] * beyond_chance(saved, windows)))


def beyond_chance(saved, windows):
    """Evidence less what the best run of so many windows has by chance."""
    return np.clip(saved - np.log(np.maximum(windows, 1)), -10, 30)


def logistic_curve(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a weighted logistic regression, lightly held to 0."""
    data, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-data @ beta))
        slope = data.T @ (weights * (y - p)) - 1e-2 * beta
        beta = beta + np.linalg.solve((data * (weights * p * (1 - p))[:, None]).T @ data + 1e-2 * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def train(docs: DataFrame, labels: DataFrame, texts_per_class: int = 2000, passage: int = 4000) -> Model | None:
    """Fit a model on at most ``texts_per_class`` passages of each class, none held out.

    A passage has at most ``passage`` characters. The score curve weighs the
    classes by their shares among all labelled rows.
    """
    labels = labels.where("toxic in (0, 1)")
    rows = [(r["toxic"], r["text"]) for r in
            labelled_passages(docs, labels, "toxic", texts_per_class, passage).collect()]
    contents = dictionaries(rows)
    if contents is None:
        return None
    pair = [compressor(c) for c in contents]
    toxic = np.array([y for y, _ in rows])
    saved, windows = np.array([evidence(t, *pair) for _, t in rows], float).T
    plain = toxic == 0
    share = {r["toxic"]: r["count"] for r in labels.where(~held_out()).groupBy("toxic").count().collect()}
    weights = np.where(plain, share[0] / plain.sum(), share[1] / (~plain).sum())
    return Model(contents, logistic_curve(beyond_chance(saved, windows), toxic, weights / weights.mean()))


def score_toxicity(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and the evidence in bytes for every document."""
    def make():
        pair = [compressor(c) for c in model.contents] if model else None

        def score(batch):
            found = [evidence(t, *pair) if pair else (0, 0) for t in texts(batch)]
            saved, windows = np.array(found, float).reshape(-1, 2).T
            return {"doc_id": batch.column("doc_id"), "saved_bytes": saved,
                    "score": model.score(saved, windows) if model else np.zeros(len(saved))}
        return score

    return map_slices(docs.select("doc_id", "text"), make, "doc_id bigint, score double, saved_bytes double")


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity score of every document, learned from labelled ones not held out."""
    found = score_toxicity(docs, train(docs, labels))
    return found.select("doc_id", held_out().alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "saved_bytes")
