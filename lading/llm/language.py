"""Name the language of a text by the dictionary that compresses it best.

For each language, passages of its training texts form a zstandard
raw-content dictionary. A text is compressed with every dictionary, in
windows short enough that the dictionary, not the text itself, decides the
size. The smallest total names the language. The score is the saving over the
second smallest, as a share of it; a text whose score stays under a margin is
too close to call and is rejected, as is one that no language fits.

Letters are lower-cased, and ASCII digits, marks and control characters are
left out, so that neither capitals nor noise hide the language. A null text
and a text without letters are ``und`` with score 0, as is any text if there
are no training rows. Repeated rows each get their own result, and a null
``doc_id`` passes through.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.llm.samples import held_out, labelled_passages

UNDETERMINED = "und"
#: Bytes compressed at once.
WINDOW = 1024
#: Smaller windows, tried in turn when two languages tie.
FINER = (256, 64)
REMOVED = bytes(c for c in range(0x21, 0x7F) if not chr(c).isalpha())
BLANKS = bytes(0x20 if c <= 0x20 else c for c in range(256))


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def plain(text: str) -> bytes:
    return text.lower().encode().translate(BLANKS, REMOVED)


def train_dictionaries(docs: DataFrame, texts_per_language: int = 300, passage: int = 300) -> dict[str, bytes]:
    """Dictionary content for each language, from rows with a ``lang`` that are not held out.

    At most ``texts_per_language`` passages of ``passage`` characters are taken.
    """
    rows = labelled_passages(docs, docs.select("doc_id", "lang"), "lang", texts_per_language, passage).collect()
    found: dict[str, list[bytes]] = {}
    for row in rows:
        if has_letter(row["text"]):
            found.setdefault(row["lang"], []).append(plain(row["text"]))
    return {lang: b" ".join(parts) for lang, parts in found.items()}


class Classifier:
    """Compressors of all languages."""

    def __init__(self, dictionaries: dict[str, bytes], margin: float = 0.002, level: int = 12):
        self.margin = margin
        self.compressors = {}
        for lang, content in sorted(dictionaries.items()):
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=level)
            self.compressors[lang] = zstandard.ZstdCompressor(level=level, dict_data=data, write_content_size=False)

    def classify(self, text: str) -> tuple[str, float, bool]:
        """The language, its lead over the next one from 0 to 1, and whether it is rejected.

        Sizes are whole bytes, so short texts can tie. A tie is settled by
        smaller windows, for which the dictionary counts more; a text that
        ties there too is rejected.
        """
        if not self.compressors or not has_letter(text):
            return UNDETERMINED, 0.0, True
        raw = plain(text)
        for width in (WINDOW, *FINER):
            windows = [raw[i:i + width] for i in range(0, len(raw), width)]
            sizes = sorted((sum(len(c.compress(w)) for w in windows), lang) for lang, c in self.compressors.items())
            (best, lang), second = sizes[0], sizes[min(1, len(sizes) - 1)][0]
            if best < second:
                break
        lead = 1 - best / second if len(sizes) > 1 else 1.0
        return lang, lead, lead < self.margin


def identify(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = 0.002) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``; its columns of those names are replaced."""
    result = "lang_pred string, score double, rejected boolean"

    @F.pandas_udf(result)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(dictionaries, margin)
        for batch in batches:
            found = [classifier.classify(t or "") for t in batch]
            yield pd.DataFrame(found, columns=["lang_pred", "score", "rejected"])

    named = docs.withColumn("__found", predict("text"))
    return named.withColumns({c: F.col("__found")[c] for c in ("lang_pred", "score", "rejected")}).drop("__found")


def language_report(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    found = identify(docs.select("doc_id", "text"), train_dictionaries(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
