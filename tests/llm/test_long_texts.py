"""Very long texts are worked on in memory that stays in proportion to them, with the right results."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pytest

from lading.llm.pieces import Pieces, sample_batch
from lading.llm.repetition import covered_shares, repeat_lengths


def _peak(work):
    tracemalloc.start()
    try:
        return work(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_one_word_repeated():
    n = 200_000
    lengths, peak = _peak(lambda: repeat_lengths(np.zeros(n, np.int64), 5))
    assert lengths[:2].tolist() == [n - 1, n - 1] and lengths[-6:].tolist() == [6, 5, 0, 0, 0, 0]
    assert peak < 100 * n
    shares, peak = _peak(lambda: covered_shares(["word " * n], 20))
    assert shares.tolist() == [1.0] and peak < 60 * 5 * n


@pytest.mark.parametrize("letters", ["etaoin", "的一是不了人我在有他", "a", "😀ж"])
def test_text_without_spaces(letters):
    random.seed(3)
    pieces = Pieces(os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model", 1.0)
    text = "".join(random.choices(letters, k=150_000))
    short = ["a few words", "", "unbroken" * 5]
    seeds = np.arange(4, dtype=np.uint64)
    (ids, counts), peak = _peak(lambda: sample_batch([*short, text], seeds, pieces))
    assert pieces.decode(ids[-counts[-1]:].tolist()) == text and peak < 1000 * len(text)
    # What else is in the slice does not change a text's draws.
    alone = [sample_batch([t], seeds[i:i + 1], pieces)[0].tolist() for i, t in enumerate([*short, text])]
    assert ids.tolist() == [i for row in alone for i in row]
