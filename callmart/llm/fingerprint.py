"""SimHash fingerprints of texts over word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

SEED = 42
LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """XXH64 of every run of `width` words, repeats included.

    A-Z are lower-cased and words are joined by one space. A text with fewer
    words has one shingle, all its words; a text without words, or NULL, has
    none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends[:-1])]
    stops = ends[width - 1:] or ends[-1:]
    shingles = map(joined.__getitem__, map(slice, starts, stops))
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(stops))


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit word whose bits are set in more than half of the hashes."""
    n = len(hashes)
    if not n:
        return 0
    blocks = np.arange(0, n, 255)  # a byte lane counts up to 255 rows
    bits = 0
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & LANES, blocks)
        counts = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > n):
            bits |= 1 << (8 * int(byte) + shift)
    return bits


def simhash(text: Column | str, width: int = 3) -> Column:
    """The SimHash fingerprint of a text column as a (signed) long; texts without words have 0."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.fromiter((majority_bits(shingle_hashes(t, width)) for t in texts), np.uint64, len(texts))
            yield pd.Series(values.view(np.int64))

    return fingerprints(text)
