"""Stretches of a text that repeat with a period, such as a sentence written ten times in a row.

A run is a stretch of words with smallest period q, that is, words q apart are
equal, which no neighbouring word extends. A run of length n holds the words of
its first n - q places again q words later. These two places differ in the word
before them and in the word after them: they are a maximal pair. So the runs of
a text are its maximal pairs whose distance is short for their length, and none
has to be extended:

1. Only places whose first few words stand in the text again can belong to a
   pair. They are sorted by all that follows, by doubling the length compared.
2. Neighbours in that order and their common prefixes form a tree of intervals.
   It is walked bottom-up. Each interval joins the sorted places of its parts,
   the smaller ones into the largest.
3. Where two places of different parts become neighbours, their common prefix is
   the interval's. They are a run if the words before them differ and the
   distance is short enough. No place between them means no smaller period.

Texts are worked on where they lie, with no shuffle.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK = 4 << 20  # bytes of text worked on together
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


@dataclass(frozen=True)
class RunSettings:
    """A run has `length` words or more and holds its period `times` times or more; times is at least 3."""

    length: int = 6
    times: int = 4

    def __post_init__(self):
        if self.times < 3 or self.length < 2:
            raise ValueError("times must be 3 or more, and length 2 or more")

    @property
    def overlap(self) -> int:
        """The fewest words that a run and its copy one period later share."""
        return min(max(self.length, self.times * q) - q for q in range(1, self.length + 1))


def _grams(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` words from each place on; the last places have none."""
    total = np.zeros(max(len(codes) - size + 1, 0), np.uint64)
    for k in range(size):
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        total += codes[k:k + len(total)].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return total ^ (total >> np.uint64(32))


def _repeated(codes: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Places whose next `size` words may stand in the same text again, in ascending order."""
    grams = _grams(codes, size)
    grams = (grams + text[:len(grams)].view(np.uint64)) * np.uint64(0x94D049BB133111EB)
    ordered = np.sort(grams)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    marks = np.zeros(1 << 20, bool)
    marks[twice >> np.uint64(44)] = True
    places = np.flatnonzero(marks[grams >> np.uint64(44)])
    return places[np.isin(grams[places], twice)]


def _group_starts(*columns: np.ndarray) -> np.ndarray:
    """For sorted rows, the number of the first row that equals each."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def sorted_repeats(codes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that share `size` words or more with another of their text, sorted by what follows them, and
    the number of words that each shares with the next (0 if fewer than size).

    codes numbers the words; each text ends with a code that stands nowhere else. text numbers the texts.
    """
    candidates = _repeated(codes, text, size)
    last = len(codes) - 1
    known = np.unique(np.concatenate([candidates, np.minimum(candidates + size, last)]))
    columns = [codes[np.minimum(known + k, last)] for k in range(size)]
    order = np.lexsort((*columns[::-1], text[known]))
    rank = np.zeros(len(codes), np.int64)  # the first place in the order that a place's group takes
    rank[known[order]] = _group_starts(text[known][order], *(c[order] for c in columns))
    span, steps = size, []
    active = known
    while True:
        sizes = np.bincount(rank[active], minlength=1)
        active = active[sizes[rank[active]] > 1]
        steps.append((span, active, rank[active]))
        if not len(active):
            break
        following = rank[active + span]
        order = np.lexsort((following, rank[active]))
        first, following = rank[active][order], following[order]
        start = _group_starts(first)
        rank[active[order]] = first + _group_starts(first, following) - start
        span *= 2
    repeated = steps[0][1]
    places = repeated[np.argsort(rank[repeated], kind="stable")]
    here, there = places[:-1].copy(), places[1:].copy()
    shared = np.zeros(len(here), np.int64)
    for span, active, before in reversed(steps):  # back to the groups of each length, from the longest down
        rank[active] = before
        shared[rank[here + shared] == rank[there + shared]] += span
    for _ in range(size - 1):
        shared[(shared > 0) & (codes[here + shared] == codes[there + shared])] += 1
    return places, np.append(shared, 0)[:len(places)]


def _join(parts: list[list[int]]) -> tuple[list[int], list[tuple[int, int]]]:
    """All places of an interval's parts in order, and the neighbours that come from different parts."""
    parts.sort(key=len)
    places = parts.pop()
    part_of = {place: k for k, part in enumerate(parts) for place in part}
    if len(part_of) * 8 > len(places):
        places = sorted([*places, *part_of])
    else:
        for place in part_of:
            insort(places, place)
    pairs = []
    for place, part in part_of.items():
        at = bisect_left(places, place)
        if at and part_of.get(places[at - 1]) != part:
            pairs.append((places[at - 1], place))
        if at + 1 < len(places) and places[at + 1] not in part_of:
            pairs.append((place, places[at + 1]))
    return places, pairs


def maximal_runs(codes: np.ndarray, text: np.ndarray, settings: RunSettings) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, with starts counted over all texts."""
    runs, open_intervals = [], []
    places, shared = sorted_repeats(codes, text, settings.overlap)
    for place, common in zip(places.tolist(), shared.tolist()):
        part = [place]
        while open_intervals and open_intervals[-1][0] > common:
            length, parts = open_intervals.pop()
            part, pairs = _join([*parts, part])
            for a, b in pairs:
                period = b - a
                # Before the first word stands the code that ends the last text.
                if length + period >= max(settings.length, settings.times * period) and codes[a - 1] != codes[b - 1]:
                    runs.append((a, length + period, period))
        if open_intervals and open_intervals[-1][0] == common:
            open_intervals[-1][1].append(part)
        elif common:
            open_intervals.append((common, [part]))
    return runs


def _runs_of_texts(words: list[list[bytes]], settings: RunSettings) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, by start and period."""
    number = defaultdict(count().__next__)
    lengths = np.array([len(w) + 1 for w in words])
    begins = np.cumsum(lengths) - lengths
    codes = np.empty(lengths.sum(), np.int64)
    for k, (at, text) in enumerate(zip(begins, words)):
        codes[at:at + len(text)] = np.fromiter(map(number.__getitem__, text), np.int64, len(text))
        codes[at + len(text)] = -k - 1
    found = [[] for _ in words]
    for start, length, period in sorted(maximal_runs(codes, np.repeat(np.arange(len(words)), lengths), settings),
                                        key=lambda r: (r[0], r[2])):
        k = int(np.searchsorted(begins, start, "right")) - 1
        found[k].append((start - int(begins[k]), length, period))
    return found


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    kept, at = [], 0
    for start, stop in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:max(start, at)]
        at = max(at, stop)
    return b" ".join(kept + words[at:]).decode("utf-8", "replace")


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= CHUNK:
            yield part
            part, held = [], 0
    if part:
        yield part


def periodic_runs(docs: DataFrame, settings: RunSettings = RunSettings()) -> DataFrame:
    """(doc_id, n_words, runs, kept) for each row of docs(doc_id, text), in its own right.

    Words are what stands between ASCII white space, compared exactly and
    numbered from 0. runs lists (start, length, period) by start, then period.
    kept is the text with each run cut to its first period, words joined by one
    space. NULL and empty texts have no words, no runs and an empty kept. Rows
    that repeat, and rows without doc_id, get their own results.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in _chunks([(t or "").encode("utf-8", "replace") for t in batch.column("text").to_pylist()]):
                words = [t.split() for t in part]
                runs = _runs_of_texts(words, settings)
                kept = [_without_repeats(w, r) for w, r in zip(words, runs)]
                named = [[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in runs]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(part)), pa.array([len(w) for w in words], pa.int64()),
                     pa.array(named, RUNS), pa.array(kept, pa.string())], ["doc_id", "n_words", "runs", "kept"])
                at += len(part)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, kept string")
