"""An interpolated modified Kneser-Ney bigram model, for the log-probability and perplexity of texts.

Words and word pairs are counted over the whole corpus. Each task sends its
counts as packed arrays, dealt by the first bits of a hash of the word or of
both words, so that pairs with a frequent word spread over all shards. Each
shard of the model is merged from them into sorted arrays of hashes and counts.
These are files that the scoring workers map into memory: all tasks on a machine
share one copy, and only the parts that are looked up are read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.llm.repeats import word_codes
from callmart.session import work_folder

CHUNK = 4 << 20
SHARD_BYTES = 8 << 20  # text per shard of the model
START, END = np.uint64(1), np.uint64(2)  # stand for a text's borders among the words
PACKED = "kind string, shard int, keys binary, counts binary"
STATS = "kind string, total long, keys long, n1 long, n2 long, n3 long, n4 long"
HALF = np.uint64(32)
MIX = 0x9E3779B97F4A7C15
UNMIX = np.uint64(pow(MIX, -1, 2**64))
TIMES = ("once", "twice", "more")  # by first word: its pairs seen once, twice, more often


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for two words, from 32 bits of each, whose leading bits depend on both."""
    x = ((first >> HALF << HALF) | (second >> HALF)) * np.uint64(MIX)
    return (x ^ (x >> HALF)) * np.uint64(MIX)


def pair_halves(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a pair's key keeps of its two words, as leading bits."""
    x = keys * UNMIX
    x = (x ^ (x >> HALF)) * UNMIX
    return x >> HALF << HALF, x << HALF


class Tokens:
    """The tokens of some texts: words, with A-Z in lower case, and an end each; and the one before each."""

    def __init__(self, texts: list[str | None]):
        parts = [(t or "").encode("utf-8", "replace").lower() for t in texts]
        codes, starts = word_codes(b" ".join(parts))
        codes = np.maximum(codes, 3)
        ends = np.searchsorted(starts, np.cumsum([len(p) + 1 for p in parts]))
        self.text = np.repeat(np.arange(len(parts)), np.diff(ends, prepend=0) + 1)
        self.codes = np.insert(codes, ends, END)
        before = np.concatenate([[START], self.codes[:-1]])
        before[before == END] = START
        self.pairs = pair_keys(before, self.codes)
        self.before = before


def _chunks(texts: pd.Series) -> Iterator[list[str | None]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size >= CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def _packed(kind: str, keys: np.ndarray, counts: np.ndarray, bits: int) -> pd.DataFrame:
    """Sorted keys and their counts, cut into shards by their first bits."""
    shard = (keys >> np.uint64(64 - bits)).astype(int) if bits else np.zeros(len(keys), int)
    cuts = np.flatnonzero(np.diff(shard, prepend=-1))
    size = "<u2" if len(counts) and counts.max() < 65536 else "<u8"
    return pd.DataFrame([(kind, shard[a], keys[a:b].tobytes(), counts[a:b].astype(size).tobytes())
                         for a, b in zip(cuts, [*cuts[1:], len(keys)])], columns=["kind", "shard", "keys", "counts"])


def _count(bits: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts in _chunks(batch["text"]):
                tokens = Tokens(texts)
                yield _packed("words", *np.unique(tokens.codes, return_counts=True), bits)
                yield _packed("pairs", *np.unique(tokens.pairs, return_counts=True), bits)

    return run


def _save(path: str, **arrays: np.ndarray) -> None:
    """Write arrays beside each other; a task run again replaces whole files by equal ones."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    for name, array in arrays.items():
        fresh = f"{path}.{uuid.uuid4().hex}"
        with open(fresh, "wb") as f:
            np.save(f, array)
        os.replace(fresh, f"{path}.{name}")


def _merge(folder: str):
    """Add up the packed counts of one shard, store them, and return what the discounts need."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([np.frombuffer(k, "<u8") for k in group["keys"]])
        counts = np.concatenate([np.frombuffer(c, f"<u{8 * len(c) // len(k)}").astype(np.int64)
                                 for k, c in zip(group["keys"], group["counts"])])
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        keys, counts = keys[first], np.add.reduceat(counts, first)
        kind, shard = group["kind"].iloc[0], int(group["shard"].iloc[0])
        small = "<u2" if counts.max() < 65536 else "<u8"
        _save(f"{folder}/{kind}/{shard:08d}", keys=keys, values=counts.astype(small))
        return pd.DataFrame([(kind, counts.sum(), len(keys), *[(counts == k).sum() for k in (1, 2, 3, 4)])],
                            columns=["kind", "total", "keys", "n1", "n2", "n3", "n4"])

    return run


def _contexts(folder: str, bits: int):
    """From each shard of pairs: how many first words each second has, and how many pairs of each count each first has."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (int(i) for batch in batches for i in batch["id"]):
            path = f"{folder}/pairs/{shard:08d}"
            if os.path.exists(f"{path}.keys"):
                first, second = pair_halves(np.load(f"{path}.keys"))
                level = np.minimum(np.load(f"{path}.values"), 3)
                yield _packed("seconds", *np.unique(second, return_counts=True), bits)
                for k, kind in enumerate(TIMES, 1):
                    if (level == k).any():
                        yield _packed(kind, *np.unique(first[level == k], return_counts=True), bits)

    return run


class SortedArrays:
    """Look-ups in the arrays of a folder, mapped into memory."""

    def __init__(self, folder: str, bits: int):
        self.folder, self.shift, self.open = folder, bits, {}

    def get(self, wanted: np.ndarray, default: float = 0.0) -> np.ndarray:
        """The values of sorted keys."""
        out = np.full(len(wanted), default)
        shard = (wanted >> np.uint64(64 - self.shift)).astype(int) if self.shift else np.zeros(len(wanted), int)
        cuts = np.flatnonzero(np.diff(shard, prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(wanted)]):
            path = f"{self.folder}/{shard[a]:08d}"
            if path not in self.open:
                there = os.path.exists(f"{path}.keys")
                self.open[path] = [np.load(f"{path}.{x}", mmap_mode="r") for x in ("keys", "values")] if there else None
            if self.open[path]:
                keys, values = self.open[path]
                at = np.minimum(np.searchsorted(keys, wanted[a:b]), len(keys) - 1)
                out[a:b] = np.where(keys[at] == wanted[a:b], values[at], default)
        return out


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """The modified Kneser-Ney discounts for counts of 0, 1, 2 and more, from how many keys have each count."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    ratios = [n2 / n1 if n1 else 0.5, n3 / n2 if n2 else 0.5, n4 / n3 if n3 else 0.5]
    return (0.0, *[min(max(k - (k + 1) * y * r, 0.1), k - 0.1) for k, r in enumerate(ratios, 1)])


@dataclass(frozen=True)
class LanguageModel:
    """Where a fitted model's arrays lie, and its totals.

    tokens, distinct: of the training texts. pairs: distinct word pairs.
    pair_cuts, second_cuts: discounts of pairs and of unigrams by count. rest:
    the unigrams' share for words never seen.
    """

    folder: str
    bits: int
    tokens: int = 0
    distinct: int = 0
    pairs: int = 0
    pair_cuts: tuple[float, ...] = (0.0, 0.5, 0.5, 0.5)
    second_cuts: tuple[float, ...] = (0.0, 0.5, 0.5, 0.5)
    rest: float = 1.0

    def arrays(self) -> dict[str, SortedArrays]:
        """The model's files, opened where this is called."""
        if self.tokens and not os.path.isdir(self.folder):
            raise RuntimeError(f"{self.folder} isn't on this worker; spark.checkpoint.dir must be shared")
        return {k: SortedArrays(f"{self.folder}/{k}", self.bits) for k in ("words", "pairs", "seconds", *TIMES)}

    def log_tokens(self, tokens: Tokens, arrays: dict[str, SortedArrays]) -> tuple[np.ndarray, np.ndarray]:
        """For each token its count in training and its log10 probability after the one before."""
        words, which = np.unique(tokens.codes, return_inverse=True)
        counts = arrays["words"].get(words)
        halves, half = np.unique(words >> HALF << HALF, return_inverse=True)
        seconds = arrays["seconds"].get(halves)
        single = (seconds - np.array(self.second_cuts)[np.minimum(seconds, 3).astype(int)]) / max(self.pairs, 1)
        single = (single + self.rest / (self.distinct + 1))[half]
        pairs, pair = np.unique(tokens.pairs, return_inverse=True)
        seen = arrays["pairs"].get(pairs)
        own = seen - np.array(self.pair_cuts)[np.minimum(seen, 3).astype(int)]
        firsts, first = np.unique(tokens.before, return_inverse=True)
        times = np.maximum(arrays["words"].get(np.where(firsts == START, END, firsts)), 1)
        halves, half = np.unique(firsts >> HALF << HALF, return_inverse=True)
        left = sum(cut * arrays[kind].get(halves) for kind, cut in zip(TIMES, self.pair_cuts[1:]))[half] / times
        left = np.where(left > 0, left, 1.0)  # a word that no text had leaves all to the unigrams
        return counts[which], np.log10(own[pair] / times[first] + left[first] * single[which])

    def score(self, text: Column | str) -> Column:
        """A struct per text: n_tokens (words and the end), n_known (those seen in training), base_score (log10
        probability by smoothed token counts) and score (by the bigram model). NULL and empty texts hold the end alone.
        Perplexity is 10 ** (-score / n_tokens)."""

        @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            arrays = self.arrays()
            whole = self.tokens + 0.5 * (self.distinct + 1)
            for texts in batches:
                parts = []
                for chunk in _chunks(texts):
                    tokens = Tokens(chunk)
                    counts, logs = self.log_tokens(tokens, arrays)
                    sums = [np.bincount(tokens.text, x, len(chunk))
                            for x in (np.ones(len(logs)), counts > 0, np.log10((counts + 0.5) / whole), logs)]
                    parts.append(pd.DataFrame({"n_tokens": sums[0].astype(int), "n_known": sums[1].astype(int),
                                               "base_score": sums[2], "score": sums[3]}))
                yield (pd.concat(parts, ignore_index=True) if parts else
                       pd.DataFrame({"n_tokens": [], "n_known": [], "base_score": [], "score": []}))

        return scores(text)


def _local(folder: str) -> str:
    """The path under which workers open files of a shared folder."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"the model's files are mapped into memory and need a mounted folder, not {folder}")
    return unquote(url.path)


def fit_language_model(spark: SparkSession, docs: DataFrame) -> LanguageModel:
    """Learn from every text of docs(text).

    NULL texts count as empty ones; an empty table gives a model that knows no
    word. Words are told apart by 64 bits of a hash, words in pairs by 32 each.
    The folder in spark.checkpoint.dir must be mounted on all workers.
    """
    folder = _local(work_folder(spark, "language_model"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, int(size // SHARD_BYTES).bit_length())

    def merged(packed: DataFrame) -> dict[str, dict]:
        # As many tasks as shards, so that a task reads about as much however large the corpus is.
        stats = packed.repartition(1 << bits, "kind", "shard").groupBy("kind", "shard").applyInPandas(_merge(folder), STATS)
        sums = stats.groupBy("kind").agg(*[F.sum(c).alias(c) for c in ("total", "keys", "n1", "n2", "n3", "n4")])
        return {r["kind"]: r.asDict() for r in sums.collect()}

    found = merged(docs.select("text").mapInPandas(_count(bits), PACKED))
    if not found:
        return LanguageModel(folder, bits)
    words, pairs = found["words"], found["pairs"]
    pair_cuts = _discounts(*[pairs[k] for k in ("n1", "n2", "n3", "n4")])
    shards = spark.range(0, 1 << bits, 1, 1 << bits)
    seconds = merged(shards.mapInPandas(_contexts(folder, bits), PACKED)).get("seconds")
    if not seconds or seconds["total"] != pairs["keys"]:  # a worker found only a part of the counted pairs
        raise RuntimeError(f"{folder} isn't the same folder on all workers; spark.checkpoint.dir must be shared")
    cuts = _discounts(*[seconds[k] for k in ("n1", "n2", "n3", "n4")])
    more = seconds["keys"] - seconds["n1"] - seconds["n2"]
    rest = (cuts[1] * seconds["n1"] + cuts[2] * seconds["n2"] + cuts[3] * more) / seconds["total"]
    return LanguageModel(folder, bits, words["total"], words["keys"], seconds["total"], pair_cuts, cuts, rest)
