"""Exact removal of passages that already appeared earlier in the corpus.

A text is a row of symbols, words or bytes. A window of `window` symbols is a
repeat if the same symbols also start earlier: in a document with a smaller id,
or further up in the same one. Every symbol a repeat covers is removed.

How repeats are found without moving every suffix of the corpus:

1. Each window has an anchor, the leftmost smallest hash among its short runs of
   `gram` symbols. Equal windows have equal anchors at equal places, so the
   suffixes of the corpus fall into groups by anchor. Neighbouring windows share
   an anchor and travel as one row with the hash of all they cover. Rows that
   agree in it are settled at once: all but the first are repeats.
2. What is left are anchors seen in different surroundings, such as the ends of
   a copied passage. Their suffixes are fetched and dealt into groups of bounded
   size. In each group a suffix tree is grown level by level; only nodes that
   still hold several suffixes go on. The nodes reached at depth `window` are the
   repeats, and their first suffix stays.
3. An anchor whose suffixes outgrow a group, such as a phrase that stands in
   every third text, is widened first. Each of its windows goes on to a longer
   run of symbols around the anchor, until each group fits or the run fills the
   window. Windows that are equal throughout need no tree, only their first place.

A passage copied into a large part of all documents sends one row per batch of
documents to its group, not one per copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmart.session import work_folder

BLOCK = 1 << 19  # symbols hashed at a time
PLACES = (1 << 20) - 1  # low bits of a hash that give way to its place in the block
BASE = 0x9E3779B97F4A7C15
GROUP_SYMBOLS = 4_000_000
PIECE = "key long, doc_id long, first long, count int, core short, piece binary"
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
BYTE_CODES = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)


@dataclass(frozen=True)
class RepeatSettings:
    """unit: 'word' (split at ASCII white space) or 'byte' (of UTF-8); window: symbols in a repeat;
    gram: symbols hashed for an anchor, fewer than the window."""

    unit: str
    window: int
    gram: int


WORDS = RepeatSettings("word", 20, 8)
BYTES = RepeatSettings("byte", 100, 32)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS, INVERSES = _powers(BASE, 2 * BLOCK), _powers(pow(BASE, -1, 2**64), 2 * BLOCK)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _sums(symbols: np.ndarray) -> np.ndarray:
    """Prefix sums from which the hash of any run of symbols follows."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * POWERS[:len(symbols)], dtype=np.uint64)])


def word_codes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of a text, and where it starts."""
    raw, codes, places, at = np.frombuffer(text, np.uint8), [], [], 0
    while at < len(raw):
        end = min(at + BLOCK, len(raw))
        while end < len(raw) and not SPACES[raw[end - 1]]:  # don't cut a word, unless it is longer than a block
            end += 1
            if end - at == len(POWERS):
                break
        part = raw[at:end]
        solid = np.concatenate([[False], ~SPACES[part], [False]])
        edges = np.flatnonzero(solid[1:] != solid[:-1])
        starts, stops = edges[::2], edges[1::2]
        sums = _sums(BYTE_CODES[part])
        codes.append(_mixed((sums[stops] - sums[starts]) * INVERSES[starts] + (stops - starts).astype(np.uint64)))
        places.append(starts + at)
        at = end
    if not codes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(codes), np.concatenate(places)


def _symbols(texts: list[bytes], unit: str) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of some texts in a row, and where each text starts among them, with the end of the last."""
    lengths = np.array([len(t) for t in texts])
    if unit == "byte":
        return BYTE_CODES[np.frombuffer(b"".join(texts), np.uint8)], np.concatenate([[0], np.cumsum(lengths)])
    codes, places = word_codes(b" ".join(texts))
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    return codes, np.searchsorted(places, begins)


def anchored_runs(symbols: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor.

    (text number, first window, windows, symbols from there to the anchor, anchor hash, hash of all the run covers)
    """
    inside = np.zeros(len(symbols) + 1, np.int8)
    full = np.flatnonzero(np.diff(bounds) >= window)
    np.add.at(inside, bounds[full], 1)
    np.add.at(inside, bounds[full + 1] - window + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)  # where a window of one text starts
    found = []
    for at in range(0, max(len(symbols) - window + 1, 0), BLOCK):
        sums = _sums(symbols[at:at + BLOCK + window - 1])
        n = len(sums) - gram
        grams = _mixed((sums[gram:] - sums[:n]) * INVERSES[:n])
        least, width, reach = (grams & ~np.uint64(PLACES)) | np.arange(n, dtype=np.uint64), 1, window - gram + 1
        while width < reach:
            step = min(width, reach - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        anchor = (least & np.uint64(PLACES)).astype(np.int64)
        ok = inside[at:at + len(anchor)]
        turn = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (ok[1:] != ok[:-1]), [True]])
        edges = np.flatnonzero(turn)
        first, last = edges[:-1][ok[edges[:-1]]], edges[1:][ok[edges[:-1]]]
        place, count = anchor[first] - first, last - first
        shape = (place * 4096 + count).astype(np.uint64) * np.uint64(0x94D049BB133111EB)
        whole = _mixed((sums[last + window - 1] - sums[first]) * INVERSES[first] + shape)
        text = np.searchsorted(bounds, first + at, "right") - 1
        found.append((text, first + at - bounds[text], count, place, grams[anchor[first]], whole))
    if not found:
        return tuple(np.empty(0, t) for t in (int, int, int, int, np.uint64, np.uint64))
    return tuple(map(np.concatenate, zip(*found)))


def _chunks(lengths: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive texts of together about `size` bytes."""
    start, held = 0, 0
    for i, n in enumerate(lengths):
        held += n
        if held >= size or i == len(lengths) - 1:
            yield slice(start, i + 1)
            start, held = i + 1, 0


def _encoded(texts: pd.Series) -> list[bytes]:
    return [(t or "").encode("utf-8", "replace") for t in texts]


def _later_copies(doc: np.ndarray, first: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Whether an entry has the keys of an entry before it that stands at another place.

    Entries at the place of the first one are that one again, from a row that is there twice.
    """
    order = np.lexsort((first, doc, *keys))
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    copies = np.zeros(len(order), bool)
    copies[order] = (doc[order] != doc[head]) | (first[order] != first[head])
    return copies


def _find_runs(settings: RepeatSettings):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("doc_id", kind="stable")
            ids, texts = batch["doc_id"].to_numpy(), _encoded(batch["text"])
            parts = []
            for part in _chunks(np.array([len(t) for t in texts]), 4 << 20):
                text, *rest = anchored_runs(*_symbols(texts[part], settings.unit), settings.window, settings.gram)
                parts.append((ids[part][text], *rest))
            doc, first, count, core, key, whole = map(np.concatenate, zip(*parts))
            # Copies within the batch are settled here, and leave the crowded group.
            known = _later_copies(doc, first, key, whole)
            key = np.where(known, _mixed(key + (doc * 64 + first).astype(np.uint64)), key)
            yield pd.DataFrame({"key": key.view(np.int64), "whole": whole.view(np.int64), "doc_id": doc,
                                "first": first, "count": count.astype(np.int32), "core": core.astype(np.int16),
                                "known": known})

    return run


def _fetch(settings: RepeatSettings):
    """The symbols, as bytes, around each unsettled anchor of a document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                out = []
                for doc, text, runs in batch.iloc[at:at + 200][["doc_id", "text", "runs"]].itertuples(index=False):
                    if text is None:  # the runs are those of another row with this doc_id
                        continue
                    text = text.encode("utf-8", "replace")
                    symbols = text.split() if settings.unit == "word" else text
                    for r in runs:
                        piece = symbols[r["first"]:r["first"] + r["count"] + settings.window - 1]
                        out.append((r["key"], doc, r["first"], r["count"], r["core"],
                                    b" ".join(piece) if settings.unit == "word" else piece))
                yield pd.DataFrame(out, columns=["key", "doc_id", "first", "count", "core", "piece"])

    return run


def _widen(settings: RepeatSettings, shared: int, more: int):
    """Regroup windows that share a core of `shared` symbols by one that is `more` symbols longer.

    Windows with `more` symbols or more before their core take it in to the left, all others to the right, where they
    have as many. Equal windows hold their core at equal places, so they stay together.
    """
    join = b" ".join if settings.unit == "word" else bytes

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, first, count, core, piece in batch[["doc_id", "first", "count", "core", "piece"]].itertuples(index=False):
                symbols = piece.split() if settings.unit == "word" else piece
                turn = min(max(core - more + 1, 0), count)
                for begin, end, start in ((0, turn, core - more), (turn, count, core)):
                    if begin < end:
                        key = blake2b(join(symbols[start:start + shared + more]), digest_size=8).digest()
                        out.append((int.from_bytes(key, "little", signed=True), doc, first + begin, end - begin,
                                    start - begin, join(symbols[begin:end - 1 + settings.window])))
            yield pd.DataFrame(out, columns=["key", "doc_id", "first", "count", "core", "piece"])

    return run


def split_crowded(spark: SparkSession, pieces: DataFrame, settings: RepeatSettings, limit: int,
                  folder: str) -> tuple[DataFrame, DataFrame]:
    """Regroup pieces until no key has more than `limit` symbols: (pieces, repeats found on the way).

    The repeats are windows of keys that stay crowded until their windows are known to be equal throughout.
    """
    shared, fitting = settings.gram, []
    while True:
        pieces.write.parquet(f"{folder}/by_{shared}")
        pieces = spark.read.schema(PIECE).parquet(f"{folder}/by_{shared}")
        if shared == settings.window:
            break
        (pieces.groupBy("key").agg(F.sum(F.col("count") + settings.window).alias("symbols")).filter(F.col("symbols") > limit)
         .select("key").write.parquet(f"{folder}/crowded_{shared}"))
        crowded = spark.read.schema("key long").parquet(f"{folder}/crowded_{shared}")
        fitting.append(pieces.join(crowded, "key", "left_anti"))
        more = (settings.window - shared + 1) // 2
        pieces = pieces.join(crowded, "key", "left_semi").mapInPandas(_widen(settings, shared, more), PIECE)
        shared += more
    place = F.struct("doc_id", "first")
    copies = (pieces.join(pieces.groupBy("key").agg(F.min(place).alias("earliest")), "key").filter(place != F.col("earliest"))
              .select("doc_id", "first", "count"))
    return reduce(DataFrame.union, fitting), copies


def deep_nodes(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Grow a suffix tree one column of symbols at a time; return the suffixes in nodes of full depth, and their nodes.

    columns[j][i] is what suffix i has at depth j. A node left with one suffix is a leaf and isn't followed.
    """
    alive = np.arange(len(columns[0]))
    node = np.zeros(len(alive), np.int64)
    for column in columns:
        symbol = column[alive]
        order = np.lexsort((symbol, node))
        alive, node, symbol = alive[order], node[order], symbol[order]
        new = np.ones(len(alive), bool)
        new[1:] = (node[1:] != node[:-1]) | (symbol[1:] != symbol[:-1])
        node = np.cumsum(new)
        inner = np.bincount(node)[node] > 1
        alive, node = alive[inner], node[inner]
    return alive, node


def _suffix_columns(pieces: list[bytes], counts: np.ndarray, settings: RepeatSettings) -> list[np.ndarray]:
    """For each window of each piece, what stands at each depth: a word's hash, or eight bytes as one number."""
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    if settings.unit == "word":
        codes, bounds = _symbols(pieces, "word")
        starts = np.repeat(bounds[:-1], counts) + inner
        return [codes[starts + j] for j in range(settings.window)]
    raw = np.frombuffer(b"".join(pieces) + bytes(8), np.uint8).astype(np.uint64)
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])[:-1]
    starts, eight = np.repeat(bounds, counts) + inner, np.zeros(len(raw) - 7, np.uint64)
    size = min(8, settings.window)
    for k in range(size):
        eight = (eight << np.uint64(8)) | raw[k:k + len(eight)]
    depths = [*range(0, settings.window - size, size), settings.window - size]
    return [eight[starts + d] for d in depths]


def _settle(settings: RepeatSettings):
    """The repeated windows among a group of suffixes, as runs."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["doc_id", "first"]).sort_values(["doc_id", "first"])  # a row may be there twice
        counts = group["count"].to_numpy(np.int64)
        suffix, node = deep_nodes(_suffix_columns(list(group["piece"]), counts, settings))
        order = np.lexsort((suffix, node))  # suffixes are numbered by document and place
        suffix, node = suffix[order], node[order]
        repeated = np.zeros(counts.sum(), bool)
        repeated[suffix[1:][node[1:] == node[:-1]]] = True
        piece = np.repeat(np.arange(len(counts)), counts)
        hits = np.flatnonzero(repeated)
        starts = np.ones(len(hits), bool)
        starts[1:] = (np.diff(hits) > 1) | (np.diff(piece[hits]) > 0)
        begin = np.flatnonzero(starts)
        length = np.diff(np.append(begin, len(hits)))
        at, own = hits[begin], piece[hits[begin]]
        return pd.DataFrame({"doc_id": group["doc_id"].to_numpy()[own],
                             "first": group["first"].to_numpy()[own] + at - (np.cumsum(counts) - counts)[own],
                             "count": length.astype(np.int32)})

    return run


def _remove(settings: RepeatSettings):
    """Cut the repeated windows out of each document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                out = []
                for doc, text, runs in batch.iloc[at:at + 500][["doc_id", "text", "runs"]].itertuples(index=False):
                    text = (text or "").encode("utf-8", "replace")
                    symbols = text.split() if settings.unit == "word" else text
                    spans: list[list[int]] = []
                    for first, count in sorted((r["first"], r["count"]) for r in (runs if runs is not None else ())):
                        stop = min(first + count + settings.window - 1, len(symbols))
                        if spans and first <= spans[-1][1]:
                            spans[-1][1] = max(stop, spans[-1][1])
                        elif first < stop:
                            spans.append([first, stop])
                    ends = [0, *(x for span in spans for x in span), len(symbols)]
                    kept = [symbols[a:b] for a, b in zip(ends[::2], ends[1::2])]
                    kept = b" ".join(w for part in kept for w in part) if settings.unit == "word" else b"".join(kept)
                    out.append((doc, len(symbols), sum(b - a for a, b in spans), spans, kept))
                yield pd.DataFrame(out, columns=["doc_id", "n_symbols", "n_removed", "spans", "kept"])

    return run


def remove_repeats(spark: SparkSession, docs: DataFrame, settings: RepeatSettings,
                   group_symbols: int = GROUP_SYMBOLS) -> DataFrame:
    """(doc_id, n_symbols, n_removed, spans, kept) for each row of docs(doc_id, text).

    spans lists the removed runs as [start, stop), in symbols; kept is the rest
    as UTF-8, words joined by one space, bytes as they are (a cut may fall within
    a character). NULL and empty texts have no symbols. Rows that repeat a
    doc_id and its text count as one document and get equal results; a NULL text
    beside another under one doc_id has no symbols and changes nothing. Rows
    without doc_id have no place in the order and are left out. group_symbols
    bounds what one anchor brings to a task.
    """
    folder = work_folder(spark, "repeats")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    runs = texts.mapInPandas(_find_runs(settings),
                             "key long, whole long, doc_id long, first long, count int, core short, known boolean")
    group = Window.partitionBy("key")
    before = F.lag(F.struct("whole", "doc_id", "first")).over(group.orderBy("whole", "doc_id", "first"))
    copy = (before["whole"] == F.col("whole")) & ~((before["doc_id"] == F.col("doc_id")) & (before["first"] == F.col("first")))
    (runs.withColumn("repeat", F.col("known") | F.coalesce(copy, F.lit(False)))
     .withColumn("open", F.min("whole").over(group) != F.max("whole").over(group))
     .filter("repeat or open").select("key", "doc_id", "first", "count", "core", "repeat")
     .write.parquet(f"{folder}/runs"))
    found = spark.read.schema("key long, doc_id long, first long, count int, core short, repeat boolean").parquet(f"{folder}/runs")
    open_runs = found.filter("not repeat")
    length = F.sum(F.col("count") + settings.window).alias("symbols")
    symbols, most = open_runs.groupBy("key").agg(length).agg(F.sum("symbols"), F.max("symbols")).first()
    asked = open_runs.groupBy("doc_id").agg(F.collect_list(F.struct("key", "first", "count", "core")).alias("runs"))
    pieces = texts.join(asked, "doc_id").mapInPandas(_fetch(settings), PIECE)
    marks = found.filter("repeat").select("doc_id", "first", "count")
    if (most or 0) > group_symbols:
        pieces, copies = split_crowded(spark, pieces, settings, group_symbols, folder)
        marks, symbols = marks.union(copies), pieces.agg(length).first()[0]
    groups = 1 + (symbols or 0) // group_symbols * (6 if settings.unit == "word" else 1)
    rest = (pieces.groupBy(F.pmod(F.xxhash64("key"), F.lit(groups)).alias("part"))
            .applyInPandas(_settle(settings), "doc_id long, first long, count int"))
    marks = (marks.union(rest)
             .groupBy("doc_id").agg(F.collect_list(F.struct("first", "count")).alias("runs")))
    return (texts.join(marks, "doc_id", "left")
            .mapInPandas(_remove(settings), "doc_id long, n_symbols long, n_removed long, "
                                            "spans array<array<long>>, kept binary"))
