"""Near-duplicate documents by the Jaccard similarity of their word shingles, with SetSketch registers.

Each set of shingles gets a sketch: for each of some hash functions the smallest
value in the set, spaced exponentially and cut to a register of 16 bits. Two
registers are equal about as often as the sets are similar, and the sketch of a
union is the larger of both registers, so long texts are sketched in parts.

1. Texts with equal sets form one class, so copies cost one row.
2. Registers are banded. Classes that agree in all registers of a band meet in its
   bucket. With 28 bands of 4, a pair of similarity 0.8 is missed once in 2.5
   million cases.
3. A bucket can hold thousands of near copies, and pairing them all would be
   quadratic. Groups only need enough links to hold together: in two rounds each
   class is compared with a few centres of its buckets. After that each bucket is
   worked on as a whole, in blocks: its classes that are still in different groups
   are all compared, and only the links that join groups leave the task.
4. A centre's registers and those of a class estimate their similarity, jointly with
   the known set sizes by maximum likelihood. Pairs for which the wanted similarity
   is out of the question are dropped. Every link is verified on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.llm.components import connected_components
from callmart.llm.repeats import word_codes
from callmart.session import work_folder

BASE, RATE, LAST = 1.001, 20, 2**16 - 1  # spacing of the registers, rate of the hash values, highest register
BAND_ROWS, BANDS = 4, 28
DOUBT = 15  # a similarity is out of the question if it is e^15 times less likely than another
ROUNDS, CENTRES = 2, 8
CHUNK = 1 << 18  # bytes of text sketched at a time
BLOCK_SHINGLES = 2_000_000  # shingles of a bucket that one task compares
FACTORS = np.random.default_rng(11).integers(0, 2**63, (2, BANDS * BAND_ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class NearCopySettings:
    """Shingles of `width` words; sets are linked if `percent` of their union is shared."""

    width: int = 4
    percent: int = 80


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of `width` words; a shorter text has one, of all its words."""
    codes, places = word_codes(b" ".join(texts).lower())
    begins = np.searchsorted(places, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    ends = np.repeat(begins[1:], np.diff(begins))
    at, total = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
    for k in range(width):
        inside = at + k < ends
        total[inside] = _mixed(total[inside] + codes[at[inside] + k] + np.uint64(k + 1))
    full = at + width <= ends
    full[begins[:-1][np.diff(begins) > 0]] = True
    kept = np.concatenate([[0], np.cumsum(full)])[begins]
    shingles, sets = total[full], []
    for start, stop in zip(kept, kept[1:]):
        ordered = np.sort(shingles[start:stop])
        sets.append(ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if stop > start else ordered)
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The sketch of each set, a row of registers; empty sets have zeros."""
    sizes = np.array([len(s) for s in sets])
    filled = np.flatnonzero(sizes)
    out = np.zeros((len(sets), FACTORS.shape[1]), np.uint16)
    if len(filled):
        shingles, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[filled]
        least = np.empty((len(filled), FACTORS.shape[1]), np.uint64)
        for j, (a, b) in enumerate(FACTORS.T):
            values = shingles * a
            values ^= values >> np.uint64(32)
            values *= b
            least[:, j] = np.minimum.reduceat(values, starts)
        uniform = (least >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54
        spaced = 1 - np.log(-np.log1p(-uniform) / RATE) / np.log(BASE)
        out[filled] = np.clip(np.floor(spaced), 0, LAST)
    return out


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The registers of the union of two sets."""
    return np.maximum(a, b)


def plausible(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether pairs of sketches, row by row, may belong to sets of this similarity or more."""
    share = size_a / (size_a + size_b)
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    equal = a.shape[1] - above - below
    grid = np.linspace(0, similarity, 41)
    differs = lambda x: np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)
    more = differs(np.clip(share[:, None] - np.outer(1 - share, grid), 0, 1))
    less = differs(np.clip(1 - share[:, None] - np.outer(share, grid), 0, 1))
    likelihood = above * np.log(more) + below * np.log(less) + equal * np.log(np.clip(1 - more - less, 1e-9, 1))
    fits = np.minimum(size_a, size_b) >= similarity * np.maximum(size_a, size_b) - 1e-6
    return fits & (likelihood.max(axis=1) - likelihood[:, -1] <= DOUBT)


def _parts(texts: list[str | None]) -> Iterator[list[bytes]]:
    part, held = [], 0
    for text in texts:
        part.append((text or "").encode("utf-8", "replace"))
        held += len(part[-1])
        if held >= CHUNK:
            yield part
            part, held = [], 0
    if part:
        yield part


def _set_key(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in _parts(batch.column("text").to_pylist()):
                sets = shingle_sets(part, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(part)), pa.array([_set_key(s) for s in sets]),
                     pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([r.tobytes() for r in registers(sets)], pa.binary())],
                    ["doc_id", "key", "n_shingles", "sketch"])
                at += len(part)

    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch.column("text").to_pylist()):
                sets = shingle_sets(part, width)
                yield pa.RecordBatch.from_arrays([pa.array([_set_key(s) for s in sets]),
                                                  pa.array([s.tobytes() for s in sets], pa.binary())], ["key", "shingles"])

    return run


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _likely(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 5000):
                part = batch.slice(at, 5000)
                fits = plausible(_rows(part.column("sketch_a"), np.uint16), _rows(part.column("sketch_b"), np.uint16),
                                 part.column("size_a").to_numpy(), part.column("size_b").to_numpy(), similarity)
                yield part.select(["a", "b"]).filter(pa.array(fits))

    return run


def _verified(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([a, b]))
                shared = np.count_nonzero(both[1:] == both[:-1])
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return run


def _forest(keys: np.ndarray, group: np.ndarray, sketches: np.ndarray, sets: list[np.ndarray], percent: int,
            second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join all classes of a bucket that are similar and not in one group yet; no more than it takes.

    second marks the classes of another block; if there are any, only pairs across are looked at.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    number, group = np.unique(np.concatenate(sets), return_inverse=True)[1], group.copy()
    bands = sketches.view(np.uint64)
    shared_band = int(np.argmax((bands == bands[0]).all(axis=0)))
    across = second.any() and not second.all()
    held = np.zeros(number.max() + 1, bool)
    for i in range(len(keys)):
        ask = group != group[i]
        ask[:i] = False
        ask &= (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        if across:
            ask &= second != second[i]
        if not ask.any():
            continue
        ask &= ~(bands[:, :shared_band] == bands[i, :shared_band]).any(axis=1)  # these meet in an earlier bucket
        held[number[starts[i]:starts[i] + sizes[i]]] = True
        for j in np.flatnonzero(ask):
            if group[j] != group[i]:
                shared = np.count_nonzero(held[number[starts[j]:starts[j] + sizes[j]]])
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    yield keys[i], keys[j]
                    group[group == group[j]] = group[i]
        held[number[starts[i]:starts[i] + sizes[i]]] = False


def _compared(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("work", "ascending"), ("key", "ascending")])
        work, keys, group, second = (table.column(c).to_numpy() for c in ("work", "key", "group", "second"))
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16).reshape(len(keys), -1)
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        edges = np.flatnonzero(np.concatenate([[True], work[1:] != work[:-1], [True]]))
        found = [link for a, b in zip(edges, edges[1:])
                 for link in _forest(keys[a:b], group[a:b], sketches[a:b], sets[a:b], percent, second[a:b])]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return run


def _pairs_with(pairs: DataFrame, table: DataFrame, **columns: str) -> DataFrame:
    """Add columns of table(key, ...) for both ends of pairs(a, b), under their new names with the end's letter."""
    for end in ("b", "a"):
        pairs = pairs.join(table.select(F.col("key").alias(end), *[F.col(c).alias(f"{n}_{end}") for n, c in columns.items()]), end)
    return pairs


class _Links:
    """Verified links between classes, collected in written tables."""

    def __init__(self, spark: SparkSession, classes: DataFrame, sets: DataFrame, settings: NearCopySettings, folder: str):
        self.spark, self.classes, self.sets, self.settings, self.folder = spark, classes, sets, settings, folder
        self.paths: list[str] = []

    def add(self, pairs: DataFrame) -> None:
        """Verify pairs(a, b) and keep those that are similar."""
        sized = _pairs_with(pairs, self.classes, sketch="sketch", size="n_shingles")
        likely = sized.mapInArrow(_likely(self.settings.percent / 100), "a long, b long")
        path = f"{self.folder}/pairs-{len(self.paths)}"
        likely.write.parquet(f"{path}-likely")
        likely = self.spark.read.schema("a long, b long").parquet(f"{path}-likely")
        _pairs_with(likely, self.sets, set="shingles").mapInArrow(_verified(self.settings.percent), "a long, b long") \
            .write.parquet(path)
        self.paths.append(path)

    def add_rest(self, entries: DataFrame) -> None:
        """Compare all classes of entries(bucket, key, group) that share a bucket but no group."""
        sized = entries.join(self.classes.select("key", "n_shingles"), "key")
        path = f"{self.folder}/rest"
        sized.write.parquet(f"{path}-entries")
        sized = self.spark.read.schema("key long, bucket long, group long, n_shingles long").parquet(f"{path}-entries")
        # A bucket too large for one task is cut into blocks, and each pair of blocks is a task's work.
        blocks = (sized.groupBy("bucket").agg(F.sum("n_shingles").alias("size"))
                  .withColumn("blocks", F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int")))
        parts = 1 + (blocks.agg(F.sum(F.col("size") * F.col("blocks"))).first()[0] or 0) // BLOCK_SHINGLES
        work = sized.join(blocks, "bucket").withColumn("own", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
        work = work.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        work = work.select("key", "group", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("work"),
                           (F.col("own") > F.col("other")).alias("second"))
        sets = self.classes.select("key", "sketch").join(self.sets, "key")
        (work.join(sets, "key").groupBy(F.pmod("work", F.lit(parts)).alias("part"))
         .applyInArrow(_compared(self.settings.percent), "a long, b long").write.parquet(path))
        self.paths.append(path)

    def groups(self) -> DataFrame:
        """(node, component) of all linked classes."""
        links = self.spark.read.schema("a long, b long").parquet(*self.paths)
        return connected_components(self.spark, links, f"{self.folder}/groups-{len(self.paths)}")


def _in_groups(entries: DataFrame, groups: DataFrame | None) -> DataFrame:
    """entries(bucket, key) with the group of each class, of buckets that hold classes of several groups."""
    if groups is not None:
        entries = (entries.join(groups.select(F.col("node").alias("key"), "component"), "key", "left")
                   .select("bucket", "key", F.coalesce("component", "key").alias("group")))
    else:
        entries = entries.withColumn("group", F.col("key"))
    several = entries.groupBy("bucket").agg(F.min("group").alias("x"), F.max("group").alias("y")).filter("x != y")
    return entries.join(several.select("bucket"), "bucket", "left_semi")


def _asked_centres(entries: DataFrame, number: int) -> DataFrame:
    """Pairs (a, b) of each class with up to CENTRES classes of other groups, the centres of buckets it is in."""
    names = [f"c{k}" for k in range(CENTRES)]
    # A centre is the smallest by a hash that changes with each round.
    centres = entries.groupBy("bucket").agg(*[
        F.min(F.struct(F.xxhash64("key", F.lit(number * CENTRES + k)), "key", "group")).alias(c) for k, c in enumerate(names)])
    asked = (entries.join(centres, "bucket").groupBy("key")
             .agg(*[F.min(F.when(F.col("group") != F.col(f"{c}.group"), F.col(c))).alias(c) for c in names]))
    both = asked.select("key", F.explode(F.array(*[F.col(f"{c}.key") for c in names])).alias("centre")).filter("centre is not null")
    return both.select(F.least("key", "centre").alias("a"), F.greatest("key", "centre").alias("b")).distinct()


def _band_keys(sketch: Column) -> Column:
    size = 2 * BAND_ROWS
    return F.explode(F.array(*[F.xxhash64(F.lit(k), F.substring(sketch, k * size + 1, size)) for k in range(BANDS)]))


def near_copy_groups(spark: SparkSession, docs: DataFrame, settings: NearCopySettings = NearCopySettings()) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of docs(doc_id, text).

    n_shingles is the number of distinct shingles. component_id is the smallest
    doc_id reachable over links, the document's own included. NULL, empty and
    blank texts have no shingles and are linked with nothing. Repeated rows get
    equal results. A row without doc_id links nothing; it gets the group of the
    documents with the same shingles, or NULL if there are none.
    """
    folder = work_folder(spark, "near_copies")
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, key long, n_shingles long, sketch binary"
    ids.mapInArrow(_sketch(settings.width), schema).write.parquet(f"{folder}/sketches")
    sketches = spark.read.schema(schema).parquet(f"{folder}/sketches")
    (sketches.filter("doc_id is not null and n_shingles > 0").groupBy("key")
     .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
     .write.parquet(f"{folder}/classes"))
    classes = spark.read.schema("key long, id long, n_shingles long, sketch binary").parquet(f"{folder}/classes")

    _in_groups(classes.select(_band_keys(F.col("sketch")).alias("bucket"), "key"), None) \
        .select("bucket", "key").write.parquet(f"{folder}/buckets")
    entries = spark.read.schema("bucket long, key long").parquet(f"{folder}/buckets")
    asked = classes.join(entries, "key", "left_semi").select(F.col("id").alias("doc_id"))
    # Different texts under one doc_id have different keys, and repeated rows the same.
    (ids.join(asked, "doc_id", "left_semi").mapInArrow(_full_sets(settings.width), "key long, shingles binary")
     .groupBy("key").agg(F.first("shingles").alias("shingles")).write.parquet(f"{folder}/sets"))
    sets = spark.read.schema("key long, shingles binary").parquet(f"{folder}/sets")

    links, groups = _Links(spark, classes, sets, settings, folder), None
    for number in range(ROUNDS):
        links.add(_asked_centres(_in_groups(entries, groups), number))
        groups = links.groups()
    links.add_rest(_in_groups(entries, groups))

    named = (classes.join(links.groups(), F.col("key") == F.col("node"), "left")
             .select("key", "id", F.coalesce("component", "key").alias("group")))
    named.write.parquet(f"{folder}/named")
    named = spark.read.schema("key long, id long, group long").parquet(f"{folder}/named")
    first = named.groupBy("group").agg(F.min("id").alias("component_id"))
    return (sketches.join(named.join(first, "group").select("key", "component_id"), "key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_first_copies(spark: SparkSession, docs: DataFrame, settings: NearCopySettings = NearCopySettings()) -> DataFrame:
    """docs, with all columns, without the near copies: of each group the document with the smallest doc_id stays."""
    copies = (near_copy_groups(spark, docs, settings).filter("doc_id != component_id")
              .select(F.col("doc_id").alias("_copy")).distinct())
    return docs.join(copies, docs["doc_id"] == F.col("_copy"), "left_anti")
