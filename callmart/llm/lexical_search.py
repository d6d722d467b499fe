"""Ranked search: the best documents for each of many queries, by the words they share.

Queries of one set, such as the items of a benchmark, have many words in common.
Scoring each by itself would add up the same words for every document again and
again. Here the additions are planned once for all queries:

1. The word sets that several queries share are mined: words that stand in the
   same queries form a set, and the two sets that stand together in most queries
   are joined, again and again. This gives a graph of partial sums.
2. The documents are read once, keeping only the counts of words that are asked.
3. For some hundred documents at a time every partial sum is worked out once, for
   all of them together, and each query adds up the few that it consists of.

Each task keeps the best documents of each query, so no pair of a document and a
query leaves it but those. A query set of any size is taken in blocks.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmart.session import work_folder

BLOCK_TERMS = 50_000  # words of the queries that are planned together
CELLS = 4_000_000  # partial sums held at a time, over documents and sets
MINED_SETS = 200  # sets of one query that are tried for joining; it only affects speed
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text: runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(LETTERS).split()


@dataclass(frozen=True)
class SearchPlan:
    """Partial sums that serve several queries.

    Rows 0 to len(vocabulary) - 1 stand for single terms. Each step (targets,
    parts, bounds) makes new rows: target i is the sum of the rows
    parts[bounds[i]:bounds[i + 1]]. The last step makes one row for each query.
    """

    queries: np.ndarray
    vocabulary: dict[bytes, int]
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    rows: int


def plan_queries(queries: list[tuple[int, set[bytes]]]) -> SearchPlan:
    """Mine the sets that queries share, and order the sums so that each is made after its parts."""
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*(words for _, words in queries))))}
    asked = defaultdict(list)
    for number, (_, words) in enumerate(queries):
        for word in words:
            asked[vocabulary[word]].append(number)
    same = defaultdict(list)
    for term in sorted(asked):
        same[tuple(asked[term])].append(term)
    parts: dict[int, list[int]] = {}
    rows, depth = len(vocabulary), defaultdict(int)
    holds: list[set[int]] = [set() for _ in queries]
    for numbers, members in same.items():
        if len(members) > 1 and len(numbers) > 1:
            parts[rows], depth[rows] = members, 1
            members, rows = [rows], rows + 1
        for number in numbers:
            holds[number].update(members)
    usage = Counter(row for held in holds for row in held)
    together = Counter()
    for held in holds:
        shared = sorted((r for r in held if usage[r] > 1), key=lambda r: (-usage[r], r))[:MINED_SETS]
        together.update((min(a, b), max(a, b)) for i, a in enumerate(shared) for b in shared[:i])
    for (a, b), _ in sorted(together.items(), key=lambda x: (-x[1], x[0])):
        both = [held for held in holds if a in held and b in held] if together[a, b] > 1 else []
        if len(both) > 1:
            parts[rows], depth[rows] = [a, b], 1 + max(depth[a], depth[b])
            for held in both:
                held -= {a, b}
                held.add(rows)
            rows += 1
    steps = []
    for level in range(1, max(depth.values(), default=0) + 1):
        steps.append(_step([(row, parts[row]) for row in parts if depth[row] == level]))
    steps.append(_step([(rows + number, sorted(held)) for number, held in enumerate(holds)]))
    return SearchPlan(np.array([q for q, _ in queries], np.int64), vocabulary, steps, rows + len(queries))


def _step(sums: list[tuple[int, list[int]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bounds = np.concatenate([[0], np.cumsum([len(p) for _, p in sums])])
    return np.array([row for row, _ in sums]), np.array([x for _, p in sums for x in p], np.int64), bounds


def _count_terms(vocabulary: dict[bytes, int]):
    """How often each document holds the terms that are asked, and how many terms it has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, keys = [], []
            for number, text in enumerate(batch.column("text")):
                words = terms(text.as_py())
                lengths.append(len(words))
                known = np.fromiter(map(vocabulary.get, words, [-1] * len(words)), np.int64, len(words))
                keys.append(known[known >= 0] + number * len(vocabulary))
            key, times = np.unique(np.concatenate(keys), return_counts=True)
            number, term = np.divmod(key, len(vocabulary))
            bounds = pa.array(np.searchsorted(number, np.arange(len(lengths) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(bounds, pa.array(term, pa.int32())),
                 pa.ListArray.from_arrays(bounds, pa.array(times, pa.int64()))], ["doc_id", "n_terms", "terms", "times"])

    return run


def _count_documents(size: int):
    """For each term the documents of this task that hold it; then the documents with terms, and all their terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            lengths = batch.column("n_terms").to_numpy()
            total[:size] += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
            total[size:] += np.count_nonzero(lengths), lengths.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(total)], ["term", "documents"])

    return run


def _sums(plan: SearchPlan, values: np.ndarray) -> np.ndarray:
    """Fill in the rows of all partial sums; return those of the queries."""
    for targets, parts, bounds in plan.steps:
        for target, start, stop in zip(targets, bounds, bounds[1:]):
            np.add.reduce(values[parts[start:stop]], axis=0, out=values[target])
    return values[plan.rows - len(plan.queries):]


def _best(found: np.ndarray, top: int) -> np.ndarray:
    """Of rows (query, score, document) the first `top` of each query, ordered by it."""
    found = found[:, np.lexsort((found[2], -found[1], found[0]))]
    starts = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - starts < top]


def _score(plan: SearchPlan, weights: np.ndarray, documents: int, all_terms: int, top: int):
    """The best documents of each query among those of this task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(CELLS // plan.rows, 1)
        best, least = np.empty((3, 0), np.int64), np.ones(len(plan.queries), np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, size):
                batch = whole.slice(at, size)
                ids, lengths = (batch.column(c).to_numpy() for c in ("doc_id", "n_terms"))
                term, times = (batch.column(c).flatten().to_numpy() for c in ("terms", "times"))
                number = np.repeat(np.arange(len(ids)), batch.column("terms").value_lengths().to_numpy())
                length = 10 + 90 * lengths * documents // all_terms
                values = np.zeros((plan.rows, len(ids)), np.int64)
                values[term, number] = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[number]))
                scores = _sums(plan, values)
                query, place = np.nonzero(scores >= least[:, None])
                best = _best(np.hstack([best, [query, scores[query, place], ids[place]]]), top)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == top)
                least[full] = best[1][np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(plan.queries[best[0]]), pa.array(best[2]), pa.array(best[1])],
                                         ["item_id", "doc_id", "score"])

    return run


def _blocks(queries: DataFrame) -> Iterable[list[tuple[int, set[bytes]]]]:
    """The queries with their terms, in blocks of bounded size."""
    block, size = [], 0
    for query, texts in queries.groupBy("item_id").agg(F.collect_set("text")).toLocalIterator():
        words = {t for text in texts for t in terms(text)}
        if words:
            block.append((query, words))
            size += len(words)
        if size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(spark: SparkSession, docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the `top` best docs(doc_id, text) of each of queries(item_id, text).

    A document scores for each term that it shares with the query, more if few
    documents hold the term, if it stands there often and if the document is
    short. Scores are whole numbers, so they don't depend on the order of
    addition. Documents that share no term of weight have no rank; equal scores
    rank by doc_id. Queries of one item_id are one query with the terms of all;
    without item_id or terms they find nothing. Each row of docs is a document,
    so a row that is there twice may take two ranks; NULL and empty texts have
    no terms, and rows without doc_id are left out.
    """
    folder, paths = work_folder(spark, "search"), []
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    queries = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("item_id is not null")
    for number, block in enumerate(_blocks(queries)):
        plan = plan_queries(block)
        size = len(plan.vocabulary)
        schema = "doc_id long, n_terms long, terms array<int>, times array<long>"
        docs.mapInArrow(_count_terms(plan.vocabulary), schema).write.parquet(f"{folder}/terms-{number}")
        counted = spark.read.schema(schema).parquet(f"{folder}/terms-{number}")
        held = np.zeros(size + 2, np.int64)
        for row in counted.mapInArrow(_count_documents(size), "term long, documents long").groupBy("term").sum().collect():
            held[row[0]] = row[2]
        documents, all_terms = map(int, held[size:])
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in held[:size]])
        found = (counted.filter("n_terms > 0")
                 .mapInArrow(_score(plan, weights, documents, all_terms, top), "item_id long, doc_id long, score long"))
        paths.append(f"{folder}/found-{number}")
        # First the best of each query within some of the tasks, then among all.
        _ranked(found.withColumn("part", F.spark_partition_id() % 100), top, "item_id", "part").write.parquet(paths[-1])
    if not paths:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = spark.read.schema("item_id long, doc_id long, score long").parquet(*paths)
    return _ranked(found, top, "item_id").select("item_id", "rank", "doc_id", "score")


def _ranked(found: DataFrame, top: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
