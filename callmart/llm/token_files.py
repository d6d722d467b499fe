"""Token ids in bit-packed files.

Texts are encoded and their ids written with the fewest bits that hold the
vocabulary, in blocks. A table of blocks stands for the file: each row holds
the packed ids of consecutive documents with their ids and end offsets, so one
document can be read by its block alone, and a block unpacks with a few numpy
operations. Spark writes and reads the rows, so any store it reaches will do.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_IDS = 1 << 20
SCHEMA = ("shard int, block int, first_id long, n_ids long, width int, "
          "doc_ids array<long>, ends array<long>, packed binary")


def pack(ids: np.ndarray, width: int) -> bytes:
    """ids in `width` bits each, lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids.astype(np.uint64)[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """The ids start to stop (exclusive) of a packed block, read without the rest of it."""
    if width in (8, 16, 32):
        return np.frombuffer(packed, f"<u{width // 8}")[start:stop].astype(np.uint32)
    low, high = start * width // 8, -(-stop * width // 8)
    bits = np.unpackbits(np.frombuffer(packed, np.uint8)[low:high], bitorder="little")[start * width - 8 * low:]
    bits = bits[:(stop - start) * width].reshape(-1, width).astype(np.uint32)
    return (bits << np.arange(width, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


class _Words(dict):
    """Word to its number in the encoder; a word that isn't there is encoded once."""

    def __init__(self, encoder: TextEncoder, before: str):
        self.encoder, self.before = encoder, before

    def __missing__(self, word: str) -> int:
        number = self[word] = self.encoder.add(self.before, word)
        return number


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    The tokenizer splits a text before it merges characters, and never joins
    what stands on either side of a single space or line break. So a text is the
    ids of its words, each with the space before it. A text with white space in
    a row is encoded whole.
    """

    REMEMBERED = 400_000
    PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
    SPACES = re.compile(r"\s\s")

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the vocabulary writes as themselves
        rest = [b for b in range(256) if b not in shown]
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}
        self.space, self.merge = self.letters[32], self.tokenizer.model.tokenize
        self.forget()

    def forget(self) -> None:
        self.ids, self.ends = array("I"), array("I", [0])
        self.first, self.spaced = _Words(self, ""), _Words(self, " ")
        self.parts: dict[str, bytes] = {}
        self.line_break = self.add("", "\n")

    def _part(self, text: str) -> bytes:
        found = self.parts.get(text)
        if found is None:
            written = (text.replace(" ", self.space) if text.isascii()
                       else text.encode().decode("latin-1").translate(self.letters))
            found = self.parts[text] = array("I", [t.id for t in self.merge(written)]).tobytes()
        return found

    def add(self, before: str, word: str) -> int:
        plain = self.PLAIN.fullmatch(word)
        if plain:
            head, tail = plain.groups()
            self.ids.frombytes(self._part(before + head))
            if tail:
                self.ids.frombytes(self._part(tail))
        else:
            self.ids.extend(self.tokenizer.encode(before + word, add_special_tokens=False).ids)
        self.ends.append(len(self.ids))
        return len(self.ends) - 2

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; NULL has none."""
        if len(self.ends) > self.REMEMBERED:
            self.forget()
        numbers = []
        for text in texts:
            if not text or self.SPACES.search(text) or any(s in text for s in self.special):
                numbers.append(None)
                continue
            found: list[int] = []
            for line in text.split("\n"):
                first, *rest = line.split(" ")
                found.append(self.first[first])
                found += map(self.spaced.__getitem__, rest)
                found.append(self.line_break)
            numbers.append(np.array(found[:-1]))
        ids, ends = np.array(self.ids, np.uint32), np.array(self.ends, np.int64)
        return [self._gather(n, ids, ends) if n is not None else self._whole(t) for n, t in zip(numbers, texts)]

    def _whole(self, text: str | None) -> np.ndarray:
        return np.array(self.tokenizer.encode(text or "", add_special_tokens=False).ids, np.uint32)

    @staticmethod
    def _gather(numbers: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        starts = ends[numbers]
        lengths = ends[numbers + 1] - starts
        after = np.cumsum(lengths)
        return ids[np.repeat(starts - (after - lengths), lengths) + np.arange(after[-1])]


def _blocks(tokenizer_json: str, end_id: int, width: int):
    """A task's documents, in order, as packed blocks."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard = TextEncoder(tokenizer_json), TaskContext.get().partitionId()
        first, block, ids, docs = 0, 0, [], []

        def flush() -> pd.DataFrame:
            joined = np.concatenate(ids)
            return pd.DataFrame({"shard": [shard], "block": [block], "first_id": [first], "n_ids": [len(joined)],
                                 "width": [width], "doc_ids": [docs], "ends": [np.cumsum([len(x) for x in ids])],
                                 "packed": [pack(joined, width)]})

        held = 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                for doc_id, found in zip(part["doc_id"], encoder.encode(list(part["text"]))):
                    ids.append(np.append(found, np.uint32(end_id)))
                    docs.append(None if pd.isna(doc_id) else int(doc_id))
                    held += len(ids[-1])
                    if held >= BLOCK_IDS:
                        yield flush()
                        first, block, ids, docs, held = first + held, block + 1, [], [], 0
        if ids:
            yield flush()

    return write


def write_token_file(spark: SparkSession, docs: DataFrame, path: str, tokenizer_file: str | None = None,
                     end_id: int = 0, order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode docs(doc_id, text), in ascending order of the `order` columns, into a new file at path; returns its blocks.

    Each document is followed by end_id; NULL and empty texts have that id
    alone. tokenizer_file defaults to byte_bpe_50k.json in the folder
    TOKENIZER_DIR names. Documents equal in the order columns follow each other
    in any order.
    """
    source = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(source, encoding="utf-8") as f:
        tokenizer_json = f.read()
    width = max(end_id, Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1).bit_length()
    (docs.select(*[F.col(c).alias(f"order_{i}") for i, c in enumerate(order)],
                 F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(*[f"order_{i}" for i in range(len(order))])
     .sortWithinPartitions(*[f"order_{i}" for i in range(len(order))])
     .select("doc_id", "text")
     .mapInPandas(_blocks(tokenizer_json, end_id, width), SCHEMA)
     .write.parquet(path))
    return read_token_file(spark, path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a token file, each with `start`, the number of ids in the whole file before it."""
    blocks = spark.read.schema(SCHEMA).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (blocks.join(shards.select("shard", before.alias("before")), "shard")
            .withColumn("start", F.col("before") + F.col("first_id")).drop("before"))


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            ids = unpack(row.packed, row.width, 0, row.n_ids)
            ends = np.asarray(row.ends)
            starts = np.concatenate([[0], ends[:-1]])
            yield pd.DataFrame({
                "doc_id": pd.array([None if pd.isna(d) else int(d) for d in row.doc_ids], "Int64"),
                "start": row.start + starts, "n_tokens": ends - starts,
                "ids_crc32": [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]})


def token_documents(blocks: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document in a token file, from its unpacked ids.

    start counts the ids of all documents before it, n_tokens includes the end
    id, and ids_crc32 is the checksum of the ids as little-endian 32-bit numbers.
    """
    return blocks.select("start", "n_ids", "width", "doc_ids", "ends", "packed").mapInPandas(
        _documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
