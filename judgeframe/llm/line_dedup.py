"""Dropping lines that many documents share.

1. Tasks hash the distinct line keys of each document to 128 bits and add up
   their counts before Spark sums them per key.
2. Keys found in enough documents are split into shards. For each shard a task
   builds a minimal perfect hash (levels of bit arrays) that numbers its keys
   without gaps, and compact arrays of fingerprints and counts in that order.
3. The most frequent keys go to every task: those with more than one in
   ``frequent_keys`` of all occurrences, so there are never more than that many.
   Documents probe their arrays in place.
4. If there are other keys, the hashes of the lines left are dealt to the shards
   and probe the arrays there; only the numbers of the lines found return to
   their texts. As frequent lines are settled before, no shard gets a hot key.

A line that is not in the index would need the same 64-bit fingerprint as the
one key in its slot to be taken for it.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from judgeframe.llm.work import free_name, pin, small_batches, text_bytes, text_column as to_text

_COUNTED_KEYS = 200_000
_SHARD_KEYS = 1 << 17
_SHARD_LINES = 1 << 20  # that probe one shard, on average


def _key(line: bytes) -> bytes:
    """The line without ASCII white space around it, in ASCII lower case."""
    return line.strip(b" \t\n\r\x0b\x0c").lower()


def _hash(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _mix(high: np.ndarray, low: np.ndarray, level: int) -> np.ndarray:
    """A fresh 64-bit hash of 128-bit keys for each level."""
    x = high ^ (low * np.uint64(2 * level + 1) + np.uint64(0x9E3779B97F4A7C15 * (level + 1) & 0xFFFFFFFFFFFFFFFF))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers a fixed set of distinct 128-bit keys from 0 without gaps.

    On each level keys hash into a bit array; keys alone in their place stay,
    the others go on to the next level. A key's number is the count of set bits
    before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = []
        start = 0
        for bits in levels:
            counts = np.bitwise_count(bits).astype(np.int64)
            self.before.append(start + np.cumsum(counts) - counts)
            start += int(counts.sum())

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray, spread: float = 1.6) -> PerfectHash:
        levels = []
        while len(high):
            places = 64 * (int(spread * len(high)) // 64 + 1)
            place = _mix(high, low, len(levels)) % np.uint64(places)
            alone = np.bincount(place.astype(np.int64), minlength=places) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            again = ~alone[place.astype(np.int64)]
            high, low = high[again], low[again]
        return cls(levels)

    def __call__(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Each key's number; keys outside the set get some number or -1."""
        number = np.full(len(high), -1, np.int64)
        rest = np.arange(len(high))
        for level, (bits, before) in enumerate(zip(self.levels, self.before)):
            place = _mix(high[rest], low[rest], level) % np.uint64(64 * len(bits))
            word, bit = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            found = (bits[word] >> bit) & np.uint64(1) == 1
            below = bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            number[rest[found]] = (before[word] + np.bitwise_count(below))[found]
            rest = rest[~found]
        return number


def count_lines(df: DataFrame, text_column: str, min_chars: int) -> DataFrame:
    """The number of rows in which each line key occurs: ``high``, ``low`` (its hash) and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            keys = np.frombuffer(b"".join(map(_hash, found)), "<i8").reshape(-1, 2)
            return pa.RecordBatch.from_arrays(
                [pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(list(found.values()), pa.int64())],
                names=["high", "low", "n"])

        found: Counter[bytes] = Counter()
        for batch in small_batches(batches):
            for text in text_bytes(batch.column(0)):
                keys = set(map(_key, text.split(b"\n"))) if text else ()
                found.update(k for k in keys if k and (min_chars < 2 or len(k.decode("utf-8", "replace")) >= min_chars))
                if len(found) > _COUNTED_KEYS:
                    yield rows()
                    found.clear()
        yield rows()

    counts = df.select(text_column).mapInArrow(count, "high long, low long, n long")
    return counts.groupBy("high", "low").agg(F.sum("n").alias("n"))


def build_index(keys: DataFrame, n_shards: int) -> DataFrame:
    """The index over ``high``, ``low`` and ``n``, one row for each shard that has keys."""

    def build(shard: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        high, low = (rows[c].to_numpy(np.int64).view(np.uint64) for c in ("high", "low"))
        numbers = PerfectHash.build(high, low)
        place = numbers(high, low)
        prints, counts = np.empty(len(rows), "<u8"), np.empty(len(rows), "<u4")
        prints[place] = low
        counts[place] = np.minimum(rows["n"], 0xFFFFFFFF)
        return pd.DataFrame({"shard": [shard[0]], "levels": [[x.tobytes() for x in numbers.levels]],
                             "prints": [prints.tobytes()], "counts": [counts.tobytes()]})

    return keys.withColumn("shard", F.pmod("high", F.lit(n_shards)).cast("int")).groupBy("shard").applyInPandas(
        build, "shard int, levels array<binary>, prints binary, counts binary")


class Shard:
    """The arrays of one shard."""

    def __init__(self, levels: list[bytes], prints: bytes, counts: bytes):
        self.numbers = PerfectHash([np.frombuffer(x, "<u8") for x in levels])
        self.prints, self.counts = np.frombuffer(prints, "<u8"), np.frombuffer(counts, "<u4")

    def repeated(self, high: np.ndarray, low: np.ndarray, min_documents: int) -> np.ndarray:
        """Which keys are in the shard with at least this count."""
        number = self.numbers(high, low)
        return (number >= 0) & (self.prints[number] == low) & (self.counts[number] >= min_documents)


def _probe(shards: dict[int, Shard], n_shards: int, lines: list[list[bytes]], min_documents: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all lines of some texts, in two columns, and which of them the shards know as repeated."""
    keys = np.frombuffer(b"".join(_hash(_key(x)) for found in lines for x in found), "<u8").reshape(-1, 2)
    high, low = np.ascontiguousarray(keys[:, 0]), np.ascontiguousarray(keys[:, 1])
    shard = high.view(np.int64) % n_shards
    gone = np.zeros(len(keys), bool)
    for k, arrays in shards.items():
        own = np.flatnonzero(shard == k)
        gone[own] = arrays.repeated(high[own], low[own], min_documents)
    return keys, gone


def _split(texts: list[bytes | None]) -> list[list[bytes]]:
    return [text.split(b"\n") if text else [] for text in texts]


def drop_repeated_lines(df: DataFrame, min_documents: int = 10, min_chars: int = 1, text_column: str = "text",
                        frequent_keys: int = 1 << 20) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_documents`` rows of ``df``.

    A key is the line without ASCII white space at its ends, in ASCII lower
    case. Keys shorter than ``min_chars`` characters always stay; so does the
    one empty line of a null or empty text, and a null text stays null. All
    columns are kept; ``n_lines`` (before dropping) and ``n_dropped`` are added
    or replaced. A text that loses all its lines becomes empty. Repeated rows
    count as often as they occur; an empty table stays empty.

    At most ``frequent_keys`` keys, of about 20 bytes each, are sent to every task.
    """
    df = df.drop("n_lines", "n_dropped")
    seen = Observation()
    counts = count_lines(df, text_column, max(1, min_chars)).observe(seen, F.sum("n").alias("lines"))
    keys = pin(counts.where(F.col("n") >= min_documents), "line-keys")
    occurrences = keys.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") > occurrences // frequent_keys

    n_shards = -(-frequent_keys // _SHARD_KEYS)
    arrays = df.sparkSession.sparkContext.broadcast(
        [(r["shard"], r["levels"], r["prints"], r["counts"]) for r in build_index(keys.where(frequent), n_shards).collect()])

    def shards() -> dict[int, Shard]:
        return {k: Shard(*found) for k, *found in arrays.value}

    found_later = free_name(df, "__dropped")
    others = keys.where(~frequent)
    if others.isEmpty():
        marked = df.withColumn(found_later, F.lit(None).cast("array<int>"))
    else:
        found = _probe_shards(df.select(text_column), others, shards, n_shards, min_documents, seen.get["lines"])
        key = free_name(df, "__text")
        marked = df.withColumn(key, _text_key(text_column)).join(found.toDF(key, found_later), key, "left").select(*df.columns, found_later)

    at = df.columns.index(text_column)
    schema = T.StructType([*df.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shards()
        for batch in small_batches(batches):
            texts = text_bytes(batch.column(at))
            lines = _split(texts)
            _, gone = _probe(known, n_shards, lines, min_documents)
            n_dropped, start = [], 0
            for place, (found, later) in enumerate(zip(lines, batch.column(batch.num_columns - 1).to_pylist())):
                own = gone[start:start + len(found)]
                start += len(found)
                if later:
                    own[later] = True
                n_dropped.append(int(own.sum()))
                if n_dropped[-1]:
                    texts[place] = b"\n".join(x for x, dropped in zip(found, own) if not dropped)
            columns = batch.columns[:-1]
            columns[at] = to_text(texts)
            n_lines = [max(1, len(found)) for found in lines]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                                             names=schema.names)

    return marked.mapInArrow(finish, schema)


def _text_key(text_column: str) -> Column:
    """16 bytes that stand for a text."""
    return F.substring(F.unhex(F.sha2(F.col(text_column).cast("binary"), 256)), 1, 16)


def _probe_shards(texts: DataFrame, keys: DataFrame, frequent: Callable[[], dict[int, Shard]], n_frequent: int, min_documents: int,
                  n_lines: int) -> DataFrame:
    """The numbers of the lines of each text that are among ``keys``: ``text`` (its key) and ``lines``.

    Lines that the ``frequent`` shards know are left out.
    """
    n_shards = max(1, -(-n_lines // _SHARD_LINES))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent()
        for batch in small_batches(batches):
            lines = _split(text_bytes(batch.column(1)))
            hashes, gone = _probe(known, n_frequent, lines, min_documents)
            left = np.flatnonzero(~gone)
            sizes = np.array(list(map(len, lines)), np.int64)
            text = np.repeat(np.arange(len(lines)), sizes)
            number = np.arange(len(gone)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            hashes = hashes[left].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[:, 0] % n_shards, pa.int32()), pa.array(hashes[:, 0]), pa.array(hashes[:, 1]),
                 batch.column(0).take(pa.array(text[left])), pa.array(number[left], pa.int32())],
                names=["shard", "high", "low", "text", "line"])

    def look_up(lines: pa.Table, index: pa.Table) -> pa.Table:
        if not index.num_rows:
            return lines.select(["text", "line"]).slice(0, 0)
        arrays = Shard(*(index.column(c)[0].as_py() for c in ("levels", "prints", "counts")))
        high, low = (lines.column(c).to_numpy().view(np.uint64) for c in ("high", "low"))
        return lines.select(["text", "line"]).filter(pa.array(arrays.repeated(high, low, min_documents)))

    dealt = texts.select(_text_key(texts.columns[0]), texts.columns[0]).mapInArrow(
        deal, "shard int, high long, low long, text binary, line int")
    found = dealt.groupBy("shard").cogroup(build_index(keys, n_shards).groupBy("shard")).applyInArrow(look_up, "text binary, line int")
    return found.groupBy("text").agg(F.collect_set("line").alias("lines"))
