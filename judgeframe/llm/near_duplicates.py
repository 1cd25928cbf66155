"""Near-duplicate texts by order min-hashing.

A text is its sequence of ``words`` -word shingles; a shingle that occurs again
is labelled with its occurrence, so all are distinct. Each of several hash
functions picks the few shingles with the smallest values and keeps them *in
text order*; texts whose picks agree share a bucket. Agreement needs the same
shingles in the same order, which makes it sensitive to edits and to moved
passages, and rare between texts that share only a passage. In short texts one
edit changes a large part of the shingles, so fewer are picked there.

Texts with the same words form one class from the start; only one text of each
class goes on. A text is first compared with one text, the first of its buckets
that it shares most with. Then the texts of a bucket are compared with its first
few, in later rounds with many more, if they are not yet connected to them.
A bucket is done when all its texts are connected or have been compared, so no
link is lost, and a large group of copies takes one comparison each. Only texts
that cannot be linked are not compared: their numbers of shingles are too far apart, or
their bitmaps are. In a text's bitmap each shingle flips one bit, so two bitmaps never
differ in more bits than there are shingles that only one of the texts has. With the
defaults, two texts right at the similarity limit share no bucket at most about
once in 80,000 times, whatever their length.

Two texts are linked if an alignment within a band keeps enough of their
shingles: kept shingles / (all shingles of both - kept) >= ``similarity``.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from judgeframe.llm.components import connected_components
from judgeframe.llm.work import list_column, pin, small_batches, text_bytes

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SKETCHED = 1 << 21  # hash values held at once for one text
_SHORT = 16  # shingles of a text for which fewer are picked
_SHORT_PICKS = 2
_MOST_BITS = 1 << 14  # of a bitmap


class _WordHashes(dict):
    """A 64-bit number for every word, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 250_000:
            self.clear()
        self[word] = found = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return found


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: bytes, words: int, hashes: dict[bytes, int]) -> np.ndarray:
    """The hashes of a text's shingles in order, each labelled with its occurrence.

    Words are separated by ASCII white space, in ASCII lower case. A text with
    fewer words has one shingle of all its words, one without words has none.
    """
    found = np.array(list(map(hashes.__getitem__, text.lower().split())), np.uint64)
    if not len(found):
        return found
    size = min(words, len(found))
    rolled = np.zeros(len(found) - size + 1, np.uint64)
    for k in range(size):
        rolled = rolled * _ODD + found[k:len(found) - size + 1 + k]
    rolled = _mix(rolled)
    order = np.argsort(rolled, kind="stable")
    again = rolled[order][1:] == rolled[order][:-1]
    if again.any():
        place = np.arange(len(order))
        first = np.maximum.accumulate(np.where(np.concatenate([[True], ~again]), place, 0))
        rolled[order] = _mix(rolled[order] + (place - first).astype(np.uint64) * _ODD)
    return rolled


def sketch(found: np.ndarray, sketches: int, picks: int) -> np.ndarray:
    """One bucket per hash function: a hash of its smallest shingles in text order."""
    picks = min(picks, len(found))
    seeds = np.arange(1, sketches + 1, dtype=np.uint64) * _ODD
    at_once = max(1, _SKETCHED // len(found))
    buckets = []
    for start in range(0, sketches, at_once):
        seed = seeds[start:start + at_once, None]
        values = (found ^ seed) * _ODD
        values ^= values >> np.uint64(29)
        values *= np.uint64(0xD6E8FEB86659FD93)
        at = np.sort(np.argpartition(values, picks - 1, axis=1)[:, :picks], axis=1)
        bucket = seed[:, 0]
        for value in np.take_along_axis(values, at, axis=1).T:
            bucket = _mix(bucket * _ODD + value)
        buckets.append(bucket)
    return np.concatenate(buckets).view(np.int64)


def buckets_of(found: np.ndarray, sketches: int, picks: int, similarity: float) -> np.ndarray:
    """The buckets of a text. One that can be linked with both short and longer texts has those of both."""
    kinds = []
    if len(found) >= similarity * _SHORT:
        kinds.append(sketch(found, sketches, picks))
    if 0 < len(found) <= _SHORT:
        kinds.append(sketch(found, sketches, min(picks, _SHORT_PICKS)))
    return np.unique(np.concatenate(kinds)) if kinds else np.empty(0, np.int64)


def shingle_bitmap(found: np.ndarray) -> np.ndarray:
    """A bitmap with about four bits for each shingle, in which every shingle flips one."""
    bits = min(_MOST_BITS, max(256, 1 << (len(found) * 3).bit_length()))
    flipped = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flipped.astype(np.uint8)).view(np.int64)


def differing_bits(a: Column, b: Column) -> Column:
    """In how many bits two bitmaps differ, the larger one folded to the size of the smaller."""
    words = F.least(F.size(a), F.size(b))

    def folded(bitmap: Column) -> Column:
        halves = F.zip_with(F.slice(bitmap, F.lit(1), words), F.slice(bitmap, words + 1, words), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bitmap) > words, halves).otherwise(bitmap)

    return F.aggregate(F.zip_with(folded(a), folded(b), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)


def aligned_similarity(a: np.ndarray, b: np.ndarray, similarity: float) -> float:
    """The share of shingles that the best alignment within a band keeps.

    The band holds every alignment that can reach ``similarity``. As labelled
    shingles are distinct, the best alignment is the longest increasing run of
    matching places.
    """
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if len(in_a) < similarity * (len(a) + len(b) - len(in_a)):
        return len(in_a) / (len(a) + len(b) - len(in_a))
    near = np.abs(in_a - in_b) <= (1 - similarity) * max(len(a), len(b)) + 1
    in_a, in_b = in_a[near], in_b[near]
    ends: list[int] = []
    for place in in_a[np.argsort(in_b)].tolist():
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return len(ends) / (len(a) + len(b) - len(ends))


def near_duplicates(df: DataFrame, words: int = 5, similarity: float = 0.8, sketches: int = 24, picks: int = 4,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of near-duplicate texts each row belongs to.

    Returns the id, ``group_id`` (the smallest id of all texts connected by
    links; its own for a text alone) and ``kept`` (id = group_id), one row per
    input row. Texts without words, null ones included, link with nothing. Rows
    without an id take part in no group and are kept. Rows repeated with one id
    get the same answer if their texts are equal.
    """
    kind = df.schema[id_column].dataType
    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed_schema = T.StructType([T.StructField("id", kind), T.StructField("words", T.BinaryType()),
                                  T.StructField("size", T.IntegerType()), T.StructField("buckets", T.ArrayType(T.LongType())),
                                  T.StructField("bitmap", T.ArrayType(T.LongType()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in small_batches(batches):
            digests, sizes, buckets, bitmaps = [], [], [], []
            for text in text_bytes(batch.column(1)):
                found = shingles(text or b"", words, hashes)
                digests.append(hashlib.blake2b(b" ".join(text.lower().split()), digest_size=16).digest() if len(found) else None)
                sizes.append(len(found))
                buckets.append(buckets_of(found, sketches, picks, similarity))
                bitmaps.append(shingle_bitmap(found))
            lists = [list_column(np.concatenate(c) if c else np.empty(0, np.int64), list(map(len, c)), pa.int64()) for c in (buckets, bitmaps)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(sizes, pa.int32()), *lists], names=signed_schema.names)

    signed = pin(rows.mapInArrow(sign, signed_schema), "text-sketches")
    with_words = signed.where("id is not null and words is not null")
    classes = with_words.groupBy("words").agg(F.min(F.struct("id", "size", "buckets", "bitmap")).alias("first"))
    classes = pin(classes.select("words", "first.*"), "text-classes")
    members = classes.select("id", "size", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    open_members = pin(members.join(shared, "bucket"), "buckets")
    components = None
    pivots, best_only = 1, True
    while not open_members.isEmpty():
        # One row per open bucket and pivot: the window keeps only the first few of each group before the shuffle.
        order = Window.partitionBy("bucket").orderBy("id")
        placed = open_members.withColumn("place", F.row_number().over(order))
        first = placed.where(F.col("place") <= pivots).select("bucket", F.col("id").alias("pivot"), F.col("size").alias("pivot_size"),
                             *([F.col(c).alias(f"pivot_{c}") for c in ("component", "bitmap")] if not best_only else []))
        # Even if all shingles of the shorter text are kept, their share is at most the ratio of the sizes.
        ratio = F.least("size", "pivot_size") / F.greatest("size", "pivot_size")
        pairs = open_members.join(first, "bucket").where((F.col("id") != F.col("pivot")) & (ratio >= similarity))
        if not best_only:
            # Shingles that only one of two linked texts has are at most this share of all shingles of both.
            apart = (1 - similarity) / (1 + similarity) * (F.col("size") + F.col("pivot_size")) + 1e-6  # for rounding at the limit
            pairs = pairs.where((F.col("component") != F.col("pivot_component")) & (differing_bits(F.col("bitmap"), F.col("pivot_bitmap")) <= apart))
        pairs = pairs.groupBy(F.greatest("id", "pivot").alias("a"), F.least("id", "pivot").alias("b")).agg(F.count("*").alias("n"))
        if best_only:
            # The text it shares most buckets with settles most texts.
            pairs = pairs.groupBy("a").agg(F.max(F.struct("n", "b")).alias("best")).select("a", "best.b")
        found = pin(_verified(pairs.select("a", "b"), rows, words, similarity), "links")
        if not found.isEmpty():
            components = connected_components(found.union(components) if components else found)
        if not best_only:
            open_members = placed.where(F.col("place") > pivots)
        if best_only:
            # The texts that are settled now, most of them, never need their bitmaps.
            bitmaps = classes.select("id", "bitmap")
        pivots *= 4 if best_only else 32  # few pairs are left that the bitmaps let through
        open_members = open_members.select("bucket", "id", "size", *([] if best_only else ["bitmap"]))
        if components:
            open_members = open_members.join(components.withColumnRenamed("node", "id"), "id", "left")
            open_members = open_members.withColumn("component", F.coalesce("component", "id"))
        else:
            open_members = open_members.withColumn("component", F.col("id"))
        split = open_members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        open_members = open_members.join(split.where("low != high").select("bucket"), "bucket")
        open_members = pin(open_members.join(bitmaps, "id") if best_only else open_members, "buckets")
        best_only = False

    grouped = signed.select("id", "words").join(classes.select("words", F.col("id").alias("first")), "words", "left")
    if components:
        grouped = grouped.join(components.withColumnRenamed("node", "first"), "first", "left")
    else:
        grouped = grouped.withColumn("component", F.lit(None).cast(kind))
    group = F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id"))
    return grouped.select(F.col("id").alias(id_column), group.alias("group_id"), group.eqNullSafe(F.col("id")).alias("kept"))


def _verified(pairs: DataFrame, rows: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` of ids whose texts are similar enough."""
    schema = T.StructType([rows.schema["id"], T.StructField("shingles", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in small_batches(batches):
            found = [shingles(t or b"", words, hashes).astype("<u4").tobytes() for t in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=schema.names)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = zip(*(batch.column(c).to_pylist() for c in ("text_a", "text_b")))
            keep = [aligned_similarity(_distinct(a), _distinct(b), similarity) >= similarity for a, b in texts]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = pin(pairs, "pairs")
    needed = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "id")
    texts = pin(rows.join(needed, "id", "left_semi").mapInArrow(cut, schema).dropDuplicates(["id"]), "shingles")
    full = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return full.select("a", "b", "text_a", "text_b").mapInArrow(verify, pairs.schema)


def _distinct(shingles_of_text: bytes) -> np.ndarray:
    """The stored shingles; of two that look equal in 32 bits the second gets another value."""
    found = np.frombuffer(shingles_of_text, "<u4").astype(np.uint64)
    order = np.argsort(found, kind="stable")
    found[order[1:][found[order][1:] == found[order][:-1]]] += np.uint64(1 << 32)
    return found
