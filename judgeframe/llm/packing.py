"""Packing documents into training sequences of a fixed length.

Documents are tokenized and cut into pieces no longer than a sequence. How
pieces combine depends only on their lengths, so the plan is made from the
histogram of lengths, which has at most one entry per possible length:

1. *Exact complements.* For the longest lengths first, the gap a piece leaves
   is looked up as a single length, as a sum of two and as a sum of three
   lengths that are still available, and the combination is used as often as
   the counts allow.
2. *Best fit.* What has no exact complement is filled with the longest pieces
   that still fit.

Every step uses up a length, so the plan stays small whatever the input. Spark
ranks the pieces of each length, and a piece's rank says which copy of which
combination it belongs to.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from judgeframe.llm.work import small_batches, text_bytes
from judgeframe.operators.ranking import rank_within

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_SPACES = re.compile(r"\s\s")
# Where the byte-level tokenizer splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CACHED_WORDS = 250_000
_RANK_BITS = 44


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, word by word.

    The tokenizer starts a new token at every space between two visible
    characters, so the words of a text can be encoded apart and remembered.
    """

    def __init__(self, ranks: dict[bytes, int]):
        from tiktoken import Encoding

        self._encoding = Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._ids: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        split = []
        for text in texts:
            words = _BETWEEN_WORDS.split(text) if _SPACES.search(text) else text.split(" ")
            split.append([words[0], *[" " + w for w in words[1:]]])
        if len(self._ids) > _CACHED_WORDS:
            self._ids = {}
        for word in set().union(*split).difference(self._ids):
            self._ids[word] = array("I", self._encoding.encode_ordinary(word)).tobytes()
        return [b"".join(map(self._ids.__getitem__, words)) for words in split]


def cut_pieces(df: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 0,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize texts, end each with ``end_id`` and cut them into pieces.

    ``tokenizer_file`` lists the tokens of a byte-level BPE in base64 with their
    ranks, which are their ids.

    Returns, per piece, the row's id, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length`` and ``ids`` (little-endian unsigned 32-bit
    numbers). Only texts longer than ``length`` are cut; their first piece takes
    the remainder, all others are full. A null or empty text is one piece that
    holds just the end. Repeated rows and null ids are kept as they are.
    """
    with open(tokenizer_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    tokenizer = df.sparkSession.sparkContext.broadcast(ranks)
    end = np.array([end_id], "<u4").tobytes()
    schema = T.StructType([
        T.StructField(id_column, df.schema[id_column].dataType),
        T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer.value)
        for batch in small_batches(batches):
            rows, piece, start, size, ids = [], [], [], [], []
            texts = [(t or b"").decode("utf-8", "replace") for t in text_bytes(batch.column(1))]
            for row, encoded in enumerate(encoder.encode(texts)):
                encoded += end
                n = len(encoded) // 4
                stop = (n - 1) % length + 1
                begin = 0
                while begin < n:
                    rows.append(row)
                    piece.append((begin + length - 1) // length)
                    start.append(begin)
                    size.append(stop - begin)
                    ids.append(encoded[4 * begin:4 * stop])
                    begin, stop = stop, stop + length
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(size, pa.int64()), pa.array(ids, pa.binary())], names=schema.names)

    return df.select(id_column, text_column).mapInArrow(cut, schema)


def _exact_complement(left: np.ndarray, gap: int, most: int = 3) -> list[int] | None:
    """Up to ``most`` available lengths that add up to exactly ``gap``."""
    if gap == 0:
        return []
    if left[gap]:
        return [gap]
    if most == 1:
        return None
    if most == 2:
        larger = np.arange((gap + 1) // 2, gap)
        found = larger[(left[gap - larger] > 0) & (left[larger] > (2 * larger == gap))]
        return [int(found[0]), gap - int(found[0])] if len(found) else None
    if pair := _exact_complement(left, gap, 2):
        return pair
    for first in np.flatnonzero(left[:gap])[::-1]:
        if 3 * first < gap:
            break
        left[first] -= 1
        rest = _exact_complement(left, gap - first, 2)
        left[first] += 1
        if rest:
            return [int(first), *rest]
    return None


def _best_fit(left: np.ndarray, gap: int) -> list[int]:
    """The longest available lengths that fit into ``gap``, one after another."""
    chosen = []
    left = left.copy()
    while gap and len(fits := np.flatnonzero(left[:gap + 1])):
        times = int(min(left[fits[-1]], gap // fits[-1]))
        chosen += [int(fits[-1])] * times
        left[fits[-1]] -= times
        gap -= times * int(fits[-1])
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Combinations of piece lengths, each with the number of sequences it fills."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    for fill in (_exact_complement, _best_fit):
        for longest in range(capacity, 0, -1):
            while left[longest]:
                left[longest] -= 1
                rest = fill(left, capacity - longest)
                left[longest] += 1
                if rest is None:
                    break
                uses = Counter([longest, *rest])
                copies = int(min(left[n] // times for n, times in uses.items()))
                for n, times in uses.items():
                    left[n] -= times * copies
                plan.append((uses, copies))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 2048, order: tuple[str, ...] = ("doc_id", "piece"),
                row_id: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    ``pieces`` should be a stored table, as it is read twice. ``order`` decides
    which of several equally long pieces comes first, so the result does not
    depend on how the rows are partitioned; rows equal in it are
    interchangeable. Existing columns of the two names are replaced. An empty
    table stays empty.

    With ``row_id``, a column of unique values, only it, the length and the
    order are ranked; wide columns such as the ids join back by it.
    """
    pieces = pieces.drop("sequence_id", "offset")
    if row_id is not None:
        narrow = pieces.select(*dict.fromkeys([row_id, "length", *order]))
        places = pack_pieces(narrow, capacity, order).select(row_id, "sequence_id", "offset")
        return pieces.join(places, row_id).select(*pieces.columns, "sequence_id", "offset")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots, taken, sequence = [], Counter(), 0
    for uses, copies in plan_sequences(counts, capacity):
        offset = 0
        for n, times in uses.items():
            slots.append((n << _RANK_BITS | taken[n], times, sequence, offset))
            taken[n] += times * copies
            offset += n * times
        sequence += copies
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    ranked = rank_within(pieces, ["length"], list(order), name="__rank")
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            length = batch.column("length").to_numpy()
            key = length << _RANK_BITS | batch.column("__rank").to_numpy() - 1
            first, times, base, offset = slots[np.searchsorted(slots[:, 0], key, "right") - 1].T
            columns = [batch.column(c) for c in schema.names[:-2]]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(base + (key - first) // times), pa.array(offset + (key - first) % times * length)],
                names=schema.names)

    return ranked.select(*pieces.columns, "__rank").mapInArrow(place, schema)
