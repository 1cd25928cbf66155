"""Encoding and decoding with a SentencePiece BPE model, in numpy.

The distinct words of a batch are laid out as one flat array of symbols and
merged in rounds. In each round every word finds the best-ranked pair of
neighbours it holds and merges it where it occurs, from the left; finished
words leave the array, which is compacted until no pair remains. All
occurrences merge at once where no pair with the new symbol ranks before the
merge itself, else only the leftmost does, so the result is what merging one
pair at a time gives.

A word falls into parts wherever no piece holds the two characters that meet there,
and each part merges on its own. Parts that are still very long, such as thousands of
letters without a space, would take as many rounds as they have kinds of pairs; they are
merged one pair at a time from a heap.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from judgeframe.llm.work import list_column, small_batches, text_bytes, text_column as to_text

_SPACE = "▁"
_WORD = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_CACHED_WORDS = 250_000
_LONG_PART = 2000  # symbols
_NONE = np.iinfo(np.int64).max

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """A BPE model with byte fallback whose normalisation only marks spaces."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        if library.normalize("Ａ  é\n") != f"{_SPACE}Ａ{_SPACE}{_SPACE}é\n":
            raise ValueError("the model changes texts in other ways than marking spaces")
        n = self.size = library.vocab_size()
        self.end = library.eos_id()
        self.pieces = [library.id_to_piece(i) for i in range(n)]
        byte = {i: int(self.pieces[i][3:5], 16) for i in range(n) if library.is_byte(i)}
        self.byte_ids = np.zeros(256, np.int32)
        self.byte_ids[list(byte.values())] = list(byte)
        silent = {i for i in range(n) if library.is_control(i)}
        self.decoded = [b"" if i in silent else bytes([byte[i]]) if i in byte else b" \xe2\x81\x87 " if library.is_unknown(i)
                        else p.replace(_SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        normal = {p: i for i, p in enumerate(self.pieces) if i not in byte and i not in silent and not library.is_unknown(i)}
        if any(_SPACE in p.lstrip(_SPACE) for p in normal):
            raise ValueError("the model has pieces that reach into the next word")
        self._symbol = dict(normal)
        for char in sorted({c for p in normal for c in p} - set(normal)):
            self._symbol[char] = n + len(self._symbol)
        self._char = {i: c for c, i in self._symbol.items() if i >= n}
        # Characters outside the model are negative: they merge with nothing.
        self._symbol_of_point = -1 - np.arange(0x110000)
        for char, i in self._symbol.items():
            if len(char) == 1:
                self._symbol_of_point[ord(char)] = i
        rank = {i: -library.get_score(i) for i in normal.values()}
        merges = sorted((self._symbol[p[:k]] << 32 | self._symbol[p[k:]], i) for p, i in normal.items() for k in range(1, len(p))
                        if p[:k] in self._symbol and p[k:] in self._symbol)
        self._pairs = np.array([m[0] for m in merges] + [_NONE], np.int64)
        self._merged = np.array([m[1] for m in merges] + [0], np.int64)
        order = {r: k for k, r in enumerate(sorted(set(rank.values())))}
        self._rank = np.array([order[rank[m[1]]] for m in merges] + [_NONE], np.int64)
        earliest = np.full(2 * n + len(self._symbol), _NONE)
        for side in (self._pairs[:-1] >> 32, self._pairs[:-1] & 0xFFFFFFFF):
            np.minimum.at(earliest, side, self._rank[:-1])
        self._one_by_one = earliest[self._merged] <= self._rank
        # Characters that are neighbours in some piece.
        together = {ord(a) << 32 | ord(b) for p in normal for a, b in zip(p, p[1:])}
        self._together = np.array([*sorted(together), _NONE], np.int64)
        self._lookup: dict[int, tuple[int, int]] = {}
        self._words: dict[str, bytes] = {}

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word; a word is text with marked spaces at its start only."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        symbols = self._symbol_of_point[points]
        word_of_symbol = np.repeat(np.arange(len(words)), list(map(len, words)))
        meeting = points[:-1] << 32 | points[1:]
        apart = (word_of_symbol[1:] != word_of_symbol[:-1]) | (self._together[np.searchsorted(self._together, meeting)] != meeting)
        # From here on, "word" numbers the parts of all words in their order.
        word = np.concatenate([[0], np.cumsum(apart)]) if len(symbols) else np.empty(0, np.int64)
        part_starts = np.flatnonzero(np.diff(word, prepend=-1))
        word_of_part = word_of_symbol[part_starts]
        done_symbols, done_words = [], []
        lengths = np.diff(part_starts, append=len(word))
        if (lengths > _LONG_PART).any():
            for part in np.flatnonzero(lengths > _LONG_PART).tolist():
                done_symbols.append(self._merge_singly(symbols[part_starts[part]:part_starts[part] + lengths[part]].tolist()))
                done_words.append(np.full(len(done_symbols[-1]), part))
            short = np.repeat(lengths <= _LONG_PART, lengths)
            symbols, word = symbols[short], word[short]
        while len(symbols):
            pair = np.full(len(symbols), -1, np.int64)
            near = (word[:-1] == word[1:]) & (symbols[:-1] >= 0) & (symbols[1:] >= 0)
            pair[:-1][near] = symbols[:-1][near] << 32 | symbols[1:][near]
            entry = np.searchsorted(self._pairs, pair)
            entry[self._pairs[entry] != pair] = len(self._pairs) - 1
            rank = self._rank[entry]
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            finished = best == _NONE
            done_symbols.append(symbols[finished])
            done_words.append(word[finished])

            at = np.flatnonzero((rank == best) & ~finished)
            first = np.diff(word[at], prepend=-1) != 0
            # In a run of equal symbols pairs overlap; every second one merges.
            new_run = first | (np.diff(at, prepend=-2) != 1)
            run = np.arange(len(at)) - np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            leader = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
            at = at[first | ((run % 2 == 0) & ~self._one_by_one[entry[at]] & (pair[at] == pair[at[leader]]))]
            symbols[at] = self._merged[entry[at]]
            keep = ~finished
            keep[at + 1] = False
            symbols, word = symbols[keep], word[keep]
        symbols, word = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_words, word])
        order = np.argsort(word, kind="stable")
        symbols, sizes = self._with_bytes(symbols[order])
        stops = 4 * np.concatenate([[0], np.cumsum(np.bincount(word_of_part[word[order]], sizes, len(words)).astype(np.int64))])
        ids = symbols.astype("<i4").tobytes()
        return [ids[start:stop] for start, stop in zip(stops.tolist(), stops[1:].tolist())]

    def _merge_singly(self, symbols: list[int | None]) -> np.ndarray:
        """Merge the best-ranked pair, the leftmost of equal ones, until none remains."""
        if not self._lookup:
            self._lookup = dict(zip(self._pairs[:-1].tolist(), zip(self._rank[:-1].tolist(), self._merged[:-1].tolist())))
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(symbols):
                a, b = symbols[left], symbols[after[left]]
                if a >= 0 and b >= 0 and (known := self._lookup.get(a << 32 | b)):
                    heappush(heap, (known[0], left, a << 32 | b))

        for place in range(len(symbols) - 1):
            offer(place)
        while heap:
            _, left, pair = heappop(heap)
            right = after[left]
            # Either symbol may have been merged since.
            if symbols[left] != pair >> 32 or right == len(symbols) or symbols[right] != pair & 0xFFFFFFFF:
                continue
            symbols[left], symbols[right] = self._lookup[pair][1], None
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return np.array([s for s in symbols if s is not None], np.int64)

    def _with_bytes(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no pieces by the pieces of their bytes; also how many each symbol became."""
        sizes = np.ones(len(symbols), np.int64)
        at = np.flatnonzero((symbols < 0) | (symbols >= self.size))
        chars, which = np.unique(symbols[at], return_inverse=True)
        spelled = [self.byte_ids[list(self._char.get(c, chr(max(0, -1 - c))).encode())] for c in chars.tolist()]
        sizes[at] = np.array([len(x) for x in spelled], np.int64)[which]
        start = np.cumsum(sizes) - sizes
        out = np.repeat(symbols, sizes)
        for k in range(4):
            kth = np.array([x[k] if k < len(x) else -1 for x in spelled], np.int64)[which]
            out[start[at[kth >= 0]] + k] = kth[kth >= 0]
        return out, sizes

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, then the end id, as little-endian 32-bit numbers."""
        split = []
        for text in texts:
            if not text:
                split.append([])
            elif "  " in text or text[0] == " " or _SPACE in text:
                split.append(_WORD.findall(_SPACE + text.replace(" ", _SPACE)))
            else:
                split.append([_SPACE + word for word in text.split(" ")])
        if len(self._words) > _CACHED_WORDS:
            self._words = {}
        if new := list(set().union(*split).difference(self._words)):
            self._words.update(zip(new, self.encode_words(new)))
        end = np.array([self.end], "<i4").tobytes()
        return [b"".join(map(self._words.__getitem__, words)) + end for words in split]

    def decode(self, ids: list[int]) -> bytes:
        """The UTF-8 text of some ids, without the space that opens every encoded
        text; each invalid byte becomes U+FFFD."""
        text = b"".join(map(self.decoded.__getitem__, ids))
        if text[:1] == b" " and self.pieces[next(i for i in ids if self.decoded[i])][0] == _SPACE:
            text = text[1:]
        try:
            text.decode()
        except UnicodeDecodeError:
            return text.decode("utf-8", "each_byte").encode()
        return text


def encode_pieces(df: DataFrame, model_file: str, text_column: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the ids of each text, closed by the end id, and the text decoded from them.

    A null text counts as empty: its only id is the end. All columns are kept;
    the two new ones replace any of their names.
    """
    df = df.drop(ids, decoded)
    with open(model_file, "rb") as file:
        proto = df.sparkSession.sparkContext.broadcast(file.read())
    at = df.columns.index(text_column)
    schema = T.StructType([*df.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType())), T.StructField(decoded, T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(proto.value)
        for batch in small_batches(batches):
            found = model.encode([(t or b"").decode("utf-8", "replace") for t in text_bytes(batch.column(at))])
            flat = np.frombuffer(b"".join(found), "<i4")
            texts = [model.decode(np.frombuffer(x, "<i4").tolist()) for x in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, list_column(flat, [len(x) // 4 for x in found], pa.int32()), to_text(texts)], names=schema.names)

    return df.mapInArrow(encode, schema)
