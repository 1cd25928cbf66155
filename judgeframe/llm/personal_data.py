"""Finding e-mail addresses, IP addresses, card and phone numbers in texts.

Fixed patterns find the common forms. A semi-Markov conditional random field
adds forms that the patterns miss, such as a phone number without its country
code. It works on stretches of words that hold a digit or an ``@``: every run
of up to :data:`LONGEST` atoms (letters, digits or one other character) is a
candidate, scored by features of the whole span, and dynamic programming picks
the boundaries and types that together score best.

The model is trained on stretches from a bounded sample of the texts. The
patterns label them, and each number found is also shown to the model in other
usual spellings.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from judgeframe.llm.work import small_batches, text_bytes

KINDS = ("email", "ip", "card", "phone")
LONGEST = 16

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
_ATOM = re.compile(r"[0-9]+|[A-Za-z]+|.", re.DOTALL)
_DIGITS = re.compile(r"[0-9]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Whether the checksum of a card number holds."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _below_256(number: str) -> bool:
    """Whether a decimal number of any length is at most 255."""
    digits = number.lstrip("0")
    return len(digits) < 4 and int(digits or 0) < 256


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield Span("email", start, end)
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """The spans that the fixed patterns find, by kind and start."""
    if not _TRIGGER.search(text):
        return []
    found = list(_emails(text))
    found += (Span("ip", *m.span()) for m in _IP.finditer(text) if all(_below_256(p) for p in m[0].split(".")))
    for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = "".join(_DIGITS.findall(m[0]))
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                found.append(Span(kind, *m.span()))
    return found


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Runs of words with a digit or ``@``, one space apart."""
    start = end = -1
    for word in _WORD.finditer(text):
        if not _TRIGGER.search(word[0]):
            continue
        if end >= 0 and word.start() == end + 1 and text[end] == " ":
            end = word.end()
            continue
        if end >= 0:
            yield start, end
        start, end = word.span()
    if end >= 0:
        yield start, end


def _side(char: str) -> str:
    return "edge" if not char or char.isspace() else "digit" if char.isdigit() else "letter" if char.isalpha() else "mark"


def span_features(span: str, before: str, after: str) -> list[str]:
    """What the model knows about a candidate: all features are of the whole span."""
    groups = _DIGITS.findall(span)
    digits = "".join(groups)
    marks = "".join(sorted({c for c in span if not c.isalnum()}))
    features = [
        "any", f"parts {min(len(groups), 6)}", f"digits {min(len(digits), 20)}", f"marks {marks}", f"groups {'-'.join(str(min(len(g), 20)) for g in groups[:6])}",
        f"letters {any(c.isalpha() for c in span)}", f"before {_side(before)}", f"after {_side(after)}",
        f"ends {_side(span[0])} {_side(span[-1])}", f"ats {min(span.count('@'), 2)} {'.' in span.rpartition('@')[2]}",
    ]
    if 13 <= len(digits) <= 19:
        features.append(f"checksum {passes_luhn(digits)}")
    if len(groups) == 4 and marks == ".":
        features.append(f"octets {all(len(g) < 4 and int(g) < 256 for g in groups)}")
    return features


class Lattice(NamedTuple):
    """The candidates of one stretch, ordered by their end."""

    cuts: list[int]
    first: list[int]
    last: list[int]
    features: list[list[int]]


def build_lattice(text: str, start: int, end: int, numbers: dict[str, int], learn: bool = False) -> Lattice:
    """All candidate spans of a stretch with the numbers of their known features."""
    cuts = [start, *(m.end() for m in _ATOM.finditer(text, start, end))]
    first, last, features = [], [], []
    for j in range(1, len(cuts)):
        if text[cuts[j] - 1] == " ":
            continue
        for i in range(max(0, j - LONGEST), j):
            span = text[cuts[i]:cuts[j]]
            if span[0] == " " or not _TRIGGER.search(span):
                continue
            names = span_features(span, text[max(0, cuts[i] - 1):cuts[i]], text[cuts[j]:cuts[j] + 1])
            first.append(i)
            last.append(j)
            features.append([numbers.setdefault(x, len(numbers)) if learn else numbers[x] for x in names if learn or x in numbers])
    return Lattice(cuts, first, last, features)


class SpanModel:
    """A semi-Markov conditional random field over the spans of a stretch."""

    def __init__(self, numbers: dict[str, int], weights: np.ndarray):
        self.numbers = numbers
        self.weights = weights

    def _scores(self, lattice: Lattice) -> np.ndarray:
        return np.array([self.weights[f].sum(axis=0) for f in lattice.features]).reshape(-1, len(KINDS))

    def best_spans(self, text: str, start: int, end: int) -> list[Span]:
        """The spans of the best segmentation of a stretch."""
        lattice = build_lattice(text, start, end, self.numbers)
        scores = self._scores(lattice)
        best, choice, k = [0.0] * len(lattice.cuts), [None] * len(lattice.cuts), 0
        top, kinds = (scores.max(axis=1).tolist(), scores.argmax(axis=1).tolist()) if len(scores) else ([], [])
        for j in range(1, len(lattice.cuts)):
            best[j] = best[j - 1]
            while k < len(top) and lattice.last[k] == j:
                if best[lattice.first[k]] + top[k] > best[j]:
                    best[j], choice[j] = best[lattice.first[k]] + top[k], k
                k += 1
        found, j = [], len(lattice.cuts) - 1
        while j > 0:
            if (k := choice[j]) is None:
                j -= 1
            else:
                found.append(Span(KINDS[kinds[k]], lattice.cuts[lattice.first[k]], lattice.cuts[j]))
                j = lattice.first[k]
        return found[::-1]

    def gradient(self, lattice: Lattice, gold: dict[tuple[int, int], int]) -> np.ndarray:
        """The gradient of the log-likelihood of the labelled spans, per candidate and kind."""
        scores = self._scores(lattice)
        mass = np.logaddexp.reduce(scores, axis=1).tolist() if len(scores) else []
        n = len(lattice.cuts)
        ahead, back, k = [0.0] * n, [0.0] * n, 0
        for j in range(1, n):
            total = ahead[j - 1]
            while k < len(mass) and lattice.last[k] == j:
                total = _log_add(total, ahead[lattice.first[k]] + mass[k])
                k += 1
            ahead[j] = total
        back[:-1] = [-math.inf] * (n - 1)
        for j in range(n - 1, 0, -1):
            back[j - 1] = _log_add(back[j - 1], back[j])
            k -= 1
            while k >= 0 and lattice.last[k] == j:
                back[lattice.first[k]] = _log_add(back[lattice.first[k]], back[j] + mass[k])
                k -= 1
            k += 1
        outside = np.array([ahead[i] + back[j] for i, j in zip(lattice.first, lattice.last)]) - ahead[-1]
        slope = -np.exp(scores + outside[:, None]) if len(scores) else scores
        for k, place in enumerate(zip(lattice.first, lattice.last)):
            if place in gold:
                slope[k, gold[place]] += 1
        return slope


def _log_add(a: float, b: float) -> float:
    if a < b:
        a, b = b, a
    return a + math.log1p(math.exp(b - a)) if b > -math.inf else a


def _other_spellings(span: Span, text: str) -> list[str]:
    """Usual ways to write the same number that the patterns may not cover."""
    digits = "".join(_DIGITS.findall(text[span.start:span.end]))
    if span.kind == "phone" and len(digits) > 9:
        area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
        return [f"({area}) {office}-{line}", f"{area}-{office}-{line}", f"{area}.{office}.{line}"]
    if span.kind == "card":
        return [mark.join(re.findall("..?.?.?", digits)) for mark in "-. "]
    return []


def train_model(texts: list[str], passes: int = 25, rate: float = 0.5, decay: float = 1e-3, max_stretches: int = 400) -> SpanModel:
    """Fit the model to what the patterns find in some texts.

    Of stretches that look alike but for their digits and letters one is
    learned, at most ``max_stretches`` in all.
    """
    examples: dict[str, tuple[str, int, int, list[Span]]] = {}
    for text in texts:
        spans = pattern_spans(text)
        for start, end in stretches(text):
            inside = [s for s in spans if start <= s.start and s.end <= end]
            shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]", "9", text[start:end])) + "".join(s.kind for s in inside)
            if end - start > 200 or len(examples) >= max_stretches:
                continue
            examples.setdefault(shape, (text, start, end, inside))
            for span in inside if len(inside) == 1 else []:
                for k, written in enumerate(_other_spellings(span, text)):
                    examples.setdefault(f"{span.kind} {k}", (f"a {written} a", 2, 2 + len(written), [Span(span.kind, 2, 2 + len(written))]))
    numbers: dict[str, int] = {}
    learned = []
    for text, start, end, spans in examples.values():
        lattice = build_lattice(text, start, end, numbers, learn=True)
        at = {cut: k for k, cut in enumerate(lattice.cuts)}
        gold = {(at[s.start], at[s.end]): KINDS.index(s.kind) for s in spans if s.start in at and s.end in at}
        learned.append((lattice, gold))
    model = SpanModel(numbers, np.zeros((len(numbers), len(KINDS))))
    squares = np.full_like(model.weights, 1e-6)
    for _ in range(passes):
        for lattice, gold in learned:
            if not lattice.features:
                continue
            slope = np.zeros_like(model.weights)
            sizes = [len(f) for f in lattice.features]
            np.add.at(slope, np.concatenate(lattice.features), np.repeat(model.gradient(lattice, gold), sizes, axis=0))
            slope -= decay * model.weights
            squares += slope**2
            model.weights += rate * slope / np.sqrt(squares)
    return model


def learn_spans(df: DataFrame, sample_rows: int = 2000, id_column: str = "doc_id", text_column: str = "text") -> SpanModel:
    """Train on the texts with a digit or ``@`` among ``sample_rows`` rows, picked by a hash of their id."""
    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    picked = rows.select("id").where(F.col("text").rlike("[0-9@]")).orderBy(F.xxhash64("id")).limit(sample_rows).distinct()
    # At most sample_rows ids: a bounded side.
    texts = rows.join(F.broadcast(picked), "id").where(F.col("text").rlike("[0-9@]"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = []
            for text in text_bytes(batch.column(0)):
                text = text.decode("utf-8", "replace")
                found += [text[max(0, a - 1):b + 1] for a, b in stretches(text)][:50]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["text"])

    pieces = texts.select("text").mapInArrow(cut, "text string").distinct().orderBy(F.xxhash64("text"), "text").limit(5 * sample_rows)
    return train_model([row["text"] for row in pieces.collect()])


def find_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The spans of the patterns, and the ones the model adds where no pattern matched."""
    base = pattern_spans(text)
    added = []
    if _TRIGGER.search(text):
        for start, end in stretches(text):
            added += [s for s in model.best_spans(text, start, end) if not any(s.start < b.end and b.start < s.end for b in base)]
    return base, added


def find_personal_data(df: DataFrame, model: SpanModel, text_column: str = "text", spans: str = "spans",
                       redacted: str | None = None) -> DataFrame:
    """Add the personal data found in each text as an array of ``kind``, ``start``, ``end`` and ``pattern``.

    Places count characters, the end is exclusive, and ``pattern`` tells whether
    a fixed pattern or the model found the span. Spans are ordered by kind and
    start. With ``redacted``, that column gets the text with each span replaced
    by its kind in brackets; it may be the text column itself. Null and empty
    texts have no spans and stay as they are. All other columns are kept.
    """
    df = df.drop(spans)
    known = df.sparkSession.sparkContext.broadcast(model)
    at = df.columns.index(text_column)
    kind = "array<struct<kind:string,start:long,end:long,pattern:boolean>>"
    schema = T.StructType([*(f for f in df.schema.fields if f.name != redacted or redacted == text_column),
                           *([T.StructField(redacted, T.StringType())] if redacted not in (None, text_column) else []),
                           T.StructField(spans, T._parse_datatype_string(kind))])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, texts = [], []
            for text in batch.column(at).to_pylist():
                base, added = find_spans(text or "", known.value)
                own = sorted([(KINDS.index(s.kind), s.start, s.end, True) for s in base] +
                             [(KINDS.index(s.kind), s.start, s.end, False) for s in added])
                found.append([{"kind": KINDS[k], "start": start, "end": end, "pattern": p} for k, start, end, p in own])
                texts.append(_redact(text, own) if redacted and own else text)
            columns = {name: batch.column(k) for k, name in enumerate(batch.schema.names)}
            if redacted:
                columns[redacted] = pa.array(texts, pa.string())
            columns[spans] = pa.array(found, arrow)
            yield pa.RecordBatch.from_arrays([columns[name] for name in schema.names], names=schema.names)

    return df.mapInArrow(find, schema)


def _redact(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    parts, end = [], 0
    for kind, start, stop, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            parts += [text[end:start], f"[{KINDS[kind].upper()}]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])
