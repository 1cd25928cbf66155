"""Language identification by cross-parsing.

For each language, a suffix automaton is built from a bounded sample of
labelled texts; it recognises every substring of that sample. A text is parsed
greedily into phrases, each the longest match found in the sample. A text in
the sample's language needs few, long phrases, so the language with the fewest
phrases, normalised by the text's length and the size of the sample, wins.

Texts are reduced to letters in lower case with single gaps between words. A
task parses all texts of a batch at once, in rows of :data:`ROW` symbols.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from judgeframe.llm.work import small_batches, text_bytes

UNKNOWN = "und"
ROW = 128
_PAD, _GAP, _OTHER, _FIRST = 0, 1, 2, 3


class Profiles(NamedTuple):
    """Learned languages: their letters and one automaton each.

    ``tables[i]`` maps (state * symbols + symbol) to the next state's offset,
    doubled, plus one if a new phrase begins.
    """

    languages: list[str]
    letters: str
    tables: list[np.ndarray]
    sizes: list[int]


@cache
def _letters_of_unicode() -> np.ndarray:
    """The lower-case letter of every code point, 0 for all that are no letters."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.uint32)


def _symbol_table(letters: str) -> np.ndarray:
    """The symbol of every code point."""
    lower = _letters_of_unicode()
    own = np.full(0x110000, _OTHER, np.uint8)
    own[0] = _GAP
    own[[ord(c) for c in letters]] = np.arange(_FIRST, _FIRST + len(letters))
    return own[lower]


def _symbols(text: str, table: np.ndarray) -> np.ndarray:
    """The text's symbols, with one gap for each stretch without letters."""
    found = table[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    keep = found != _GAP
    keep[1:] |= found[:-1] != _GAP
    return found[keep]


def _automaton(symbols: list[int], n_symbols: int) -> np.ndarray:
    """The suffix automaton of a string as a table (see :class:`Profiles`)."""
    steps: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for symbol in symbols:
        new = len(steps)
        steps.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in steps[state]:
            steps[state][symbol] = new
            state = link[state]
        if state >= 0:
            onward = steps[state][symbol]
            if longest[onward] == longest[state] + 1:
                link[new] = onward
            else:
                split = len(steps)
                steps.append(dict(steps[onward]))
                longest.append(longest[state] + 1)
                link.append(link[onward])
                while state >= 0 and steps[state].get(symbol) == onward:
                    steps[state][symbol] = split
                    state = link[state]
                link[onward] = link[new] = split
        last = new
    start = np.ones(n_symbols, np.int32)
    for symbol, state in steps[0].items():
        start[symbol] += 2 * n_symbols * state
    table = np.tile(start, (len(steps), 1))
    for state, onward in enumerate(steps):
        table[state, list(onward)] = [2 * n_symbols * x for x in onward.values()]
    table[0] |= 1
    table[:, _PAD] = 0
    return table.reshape(-1)


def learn_profiles(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
                   sample_rows: int = 64, sample_symbols: int = 40_000, max_letters: int = 120) -> Profiles:
    """Learn languages from the rows whose text and language are not null.

    The sample is bounded: ``sample_rows`` rows per language, picked by a hash
    of their id, of which whole texts are taken until ``sample_symbols``
    characters are reached. The ``max_letters`` most frequent letters of all samples
    are told apart. Without labelled rows there are no languages.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language"))
    rows = rows.where("text is not null and language is not null").withColumn("pick", F.xxhash64("id"))
    picked = rows.groupBy("language", F.pmod("pick", F.lit(sample_rows)).alias("place")).agg(F.min("pick").alias("pick"))
    # One row per language and place: a bounded side.
    texts = rows.join(F.broadcast(picked.select("language", "pick")), ["language", "pick"]).select("language", "pick", "text")

    def sample(rows: pd.DataFrame) -> pd.DataFrame:
        taken, size = [], 0
        for text in rows.sort_values(["pick", "text"])["text"]:
            if size + len(text) <= sample_symbols or not taken:
                taken.append(text[:sample_symbols])
                size += len(taken[-1])
        return pd.DataFrame({"language": rows["language"].iloc[:1], "text": " ".join(taken)})

    samples = sorted(map(tuple, texts.select("language", "text", "pick").groupBy("language").applyInPandas(
        sample, "language string, text string").collect()))
    counts = Counter(c for _, text in samples for c in text.lower() if c.isalpha())
    letters = "".join(sorted(c for c, _ in counts.most_common(max_letters)))
    table = _symbol_table(letters)
    strings = [_symbols(text, table) for _, text in samples]
    return Profiles([language for language, _ in samples], letters,
                    [_automaton(s.tolist(), _FIRST + len(letters)) for s in strings], [len(s) for s in strings])


def count_phrases(texts: list[str], profiles: Profiles, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of each text per language, and the letters and gaps in each text."""
    strings = [_symbols(text, table) for text in texts]
    lengths = np.array([len(s) for s in strings], np.int64)
    rows = -(-lengths // ROW)
    first = np.concatenate([[0], np.cumsum(rows)])
    flat = np.zeros(int(first[-1]) * ROW, np.uint8)
    for string, row in zip(strings, first):
        flat[row * ROW:row * ROW + len(string)] = string
    columns = np.ascontiguousarray(flat.reshape(-1, ROW).T)
    phrases = np.zeros((len(texts), len(profiles.tables)), np.int64)
    for language, steps in enumerate(profiles.tables):
        state, found = np.zeros(columns.shape[1], np.int32), np.zeros(columns.shape[1], np.int32)
        for column in columns:
            state = steps[(state >> 1) + column]
            found += state & 1
        total = np.concatenate([[0], np.cumsum(found)])
        phrases[:, language] = total[first[1:]] - total[first[:-1]]
    return phrases, lengths


def predict_language(df: DataFrame, profiles: Profiles, text_column: str = "text", prediction: str = "lang_pred",
                     score: str = "score") -> DataFrame:
    """Add the predicted language of each text and a score from 0 to 1.

    The score compares the winner with the runner-up: 0 if they need equally
    many phrases, near 1 if the winner needs far fewer; with one language it is
    1. Equal languages go to the first by name. A text that is null or has no
    letter gets ``und`` and 0, and so does every text if no language was
    learned. All columns are kept; the two new ones replace any of their names.
    """
    df = df.drop(prediction, score)
    known = df.sparkSession.sparkContext.broadcast(profiles)
    at = df.columns.index(text_column)
    schema = T.StructType([*df.schema.fields, T.StructField(prediction, T.StringType()), T.StructField(score, T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: Profiles = known.value
        table = _symbol_table(own.letters)
        names = np.array([*own.languages, UNKNOWN], object)
        for batch in small_batches(batches):
            texts = [(t or b"").decode("utf-8", "replace") for t in text_bytes(batch.column(at))]
            best, sure = np.full(len(texts), len(own.languages)), np.zeros(len(texts))
            if own.languages and texts:
                phrases, lengths = count_phrases(texts, own, table)
                bits = phrases * np.log2(np.array(own.sizes) + 2.0) / np.maximum(lengths, 1)[:, None]
                lettered = np.array([any(map(str.isalpha, text)) for text in texts])
                ordered = np.sort(bits, axis=1)
                best[lettered] = bits.argmin(axis=1)[lettered]
                if bits.shape[1] > 1:
                    sure[lettered] = (1 - ordered[:, 0] / np.maximum(ordered[:, 1], 1e-9))[lettered]
                else:
                    sure[lettered] = 1.0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[best].tolist(), pa.string()), pa.array(sure)],
                                             names=schema.names)

    return df.mapInArrow(predict, schema)
