"""Lenient parsing of problem CSV fields, as the importer reads them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1

# Whole-text match of an optional sign and ASCII digits. \A and \z anchor the
# whole value; '$' would also accept a trailing newline.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"

# Spellings that read as true; everything else, 'yes' and 'tRuE' included, is false.
TRUE_SPELLINGS = ("1", "t", "T", "TRUE", "true", "True")

# CSV difficulty words and their stored codes; any other text is invalid.
DIFFICULTY_CODES = {"Easy": 1, "Medium": 2, "Hard": 3}

# A bracket group of the similar-questions field: '[', one or more characters
# other than ']', then ']'.
SIMILAR_GROUP = r"\[([^\]]+)\]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(raw: Column | str) -> Column:
    """Signed decimal text to a 64-bit integer; malformed text is 0, overflow clamps."""
    c = _col(raw)
    clamped = F.when(c.startswith("-"), F.lit(LONG_MIN)).otherwise(F.lit(LONG_MAX))
    return (
        F.when(c.rlike(SIGNED_DIGITS), F.coalesce(c.try_cast("bigint"), clamped))
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def parse_int32(raw: Column | str) -> Column:
    """Signed decimal text (leading zeros allowed) to a 32-bit integer, else null."""
    c = _col(raw)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("int"))


def lenient_bool(raw: Column | str) -> Column:
    """True only for the six accepted spellings of true; never null."""
    return F.coalesce(_col(raw).isin(*TRUE_SPELLINGS), F.lit(False))


def split_tags(raw: Column | str) -> Column:
    """Split at every comma, keeping spaces and empty pieces ('' gives [''])."""
    return F.split(_col(raw), ",", -1)


def extract_similar(raw: Column | str) -> Column:
    """Insides of every non-empty bracket group, left to right; [] when none."""
    return F.regexp_extract_all(_col(raw), F.lit(SIMILAR_GROUP), 1)


def encode_difficulty(raw: Column | str) -> Column:
    """'Easy', 'Medium', 'Hard' exactly to 1, 2, 3; anything else to null."""
    c = _col(raw)
    expr = None
    for word, code in DIFFICULTY_CODES.items():
        expr = (F.when(c == word, F.lit(code)) if expr is None else expr.when(c == word, F.lit(code)))
    return expr.cast("bigint")
