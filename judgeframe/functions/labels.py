"""Display labels, build error classification, JSON echo and time stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the difficulty codes on the catalog and problem pages.
DIFFICULTY_LABELS = {1: "Easy", 2: "Medium", 3: "Hard"}
NOT_TAGGED = "Not tagged"

# A build error with this prefix is the user's compile error; any other is the system's.
COMPILE_ERROR_PREFIX = "Error compiling"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_difficulty(difficulty: Column | str) -> Column:
    """1, 2, 3 as Easy, Medium, Hard; any other code, 0 included, as 'Not tagged'."""
    c = _col(difficulty)
    return (
        F.when(c == 1, F.lit("Easy"))
        .when(c == 2, F.lit("Medium"))
        .when(c == 3, F.lit("Hard"))
        .otherwise(F.lit(NOT_TAGGED))
    )


def summary_difficulty(difficulty: Column | str) -> Column:
    """The CSV summary's difficulty word: unknown codes print as Easy."""
    c = _col(difficulty)
    return F.when(c == 2, F.lit("Medium")).when(c == 3, F.lit("Hard")).otherwise(F.lit("Easy"))


def label_result(passed: Column | str) -> Column:
    """'Pass' for a passed test; 'Fail' for a failed one or one without a run."""
    return F.when(_col(passed), F.lit("Pass")).otherwise(F.lit("Fail"))


def build_error_kind(error: Column | str) -> Column:
    """'compile' for a build error starting 'Error compiling' (the user's), else 'system'."""
    return F.when(_col(error).startswith(COMPILE_ERROR_PREFIX), F.lit("compile")).otherwise(F.lit("system"))


def build_error_message(error: Column | str) -> Column:
    """For a compile error, everything after the first newline ('' if none); else null."""
    e = _col(error)
    nl = F.instr(e, "\n")
    msg = F.when(nl > 0, F.substring(e, nl + 1, F.length(e) + 1)).otherwise(F.lit(""))
    return F.when(e.startswith(COMPILE_ERROR_PREFIX), msg)


def submission_json(language: Column | str, code: Column | str) -> Column:
    """The submit endpoint's echo: a JSON object with string members Language and Code."""
    return F.to_json(F.struct(_col(language).alias("Language"), _col(code).alias("Code")))


def stamp_epoch(ts: Column | str) -> Column:
    """A timestamp as whole epoch seconds, rounded down (the stored time format)."""
    return F.unix_seconds(_col(ts))
