"""Column expressions used by the operators. All are built-in Spark expressions."""

from judgeframe.functions.text import (
    WHITESPACE,
    extract_title,
    mismatch_offsets,
    outputs_match,
    problem_summary,
    trim_ws,
    valid_utf8,
)
from judgeframe.functions.lenient import (
    encode_difficulty,
    extract_similar,
    lenient_bool,
    lenient_int,
    parse_int32,
    split_tags,
)
from judgeframe.functions.labels import (
    build_error_kind,
    build_error_message,
    label_difficulty,
    label_result,
    stamp_epoch,
    submission_json,
    summary_difficulty,
)

__all__ = [
    "WHITESPACE", "extract_title", "mismatch_offsets", "outputs_match", "problem_summary",
    "trim_ws", "valid_utf8", "encode_difficulty", "extract_similar", "lenient_bool",
    "lenient_int", "parse_int32", "split_tags", "build_error_kind", "build_error_message",
    "label_difficulty", "label_result", "stamp_epoch", "submission_json", "summary_difficulty",
]
