"""Text expressions: Unicode trimming, output comparison, titles and summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, trimmed from both ends of program output,
# expected output and descriptions: U+0009-000D, U+0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove Unicode white space from both ends (Spark's ``trim`` removes only spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def outputs_match(got: Column | str, expected: Column | str) -> Column:
    """True when both texts are equal after trimming white space at both ends.

    Case, inner spaces and inner line endings matter.
    """
    return trim_ws(got) == trim_ws(expected)


MISMATCH_CHUNK_BYTES = 64


def mismatch_offsets(got: Column | str, expected: Column | str, limit: int = 5) -> Column:
    """Array of structs ``(offset, got, expected)``: the first ``limit`` byte offsets
    where the trimmed texts differ, as UTF-8 bytes, up to the shorter length.

    Each text is cut once into 64-byte chunks (as hex); the chunks are zipped
    and compared, and only the first ``limit`` differing chunk pairs are
    expanded into bytes, since the first differing bytes lie in them. The
    lambdas read only their own elements (an outer expression inside a lambda
    would be evaluated once per element), so the work is linear in the text
    length with a small constant, JVM-side over the whole texts.
    """
    width = 2 * MISMATCH_CHUNK_BYTES

    def chunks(c: Column | str) -> Column:
        return F.regexp_extract_all(F.hex(trim_ws(c).cast("binary")), F.lit(f"(.{{1,{width}}})"), 1)

    zipped = F.zip_with(chunks(got), chunks(expected), lambda a, b: F.struct(a.alias("g"), b.alias("e")))
    numbered = F.transform(zipped, lambda x, i: F.struct(i.alias("chunk"), x["g"].alias("g"), x["e"].alias("e")))
    differing = F.slice(
        F.filter(numbered, lambda x: x["g"].isNotNull() & x["e"].isNotNull() & (x["g"] != x["e"])), 1, limit
    )

    def chunk_bytes(x: Column) -> Column:
        pairs = F.transform(
            F.sequence(F.lit(0), F.lit(MISMATCH_CHUNK_BYTES - 1)),
            lambda k: F.struct(
                (x["chunk"] * MISMATCH_CHUNK_BYTES + k).alias("offset"),
                F.substring(x["g"], k * 2 + 1, 2).alias("g"),
                F.substring(x["e"], k * 2 + 1, 2).alias("e"),
            ),
        )
        return F.filter(pairs, lambda y: (F.length(y["g"]) == 2) & (F.length(y["e"]) == 2) & (y["g"] != y["e"]))

    found = F.flatten(F.transform(differing, chunk_bytes))
    return F.transform(
        F.slice(found, 1, limit),
        lambda y: F.struct(
            y["offset"].cast("int").alias("offset"),
            F.conv(y["g"], 16, 10).cast("int").alias("got"),
            F.conv(y["e"], 16, 10).cast("int").alias("expected"),
        ),
    )


def extract_title(title: Column | str, description: Column | str) -> tuple[Column, Column]:
    """Title and description shown for a challenge.

    The description is trimmed. If it then starts with ``'# '``, the rest of the
    first line is the title and the line is removed; neither part is trimmed
    again. A heading without a newline becomes the title, with an empty
    description. Otherwise the stored title stays and the trimmed description
    is returned.
    """
    d = trim_ws(description)
    heading = d.startswith("# ")
    nl = F.instr(d, "\n")
    new_title = (
        F.when(heading & (nl > 0), F.substring(d, F.lit(3), nl - 3))
        .when(heading, F.substring(d, F.lit(3), F.length(d)))
        .otherwise(_col(title))
    )
    new_desc = (
        F.when(heading & (nl > 0), F.substring(d, nl + 1, F.length(d)))
        .when(heading, F.lit(""))
        .otherwise(d)
    )
    return new_title, new_desc


def valid_utf8(binary_or_text: Column | str) -> Column:
    """Bytes read as UTF-8 text, each invalid sequence becoming U+FFFD."""
    return F.make_valid_utf8(_col(binary_or_text).cast("string"))


def summary_description(description: Column | str, max_bytes: int = 70) -> Column:
    """The description's first ``max_bytes`` bytes, cut before its first blank
    line when that starts past offset 0. A character split by the byte cut
    becomes U+FFFD."""
    head = F.substring(_col(description).cast("binary"), 1, max_bytes).cast("string")
    cut = F.instr(head, "\n\n")
    # "\n" never occurs inside a multi-byte UTF-8 sequence, so the character
    # position found in the raw prefix is also the byte cut.
    kept = F.when(cut > 1, F.substring(head, F.lit(1), cut - 1)).otherwise(head)
    return F.make_valid_utf8(kept)


def problem_summary(id_: Column | str, title: Column | str, description: Column | str,
                    difficulty_label: Column | str, url: Column | str) -> Column:
    """The importer's five-line text summary of a parsed CSV problem."""
    return F.concat_ws(
        "\n",
        F.concat(F.lit("Problem "), _col(id_).cast("string")),
        F.concat(F.lit("Title: "), _col(title)),
        F.concat(F.lit("Description: "), summary_description(description)),
        F.concat(F.lit("Difficulty: "), _col(difficulty_label)),
        F.concat(F.lit("URL: "), _col(url)),
    )


def whitespace_sql() -> str:
    """The trimmed white-space set as a SQL string expression of ``chr`` calls,
    for reference SQL."""
    return "(" + " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE) + ")"
