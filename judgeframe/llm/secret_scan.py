"""Secrets in texts, found with regular expressions behind a trigram index.

A text can only match a rule if it holds certain three-letter sequences: every
``token = ...`` holds "tok", "oke" and "ken". The trigrams that the rules ask for are
indexed: for each, the texts that hold it, as one bitmap per block of 64 ids. From its
regular expression each rule gets a condition on trigrams, which intersects and unites
these bitmaps, and the rule then reads only the texts that remain. A rule whose
expression demands no trigram reads all texts.

Everything that touches the texts is a built-in expression.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from judgeframe.llm.work import free_name, pin

_CHUNK = 256  # matches whose places are added up in one go
_MOST_LITERALS = 64  # spellings of one passage that are told apart


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches are the leftmost ones that do not overlap; those whose
    ``group`` has fewer than ``least`` characters are then dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Keywords with a value; AWS access keys; long hexadecimal strings. A run of hexadecimal
# digits is matched from its 16th digit on, which spares the short ones in every word.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Keys whose issuers give them a fixed beginning, and private keys in PEM files.
ISSUED_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("private_key", r"-----BEGIN (RSA |EC |DSA |OPENSSH |PGP |ENCRYPTED )?PRIVATE KEY( BLOCK)?-----"),
)

# A condition on the trigrams of a text: all of these hold, each by one of its sets being complete.
Condition = list[set[frozenset[str]]]


def trigram_condition(pattern: str) -> Condition:
    """What the lower-case trigrams of every text that matches ``pattern`` fulfil; empty if it demands none."""
    return _condition(re._parser.parse(pattern))


def _condition(parts: Sequence) -> Condition:
    found: Condition = []
    passage = {""}  # the possible spellings since the last part that could be anything

    def close() -> None:
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in passage}
        if all(sets):
            found.append({s for s in sets if not any(other < s for other in sets)})

    for part in parts:
        spellings = _spellings(part)
        if spellings and "" in spellings and min(map(len, passage)) >= 3:
            # An optional part after a passage that says enough would only double the spellings.
            close()
            passage = {""}
        elif spellings is not None and len(spellings) * len(passage) <= _MOST_LITERALS:
            passage = {a + b for a, b in product(passage, spellings)}
        else:
            close()
            passage = spellings or {""}
            if spellings is None:
                kind, value = str(part[0]), part[1]
                if kind == "SUBPATTERN":
                    found += _condition(value[3])
                elif kind.endswith("_REPEAT") and value[0] > 0:
                    found += _condition(value[2])
    close()
    return found


def _spellings(part: tuple) -> set[str] | None:
    """All texts that a part of a regular expression matches, in lower case, or None if they are many."""
    kind, value = str(part[0]), part[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind == "AT":
        return {""}
    if kind == "SUBPATTERN":
        return _joined(value[3])
    if kind == "BRANCH":
        options = [_joined(branch) for branch in value[1]]
        return None if None in options else set().union(*options)
    if kind.endswith("_REPEAT") and value[1] <= 4:
        once = _joined(value[2])
        if once is not None and len(once) ** value[1] <= _MOST_LITERALS:
            return {"".join(s) for n in range(value[0], value[1] + 1) for s in product(once, repeat=n)}
    return None


def _joined(parts: Sequence) -> set[str] | None:
    options = [_spellings(part) for part in parts]
    if None in options or reduce(lambda n, o: n * len(o), options, 1) > _MOST_LITERALS:
        return None
    return {"".join(s) for s in product(*options)}


def index_trigrams(df: DataFrame, trigrams: Sequence[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """An inverted index: for every trigram and ``block`` of 64 ids, a bitmap ``docs`` of the texts that
    hold it in any case. Rows without an id are not indexed."""
    wanted = F.array(*map(F.lit, trigrams))
    # The text in lower case is the one element of an array, so it is made once per text.
    held = F.transform(F.array(F.lower(text_column)), lambda text: F.filter(wanted, lambda t: F.contains(text, t)))[0]
    number = F.col(id_column).cast("long")
    rows = df.where(F.col(id_column).isNotNull()).select(
        F.shiftright(number, 6).alias("block"), number.bitwiseAND(63).cast("int").alias("bit"), F.explode(held).alias("trigram"))
    return rows.groupBy("trigram", "block").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("docs"))


def candidates(index: DataFrame, conditions: dict[str, Condition]) -> DataFrame:
    """For each block and each name in ``conditions``, a bitmap of the texts that fulfil the condition."""
    def docs(trigram: str) -> Column:
        return F.coalesce(F.bit_or(F.when(F.col("trigram") == trigram, F.col("docs"))), F.lit(0))

    def both(a: Column, b: Column) -> Column:
        return a.bitwiseAND(b)

    def either(a: Column, b: Column) -> Column:
        return a.bitwiseOR(b)

    found = [reduce(both, [reduce(either, [reduce(both, map(docs, sorted(s))) for s in sorted(sets, key=sorted)]) for sets in condition]).alias(name)
             for name, condition in conditions.items()]
    return index.groupBy("block").agg(*found)


def _running_totals(steps: Column) -> Column:
    """The sum of an array's elements up to each, in chunks, so that the work stays in proportion to its size."""
    def totals(values: Column) -> Column:
        start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("all"))

        def add(so_far: Column, step: Column) -> Column:
            total = so_far["sum"] + step
            return F.struct(total.alias("sum"), F.concat(so_far["all"], F.array(total)).alias("all"))

        return F.aggregate(values, start, add)

    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / _CHUNK).cast("int")), lambda c: totals(F.slice(steps, c * _CHUNK + 1, F.lit(_CHUNK))))

    def shifted(chunks: Column) -> Column:
        before = totals(F.transform(chunks, lambda c: c["sum"]))["all"]
        return F.flatten(F.zip_with(chunks, before, lambda c, end: F.transform(c["all"], lambda x: x + end - c["sum"])))

    return F.transform(F.array(chunks), shifted)[0]


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """The spans of a rule in a text: what lies between the matches tells where they are."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    sizes = F.zip_with(matches, values, lambda m, v: F.struct(F.length(m).alias("length"), (F.length(v) >= rule.least).alias("kept")))
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))

    def placed(found: Column) -> Column:
        ends = _running_totals(F.zip_with(F.slice(found["gaps"], F.lit(1), F.size(found["sizes"])), found["sizes"], lambda gap, m: gap + m["length"]))
        spans = F.zip_with(found["sizes"], ends, lambda m, end: F.struct(
            (end - m["length"]).alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"), m["kept"].alias("kept")))
        return F.filter(spans, lambda s: s["kept"])

    # As the elements of an array, the results of matching are made once.
    found = F.transform(F.array(F.struct(gaps.alias("gaps"), sizes.alias("sizes"))), placed)[0]
    return F.when(F.rlike(text, pattern), found)


def find_secrets(df: DataFrame, rules: Sequence[Rule] = BASE_RULES + ISSUED_RULES, id_column: str = "doc_id",
                 text_column: str = "text", spans: str = "spans") -> DataFrame:
    """Add ``spans``: the secrets in each text, as kind, start and end in code points (end exclusive).

    Spans are in the order of their start, those that start together in the order of
    ``rules``; spans of different rules may overlap. The ids are whole numbers; they
    serve the index only, so rows may repeat, and texts without an id are read by all
    rules. Null and empty texts have no spans.
    """
    conditions = {f"rule_{i}": c for i, rule in enumerate(rules) if (c := trigram_condition(rule.pattern))}
    block, found = free_name(df, "block"), free_name(df, "candidates")
    text, bit = F.col(text_column), F.col(id_column).cast("long").bitwiseAND(63).cast("int")
    may_match = {}
    if conditions:
        trigrams = sorted({t for condition in conditions.values() for sets in condition for s in sets for t in s})
        by_block = pin(candidates(index_trigrams(df, trigrams, id_column, text_column), conditions), "secret-candidates")
        by_block = by_block.select(F.col("block").alias(block), F.struct(*conditions).alias(found))
        df = df.withColumn(block, F.shiftright(F.col(id_column).cast("long"), 6)).join(by_block, block, "left")
        for name in conditions:
            # No bitmap means that no text of the block holds any of the trigrams.
            listed = F.coalesce(F.getbit(F.col(found)[name], bit), F.lit(0)) == 1
            may_match[name] = listed | F.col(id_column).isNull()
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,kept:boolean>>")
    of_rules = []
    for i, rule in enumerate(rules):
        matched = _spans(text, rule, i)
        of_rules.append(F.coalesce(F.when(may_match[f"rule_{i}"], matched) if f"rule_{i}" in may_match else matched, none))
    ordered = F.transform(F.array_sort(F.concat(*of_rules)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return df.withColumn(spans, ordered).drop(block, found)
