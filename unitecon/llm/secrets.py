"""Find credentials in text by pattern and by entropy, with Spark's built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEYWORD = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]"
# Pattern of each kind, in the order of reports. A keyword's value counts from 6 characters on; shorter
# ones are matched too, because the search goes on behind them.
PATTERNS = {"assign": _KEYWORD + _VALUE + "+", "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
LONG_ASSIGNMENT = _KEYWORD + _VALUE + "{6,}$"

# The entropy scan looks at long runs of the characters that encoded keys use.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Bits per character that the best window needs: strings of hexadecimal digits, and others.
HEX_BITS, OTHER_BITS = 3.0, 3.7
# Keys mix letters and digits; words and numbers joined by separators never have them side by side.
MIXED = "[A-Za-z][0-9]|[0-9][A-Za-z]"
# Strings that are no secrets however random they look: UUIDs and placeholders.
ALLOWED = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|(?i:example|placeholder|x{6,})"

# Matches of a text that are handled together.
BLOCK = 256
_SPAN = "struct<start:int,rank:int,kind:string,end:int,match:string>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """An array cut into arrays of at most ``BLOCK`` items; none for an empty array."""
    def cut(all_: Column) -> Column:
        starts = F.when(F.size(all_) > 0, F.sequence(F.lit(1), F.size(all_), F.lit(BLOCK))).otherwise(
            F.expr("cast(array() as array<int>)"))
        return F.transform(starts, lambda at: F.slice(all_, at, F.lit(BLOCK)))
    return _let(items, cut)


def _located(text: Column, pattern: str, rank: int, kind: str) -> Column:
    """Matches of a pattern as an array of spans in code points.

    Splitting at the pattern gives the text between the matches; running lengths give the starts. They are
    added up within blocks, then over blocks, so that the time grows with the number of matches.
    """
    def pairs(matches: Column) -> Column:
        return F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(matches)), matches,
                          lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))

    def add(done: Column, pair: Column) -> Column:
        start = done["end"] + pair["gap"]
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("end"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def moved(blocks: Column) -> Column:
        before = F.aggregate(blocks, F.array(F.lit(0)), lambda ends, block: F.concat(
            ends, F.array(F.element_at(ends, -1) + block["end"])))
        return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), lambda block, at: F.transform(
            block["spans"], lambda s: s.withField("start", s["start"] + at).withField("end", s["end"] + at))))

    none = F.expr(f"cast(array() as array<{_SPAN}>)")
    summed = F.transform(_blocks(_let(F.regexp_extract_all(text, F.lit(pattern), 0), pairs)), lambda block: F.aggregate(
        block, F.struct(F.lit(0).alias("end"), none.alias("spans")), add))
    return F.when(text.rlike(pattern), _let(summed, moved)).otherwise(none)


def _apart(spans: Column, others: list[Column]) -> Column:
    """The spans that overlap none of the others, each an ordered array of spans that don't overlap.

    A span is compared with the ends of each block, and only with the members of a block that it meets.
    """
    def meets(one: Column, low: Column, high: Column) -> Column:
        return (low["start"] < one["end"]) & (high["end"] > one["start"])

    def kept(blocks: Column) -> Column:
        return F.filter(spans, lambda s: ~F.exists(blocks, lambda block: meets(s, F.get(block, F.lit(0)), F.element_at(
            block, -1)) & F.exists(block, lambda other: meets(s, other, other))))

    return _let(F.concat(*map(_blocks, others)), kept)


def best_window_bits(text: Column) -> Column:
    """Largest Shannon entropy, in bits per character, of ``WINDOW`` consecutive characters.

    With ``c`` the count of each character in a window of ``n``, it is ``log2(n) - sum(c * log2(c)) / n``.
    The sum is carried along the text: only the character that enters and the one that leaves change it.
    Null for texts shorter than a window.
    """
    def part(count: Column) -> Column:
        return F.when(count > 0, count * F.log2(count)).otherwise(0.0)

    def count(window: Column, char: Column) -> Column:
        return F.length(window) - F.length(F.replace(window, char, F.lit("")))

    def step(state: Column, char: Column) -> Column:
        before = count(state["window"], char)
        entered = F.concat(state["window"], char)
        total = state["sum"] + part(before + 1) - part(before)
        full = F.length(entered) > WINDOW
        leaving = count(entered, F.substring(entered, 1, 1))
        total = F.when(full, total - part(leaving) + part(leaving - 1)).otherwise(total)
        return F.struct(F.when(full, F.substring(entered, 2, WINDOW)).otherwise(entered).alias("window"),
                        total.alias("sum"),
                        F.when(F.length(entered) >= WINDOW, F.least(state["least"], total)).otherwise(
                            state["least"]).alias("least"))

    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("sum"), F.lit(None).cast("double").alias("least"))
    return F.aggregate(F.split(text, ""), start, step,
                       lambda state: F.log2(F.lit(float(WINDOW))) - state["least"] / WINDOW)


def _looks_random(match: Column) -> Column:
    needed = F.when(match.rlike("^[0-9a-fA-F]+$"), HEX_BITS).otherwise(OTHER_BITS)
    return F.when(~match.rlike(MIXED) | match.rlike(ALLOWED), False).otherwise(best_window_bits(match) >= needed)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Locate likely credentials in every text.

    Kinds are ``assign`` (a keyword such as ``password``, a colon or equals sign, and a value of 6 or
    more characters), ``access`` (access key ids), ``hex`` (24 or more hexadecimal digits) and
    ``entropy`` (other long strings with a window that looks random, unless they are allowed).

    Returns one row per input row: the id column and ``spans``, an array of ``start, rank, kind, end,
    match`` ordered by start and kind, in code points with the end exclusive. Null and empty texts
    have no spans; repeated rows and null ids are scanned like any other. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("id"), *(_located(text, pattern, i, kind).alias(kind)
                                                     for i, (kind, pattern) in enumerate(PATTERNS.items())),
                        _located(text, CANDIDATE, len(PATTERNS), "entropy").alias("entropy"))
    found = found.withColumn("assign", F.filter("assign", lambda s: s["match"].rlike(LONG_ASSIGNMENT)))
    random = F.filter(_apart(F.col("entropy"), [F.col(kind) for kind in PATTERNS]), lambda s: _looks_random(s["match"]))
    return found.select(F.col("id").alias(id_col), F.array_sort(F.concat(*PATTERNS, random)).alias("spans"))
