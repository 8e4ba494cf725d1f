"""Column expressions on whole texts. They run in the JVM and never cut a text short."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space (space, tab, line feed, vertical tab, form feed, return).
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"

_SPANS = "array<struct<start:int,end:int,text:string>>"
_SCAN_BLOCK = 1000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def word_count(text: Column) -> Column:
    """Number of words as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def line_count(text: Column) -> Column:
    """Number of lines with a word in them as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(rf"[^{SPACE}][^\n]*+")), F.lit(0)).cast("long")


def utf8_size(text: Column) -> Column:
    """Bytes of the text in UTF-8; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def _scan(pieces: Column) -> Column:
    """(end of the last match, matches with their places) of (gap before a match, match) pairs, counted from 0."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))

    def step(acc: Column, piece: Column) -> Column:
        begin = acc["at"] + piece["gap"]
        end = begin + F.length(piece["text"])
        span = F.struct(begin.alias("start"), end.alias("end"), piece["text"].alias("text"))
        return F.struct(end.alias("at"), F.array_append(acc["found"], span).alias("found"))

    return F.aggregate(pieces, start, step)


def _join_scans(blocks: Column) -> Column:
    """The matches of consecutive blocks, moved to their places in the whole text."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("found"))

    def step(acc: Column, block: Column) -> Column:
        moved = F.transform(
            block["found"],
            lambda s: F.struct((s["start"] + acc["at"]).alias("start"), (s["end"] + acc["at"]).alias("end"), s["text"].alias("text")),
        )
        return F.struct((acc["at"] + block["at"]).alias("at"), F.array_append(acc["found"], moved).alias("found"))

    return F.aggregate(blocks, start, step, lambda acc: F.flatten(acc["found"]))


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern``: array of (start, end, text) in code points, end exclusive.

    A null text has no matches. The text between matches gives their places; matches are placed in
    blocks so that a text with very many of them takes little more than linear time.
    """

    def place(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        pieces = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda m, g: F.struct(F.length(g).alias("gap"), m.alias("text")))
        blocks = let(
            pieces,
            lambda p: F.transform(
                F.sequence(F.lit(0), F.floor((F.size(p) - 1) / _SCAN_BLOCK).cast("int")),
                lambda b: _scan(F.slice(p, b * _SCAN_BLOCK + 1, F.lit(_SCAN_BLOCK))),
            ),
        )
        return _join_scans(blocks)

    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))
    return let(found, lambda m: F.when(F.size(m) > 0, place(m)).otherwise(F.array().cast(_SPANS)))


def label_spans(spans: Column, kind: str, order: int) -> Column:
    """The spans as (start, order, end, kind, text), which sort by place and then by the order of their kinds."""
    return F.transform(
        spans,
        lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["text"].alias("text")),
    )


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _blocks(text: Column) -> Column:
    """The text in blocks of equal length, so that a piece from its middle can be cut without reading all before it."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_SCAN_BLOCK}}}+"), F.lit(0))


def _cut(blocks: Column, start: Column, end: Column) -> Column:
    """The text of ``_blocks`` from ``start`` up to ``end``."""
    first = F.floor(start / _SCAN_BLOCK).cast("int")
    near = F.slice(blocks, first + 1, F.floor(end / _SCAN_BLOCK).cast("int") - first + 1)
    return F.substring(F.array_join(near, ""), start - first * _SCAN_BLOCK + 1, end - start)


def _rewrite(text: Column, spans: Column, skip: Callable[[Column, Column], Column], new: Callable[[Column, Column], Column]) -> Column:
    """``text`` with ``new(at, span)`` in the place of each span, ``at`` being the end of the one before; some are skipped."""

    def state(at: Column, parts: Column) -> Column:
        return F.struct(at.alias("at"), parts.alias("parts"))

    def rewrite(blocks: Column) -> Column:
        none = F.array().cast("array<string>")

        def step(acc: Column, s: Column) -> Column:
            kept = _cut(blocks, acc["at"], F.greatest(acc["at"], s["start"]))
            return F.when(skip(acc["at"], s), acc).otherwise(state(s["end"], F.array_append(acc["parts"], F.concat(kept, new(acc["at"], s)))))

        # Every step copies the parts before it, so they are joined after each block of spans.
        def rewrite_block(acc: Column, block: Column) -> Column:
            near = F.slice(spans, block * _SCAN_BLOCK + 1, F.lit(_SCAN_BLOCK))
            return let(F.aggregate(near, state(acc["at"], none), step), lambda r: state(r["at"], F.array_append(acc["parts"], F.array_join(r["parts"], ""))))

        steps = F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / _SCAN_BLOCK).cast("int"))
        return F.aggregate(steps, state(F.lit(0), none), rewrite_block, lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))))

    return F.when(F.size(spans) == 0, text).otherwise(let(_blocks(text), rewrite))


def replace_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by ``<kind>``; of overlapping spans the first one counts."""
    return _rewrite(text, spans, lambda at, s: s["start"] < at, lambda at, s: F.concat(F.lit("<"), s["kind"], F.lit(">")))


def blank_spans(text: Column, spans: Column) -> Column:
    """``text`` with a space for every character of a span; spans are sorted and may overlap."""
    return _rewrite(text, spans, lambda at, s: s["end"] <= at, lambda at, s: F.repeat(F.lit(" "), s["end"] - F.greatest(at, s["start"])))
