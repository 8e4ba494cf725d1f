"""Column expressions shared by the operators. All of them stay inside the JVM (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money is exact: 38 digits, 18 after the point, never a double.
MONEY = DecimalType(38, 18)

# A decimal number as text: optional sign, digits with an optional point (or a leading point),
# an optional exponent, and white space around it. Thousands separators, letters and NaN fail.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# A whole number as text: optional sign, digits, white space around it.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def evaluate_once(df: DataFrame, **cols: Column) -> DataFrame:
    """``df`` with the given columns added, each evaluated exactly once per row.

    Catalyst copies a projected expression into every filter it pushes below the projection, so a
    JSON parse or a long rule chain that later filters refer to would run again for each reference
    (and can outgrow the 64 KB limit of a generated method). Columns produced by a generator are not
    copied: filters on them stay above it. A one-element ``inline`` is such a generator; it adds no
    shuffle and no extra pass over the data.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, newlines and tabs included (``trim`` only drops spaces)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def trim_text(c: Column | str) -> Column:
    """Remove white space of every script from both ends."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def decimal_or_null(c: Column | str) -> Column:
    """The exact decimal value of a money string, or null when it is not a decimal number. The cast ignores white space around it."""
    c = col_(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(MONEY))


def integer_or_null(c: Column | str) -> Column:
    c = col_(c)
    return F.when(c.rlike(INTEGER_TEXT), strip_ws(c).try_cast("long"))


def blank_to(c: Column | str, default: str) -> Column:
    """Null and the empty string both mean "missing"; the value is otherwise kept verbatim."""
    c = col_(c)
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def json_quote(c: Column | str) -> Column:
    """Encode a string as a JSON string literal (quotes and escapes added)."""
    return F.to_json(col_(c).cast("variant"))


def micros_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.ffffff`` in the session time zone (UTC), always six fraction digits."""
    return F.date_format(col_(ts), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, fraction dropped."""
    return F.floor(F.unix_micros(col_(ts)) / F.lit(1_000_000)).cast("long")


def url_decode_or_raw(c: Column | str) -> Column:
    """Form-decode an object key ('+' is a space, %XX are UTF-8 bytes); keep the raw text if it fails."""
    c = col_(c)
    return F.coalesce(F.try_url_decode(c), c)


def glob_to_regex(glob: str) -> str:
    """A shell-style (``fnmatch``) pattern as an anchored Java regex; ``*`` also crosses ``/``."""
    out = []
    i, n = 0, len(glob)
    while i < n:
        ch = glob[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            j = glob.find("]", i + 1)
            if j == -1:
                out.append(r"\[")
            else:
                body = glob[i + 1 : j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        else:
            out.append("\\Q" + ch + "\\E" if not ch.isalnum() else ch)
        i += 1
    return "".join(out)


def globs_regex(globs: str | Iterable[str]) -> str | None:
    """One anchored regex matching any of the ``;``-separated globs; None when the list is empty."""
    parts = [g for g in (globs.split(";") if isinstance(globs, str) else globs) if g]
    if not parts:
        return None
    return "^(?s)(?:" + "|".join(glob_to_regex(g) for g in parts) + ")$"


def matches_globs(c: Column | str, globs: str | Iterable[str]) -> Column:
    """True when the path matches one of the globs; an empty glob list matches nothing."""
    rx = globs_regex(globs)
    if rx is None:
        return F.lit(False)
    return col_(c).rlike(rx)


def last_part(c: Column | str, sep: str) -> Column:
    """The text after the last separator (the whole text when there is none)."""
    return F.substring_index(col_(c), sep, -1)


def json_value(text: Column | str) -> Column:
    """The text as a JSON value, or null when it is not exactly one JSON value.

    Spark's own parser stops after the first value. Here the text is parsed as the first element of a list
    that ends with a 0, so anything left over after the value shows. Of repeated keys the last one counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_parse_json(F.concat(F.lit("["), col_(text), F.lit(",0]")))
    whole = lambda v: (F.try_variant_get(v, "$[1]", "int") == 0) & F.try_variant_get(v, "$[2]", "variant").isNull()
    return F.transform(F.array(listed), lambda v: F.when(whole(v), F.try_variant_get(v, "$[0]", "variant")))[0]


def variant_text(v: Column, path: str) -> Column:
    """A JSON value as text: strings as they are, other values as compact JSON, JSON null as null."""
    x = F.try_variant_get(v, path, "variant")
    return F.when(~F.is_variant_null(x), F.coalesce(F.try_variant_get(v, path, "string"), F.to_json(x)))
