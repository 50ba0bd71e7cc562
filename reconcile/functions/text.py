"""Text predicates and normalisations for comparing extract cells.

Everything here returns a `Column` made of built-in expressions, so it stays inside
whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reconcile.columns import NULL_TOKEN

# White space as the comparison rules see it: ASCII white space plus the no-break space.
_WS = "[\\s\\u00A0]"
WHITE_SPACE_CHARS = " \t\n\u000b\f\r\u00a0"

# A plain decimal numeral: optional sign, digits, at most one point, nothing else.
PLAIN_DECIMAL_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill(c: Column | str, token: str = NULL_TOKEN) -> Column:
    """The value, or `token` when it is null."""
    return F.coalesce(_col(c), F.lit(token))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, no-break space included."""
    return F.trim(_col(c), F.lit(WHITE_SPACE_CHARS))


def is_blank(c: Column | str) -> Column:
    """True for empty text or text made only of white space (null stays null)."""
    return _col(c).rlike(f"^{_WS}*$")


def is_missing_text(c: Column | str) -> Column:
    """True when a value is null, or after trimming is empty or spells NULL in any case."""
    t = F.upper(strip_ws(c))
    return _col(c).isNull() | (t == F.lit("")) | (t == F.lit("NULL"))


def is_plain_decimal(c: Column | str) -> Column:
    """True when the text is a plain decimal numeral; false for null."""
    return F.coalesce(_col(c).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def _canonical_text(c: Column) -> Column:
    """Canonical text of a plain decimal numeral of any length, by string operations."""
    body = F.ltrim(F.ltrim(c, F.lit("+")), F.lit("-"))
    int_part = F.ltrim(F.substring_index(body, ".", 1), F.lit("0"))
    frac_part = F.when(body.contains("."), F.rtrim(F.substring_index(body, ".", -1), F.lit("0"))).otherwise(F.lit(""))
    is_zero = (int_part == "") & (frac_part == "")
    sign = F.when(c.startswith("-") & ~is_zero, F.lit("-")).otherwise(F.lit(""))
    digits = F.concat(
        F.when(int_part == "", F.lit("0")).otherwise(int_part),
        F.when(frac_part == "", F.lit("")).otherwise(F.concat(F.lit("."), frac_part)),
    )
    return F.concat(sign, digits)


def canonical_decimal(c: Column | str) -> Column:
    """Exact canonical text of a plain decimal numeral, so that 010, 10 and 10.0 agree.

    Leading zeros of the integer part and trailing zeros of the fraction are dropped and
    a negative zero becomes 0. String operations keep it exact for numerals of any
    length, unlike a cast to a fixed decimal type. Null when the input is not a plain
    decimal numeral.
    """
    c = _col(c)
    return F.when(is_plain_decimal(c), _canonical_text(c))


def cents_and_rest(c: Column | str) -> tuple[Column, Column]:
    """A plain decimal numeral as two decimals that add up to it: cut to two places, and the rest.

    Numerals of up to 36 whole digits fit; places after the twentieth are rounded.
    """
    c = _col(c)
    rest = F.regexp_extract(c, "[.][0-9]{2}([0-9]+)", 1)
    signed = F.concat(F.when(c.startswith("-"), F.lit("-0.00")).otherwise(F.lit("0.00")), rest)
    return F.regexp_extract(c, "^[+-]?[0-9]*[.]?[0-9]{0,2}", 0).cast("decimal(38,2)"), signed.cast("decimal(38,20)")


def rounded_to_cents(cents: Column, rest: Column) -> Column:
    """The sum of both parts rounded to two places, halves away from zero, with 36 whole digits."""
    whole = F.floor(rest * 100).cast("decimal(38,0)")
    over = rest * 100 - whole
    down = cents + (whole / 100).cast("decimal(38,2)")
    up = (over > F.lit(0.5).cast("decimal(2,1)")) | ((over == F.lit(0.5).cast("decimal(2,1)")) & (down >= 0))
    return (down + F.when(up, F.expr("0.01BD")).otherwise(F.expr("0.00BD"))).cast("decimal(38,2)")


def timestamp_sort_key(c: Column | str) -> Column:
    """Sortable form of a `yyyy-MM-dd HH:mm:ss` text with a `T` or a space before the time.

    The result is the text with a space separator, whose binary order is time order, and
    null when the text is not a valid timestamp, so unreadable values sort as earliest.
    Comparing text avoids any dependence on the session time zone.
    """
    text = F.regexp_replace(_col(c), "^([0-9]{4}-[0-9]{2}-[0-9]{2})T", "$1 ")
    well_formed = text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    valid = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.when(well_formed & valid, text)
