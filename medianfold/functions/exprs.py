"""Column expressions shared by every job: cleaning tests, parsing, rounding, text rendering.

All of them are built-in Spark expressions, so they run inside whole-stage code generation and
never leave the JVM.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# An amount is an optional minus sign, ASCII digits and at most two decimals; nothing else
# (\z, unlike $, does not match before a trailing line break).
# Leading zeros aside, 34 digits before the point are the most that a DECIMAL(38,2) and its cents can hold.
AMOUNT_PATTERN = r"^-?0*[0-9]{1,34}(\.[0-9]{1,2})?\z"
# A date is exactly eight ASCII digits, month, day and four-digit year.
DATE_PATTERN = r"^[0-9]{8}\z"
AMOUNT_TYPE = "decimal(38,2)"
MEDIAN_TYPE = "decimal(38,3)"
CENTS_TYPE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_empty(c) -> Column:
    """True when the text is null or ''; a space or 'NA' is a value."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def amount_is_valid(c) -> Column:
    """True when the text is a well-formed amount (never null)."""
    c = _col(c)
    return F.coalesce(c.rlike(AMOUNT_PATTERN), F.lit(False))


def parse_amount(c) -> Column:
    """Exact DECIMAL(38,2) value of a well-formed amount, else null."""
    c = _col(c)
    return F.when(amount_is_valid(c), c.try_cast(AMOUNT_TYPE))


def zip_prefix(c, width: int = 5) -> Column:
    """First `width` characters of the ZIP text; shorter text whole; null stays null."""
    return F.substring(_col(c), 1, width)


def zip_is_valid(c, width: int = 5) -> Column:
    """True when the ZIP text has at least `width` characters (digits not required)."""
    c = _col(c)
    return F.coalesce(F.length(c) >= width, F.lit(False))


def parse_date(c) -> Column:
    """The day named by MMddyyyy text, null unless it is eight digits forming a real date in
    years 0001-9999."""
    c = _col(c)
    ok = c.rlike(DATE_PATTERN) & (F.substring(c, 5, 4) != F.lit("0000"))
    return F.when(F.coalesce(ok, F.lit(False)), F.try_to_date(c, "MMddyyyy"))


def format_date(c) -> Column:
    """Zero-padded MMddyyyy text of a date."""
    return F.date_format(_col(c), "MMddyyyy")


def cents(c) -> Column:
    """A DECIMAL(38,2) amount as a whole number of cents."""
    return (_col(c) * F.lit(100)).cast(CENTS_TYPE)


def median_from_twice_cents(c) -> Column:
    """Exact DECIMAL(38,3) median from the sum of the two middle values in cents."""
    return (_col(c).cast(CENTS_TYPE) * F.lit(Decimal("0.005"))).cast(MEDIAN_TYPE)


def cents_to_amount(c) -> Column:
    """A whole number of cents back to DECIMAL(38,2)."""
    return (_col(c).cast(CENTS_TYPE) * F.lit(Decimal("0.01"))).cast(AMOUNT_TYPE)


def count_below(value: Column, bounds: Column, n: int, lo: int = 0) -> Column:
    """`lo` plus the number of bounds[lo:n] below `value` (bounds ascending), as a binary search unrolled into nested
    CASE expressions: log2(n) comparisons per row, code-generated. A bound that is missing is not below."""
    if lo >= n:
        return F.lit(lo)
    mid = (lo + n) // 2
    return F.when(F.get(bounds, mid) < value, count_below(value, bounds, n, mid + 1)).otherwise(
        count_below(value, bounds, mid, lo))


def round_median(c, rounding: str = "half_even") -> Column:
    """Round an exact decimal median to whole dollars as BIGINT.

    'half_even' sends ties to the even neighbour (100.5 -> 100, 291.5 -> 292, -2.5 -> -2);
    'half_up' sends them away from zero (-2.5 -> -3). A median too large for a BIGINT gives null.
    """
    c = _col(c)
    if rounding == "half_even":
        return F.bround(c, 0).try_cast("bigint")
    if rounding == "half_up":
        return F.round(c, 0).try_cast("bigint")
    raise ValueError(f"unknown rounding {rounding!r}; use 'half_even' or 'half_up'")


def plain_decimal_text(c) -> Column:
    """A decimal printed without trailing zeros and without a point when whole ('-' for
    negatives)."""
    s = _col(c).cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(trimmed == F.lit("-0"), F.lit("0")).otherwise(trimmed)


def delimited_field(c) -> Column:
    """Render one value for a pipe-delimited line: null as empty, text holding '|' or '"'
    wrapped in quotes with inner quotes doubled, anything else as is."""
    s = _col(c).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(s.isNull(), F.lit("")).when(s.rlike(r'[|"]'), quoted).otherwise(s)


def delimited_line(*cols) -> Column:
    """Join rendered fields with '|'."""
    return F.concat_ws("|", *[delimited_field(c) for c in cols])
