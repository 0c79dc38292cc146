"""Column rules that clean bronze profiles and orders.

Each function maps a ``Column`` to a ``Column`` built only from Spark's
built-in expressions, so the rules stay inside whole-stage code generation
and work the same in batch and streaming plans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard country for each lower-cased raw spelling; anything else is "Unknown".
COUNTRY_ALIASES: Mapping[str, Sequence[str]] = {
    "Taiwan": ("taiwan", "tw"),
    "Japan": ("japan", "jp"),
    "United States": ("united states", "us", "usa"),
}
UNKNOWN = "Unknown"

# Profile creation times are written year/month/day hour:minute with unpadded parts.
PROFILE_TS_FORMAT = "yyyy/M/d H:mm"

# Accepted order date spellings, tried in this order; the regex pins the
# whole text to four-digit years and two-digit months and days.
ORDER_DATE_FORMATS: Sequence[tuple[str, str]] = (
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("yyyy/MM/dd", r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"),
    ("yyyyMMdd", r"^[0-9]{8}$"),
)

VALID_AMOUNT_RULE = "valid_amount"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_email(c: Column | str) -> Column:
    """NULL or an address without '@' becomes 'Unknown'; anything else is kept as is."""
    c = _col(c)
    return F.when(c.isNull() | ~c.contains("@"), F.lit(UNKNOWN)).otherwise(c)


def standardize_country(
    c: Column | str, aliases: Mapping[str, Sequence[str]] = COUNTRY_ALIASES
) -> Column:
    """Map a raw country spelling to its standard name.

    The value is lower-cased but not trimmed, so padded or full-width forms,
    empty text and NULL all give 'Unknown'.
    """
    low = F.lower(_col(c))
    out = None
    for standard, spellings in aliases.items():
        cond = low.isin(*spellings)
        out = F.when(cond, F.lit(standard)) if out is None else out.when(cond, F.lit(standard))
    return out.otherwise(F.lit(UNKNOWN))


def parse_profile_ts(c: Column | str, fmt: str = PROFILE_TS_FORMAT) -> Column:
    """Parse a profile time; text in any other form gives NULL (never an error)."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_order_date(
    c: Column | str, formats: Sequence[tuple[str, str]] = ORDER_DATE_FORMATS
) -> Column:
    """First accepted format that matches the whole text and names a real date.

    Unpadded parts, impossible dates, suffixes, leading spaces and junk give
    NULL; the row itself is never dropped here.
    """
    c = _col(c)
    return F.coalesce(
        *[F.when(c.rlike(rx), F.try_to_date(c, fmt)) for fmt, rx in formats]
    )


def valid_amount(c: Column | str = "amount") -> Column:
    """The valid_amount rule: amount > 0.

    NULL fails.  NaN ranks above every number in Spark, so it passes.
    """
    return F.coalesce(_col(c) > 0, F.lit(False))


def month_start(date_col: Column | str) -> Column:
    """First instant (00:00, session zone) of a date's calendar month; NULL stays NULL."""
    return F.date_trunc("MONTH", F.to_timestamp(_col(date_col)))


def month_label(ts_col: Column | str) -> Column:
    """A month written as yyyy-MM."""
    return F.date_format(_col(ts_col), "yyyy-MM")


def round_money(c: Column | str, scale: int = 2) -> Column:
    """Round half away from zero; NaN stays NaN, NULL stays NULL."""
    return F.round(_col(c), scale)


def ratio(numerator: Column | str, denominator: Column | str, scale: int = 2) -> Column:
    """Rounded ratio; a zero or NULL denominator gives NULL instead of an error."""
    return F.round(F.try_divide(_col(numerator), _col(denominator)), scale)
