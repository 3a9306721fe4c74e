"""Column -> Column helpers.

All of them compile to built-in expressions, so they stay inside whole-stage
code generation; rule tables become map literals looked up per row.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from airq.config import FOUND_FALLBACK, PHYSICAL_LIMITS, SEASON_LABELS, WHO_DAILY_LIMITS

# Every character Python's str.strip() removes (Unicode white space and the
# ASCII separators), derived from the character database rather than listed.
UNICODE_SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _map_literal(mapping: dict) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def nan_to_null(c: Column | str) -> Column:
    """NaN means missing: turn it into SQL NULL so counts, averages and >= agree."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces).

    A character-set trim, not a regular expression, so it stays cheap when
    Catalyst repeats it in several predicates.
    """
    return F.btrim(_col(c), F.lit(UNICODE_SPACE))


def normalize_parameter(c: Column | str) -> Column:
    """Lower-case a parameter name and strip surrounding white space."""
    return strip_unicode(F.lower(_col(c)))


def limit_of(parameter: Column | str, limits: dict[str, float] | None = None) -> Column:
    """The daily limit of a parameter, NULL for an unknown one."""
    return _map_literal(limits or WHO_DAILY_LIMITS)[_col(parameter)]


def above_limit_flag(value: Column | str, parameter: Column | str,
                     limits: dict[str, float] | None = None) -> Column:
    """1 when value is strictly above the parameter's limit, else 0 (unknown or NULL gives 0)."""
    return F.coalesce((_col(value) > limit_of(parameter, limits)).cast("int"), F.lit(0))


exceedance_flag = above_limit_flag


def within_physical_limits(value: Column | str, parameter: Column | str,
                           limits: dict[str, tuple[float, float]] | None = None) -> Column:
    """Inclusive per-parameter range; a parameter without a rule passes."""
    limits = limits or PHYSICAL_LIMITS
    lo = _map_literal({k: v[0] for k, v in limits.items()})[_col(parameter)]
    hi = _map_literal({k: v[1] for k, v in limits.items()})[_col(parameter)]
    return F.when(lo.isNull(), F.lit(True)).otherwise(_col(value).between(lo, hi))


def calendar_year(date: Column | str) -> Column:
    return F.year(_col(date))


def calendar_month(date: Column | str) -> Column:
    return F.month(_col(date))


def calendar_parts(date: Column | str) -> tuple[Column, Column]:
    """``year`` and ``month`` of a date."""
    return F.year(_col(date)).alias("year"), F.month(_col(date)).alias("month")


def season_label(month: Column | str, labels: dict[int, str] | None = None) -> Column:
    """Season name of a calendar month."""
    return _map_literal(labels or SEASON_LABELS)[_col(month)]


def days_in_month(date: Column | str) -> Column:
    """Calendar days of the date's month, leap years respected."""
    return F.dayofmonth(F.last_day(_col(date)))


def utc_date_prefix(utc: Column | str) -> Column:
    """Day of a UTC timestamp text: its first 10 characters as yyyy-MM-dd.

    No time-zone conversion happens, so ``2021-12-31T23:00:00Z`` stays on
    2021-12-31.  Absent, empty or malformed text gives NULL.
    """
    return F.try_to_date(F.substring(_col(utc), 1, 10), "yyyy-MM-dd")


def parse_date(c: Column | str, strict: bool = False, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to DATE: strict raises on malformed text, lenient gives NULL."""
    return F.to_date(_col(c), fmt) if strict else F.try_to_date(_col(c), fmt)


def round_reading(c: Column | str, digits: int = 4) -> Column:
    """Round half-even to ``digits`` decimals."""
    return F.bround(_col(c), digits)


def parse_found_count(found: Column | str, endpoint: Column | str) -> Column:
    """Declared result count of a page from its ``meta.found`` variant.

    '>' and '<' are removed (and '+' on day pages), the rest trimmed and read
    as an integer.  An absent key gives 0; a JSON null or text that still is
    not a number gives the endpoint's fallback (9999 for locations, 9999999
    for days).
    """
    found, endpoint = _col(found), _col(endpoint)
    text = F.try_variant_get(found, "$", "string")
    cleaned = F.when(endpoint == "days", F.translate(text, "<>+", "")).otherwise(F.translate(text, "<>", ""))
    parsed = F.trim(cleaned).try_cast("bigint")
    fallback = _map_literal(FOUND_FALLBACK)[endpoint].cast("bigint")
    return F.when(found.isNull(), F.lit(0).cast("bigint")).otherwise(F.coalesce(parsed, fallback))


def found_is_lower_bound(found: Column | str) -> Column:
    """True when the declared count (a ``meta.found`` variant) only bounds the real one."""
    text = F.try_variant_get(_col(found), "$", "string")
    return F.coalesce(text.contains(">") | text.contains("+"), F.lit(False))
