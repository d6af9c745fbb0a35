"""Scalar column expressions.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so the
work stays in whole-stage code generation; none of them depends on the
session time zone (timestamps are wall-clock ``TIMESTAMP_NTZ`` values and epoch
seconds are converted by arithmetic).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Days since 1970 of 0001-01-01 and of 9999-12-31.
FIRST_DAY, LAST_DAY = -719162, 2932896


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(ts: Column | str) -> Column:
    """'yyyy-MM' of a timestamp; NULL stays NULL."""
    return F.date_format(_col(ts), "yyyy-MM")


def day_label(ts: Column | str) -> Column:
    """'yyyy-MM-dd' of a timestamp; NULL stays NULL."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def month_index(ts: Column | str) -> Column:
    """Months since year 0, so that December to January is a distance of one."""
    c = _col(ts)
    return F.year(c) * 12 + F.month(c) - 1


def month_text(month: Column | str) -> Column:
    """'yyyy-MM' of a number of months since year 0, as :func:`month_index` gives it."""
    c = _col(month)
    return F.format_string("%04d-%02d", F.floor(c / 12).cast("int"), (c % 12).cast("int") + 1)


def week_start(ts: Column | str) -> Column:
    """The Monday on or before the calendar date of ``ts``."""
    day = F.to_date(_col(ts))
    # dayofweek: Sunday=1 ... Saturday=7, so Monday maps to 0 days back.
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def epoch_date(seconds: Column | str, offset_seconds: Column | str | int = 0) -> Column:
    """Calendar date of epoch ``seconds`` shifted by ``offset_seconds`` (UTC when 0).

    NULL beyond the years 1 to 9999.
    """
    shifted = _col(seconds) + (F.lit(offset_seconds) if isinstance(offset_seconds, int)
                               else _col(offset_seconds))
    day = F.floor(shifted / SECONDS_PER_DAY)
    return F.date_from_unix_date(F.when(day.between(FIRST_DAY, LAST_DAY), day).cast("int"))


def epoch_zone_date(seconds: Column | str, zone: Column | str) -> Column:
    """Calendar date of epoch ``seconds`` in the IANA time zone ``zone``.

    ``zone`` is a zone name such as 'Asia/Seoul' or a Column holding names.

    Unlike a fixed offset this follows daylight-saving changes. The UTC wall
    clock is built by arithmetic on a TIMESTAMP_NTZ, so the session time zone
    plays no part.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_wall = F.timestamp_add("SECOND", F.floor(_col(seconds)).cast("long"), epoch)
    zone_col = F.lit(zone) if isinstance(zone, str) else zone
    return F.to_date(F.convert_timezone(F.lit("UTC"), zone_col, utc_wall))


def null_to_zero(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_half_away(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """Exact ``round(num / den, scale)`` of two integers, halves away from zero.

    Works on the rational value with integer arithmetic, so 29/200 gives 0.15
    (a double division would see 0.14499999...). NULL when ``den`` is 0.
    """
    n, d = _col(num).cast("long"), _col(den).cast("long")
    factor = 10 ** scale
    magnitude = F.floor((F.abs(n) * (2 * factor) + d) / (d * 2)).cast("long")
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d > 0, signed / F.lit(float(factor)))


def net_share_score(positive: Column | str, negative: Column | str, total: Column | str,
                    scale: int = 2) -> Column:
    """(positive - negative) / total rounded half away from zero; NULL when total is 0."""
    return round_half_away(_col(positive) - _col(negative), total, scale)


def plain_double_text(x: Column | str, max_digits: int = 17) -> Column:
    """Shortest plain decimal text that reads back as the same double.

    At least one digit follows the point (11 -> '11.0', -0.0 -> '-0.0') and no
    exponent is used. Candidates with 1, 2, ... fractional digits are tried in
    order and the first that round-trips wins; the CASE stops at the first hit,
    so typical two-decimal values cost two or three formats. Numbers that need
    more fractional digits, and those of 17 digits or more before the point, are
    formatted with an exponent, again by the fewest digits that read back, and
    their decimal point is then moved.
    """
    c = _col(x).cast("double")
    short = F.coalesce(*[F.when(text.cast("double") == c, text)
                         for text in (F.format_string(f"%.{digits}e", c) for digits in range(17))])
    expr = F.when(F.abs(c) >= 1e16, F.transform(F.array(short), _large_without_exponent)[0])
    for digits in range(1, max_digits + 1):
        candidate = F.format_string(f"%.{digits}f", c)
        expr = expr.when(candidate.cast("double") == c, candidate)
    return F.when(c.isNotNull(), expr.otherwise(F.transform(F.array(short), _without_exponent)[0]))


def _large_without_exponent(text: Column) -> Column:
    """Plain decimal text of a number such as '-1.25e+20', whose digits all stand before the point."""
    digits = F.regexp_replace(F.regexp_extract(text, r"([0-9.]+)e", 1), r"\.", "")
    size = F.regexp_extract(text, r"e\+([0-9]+)", 1).cast("int") + 1
    return F.concat(F.when(text.startswith("-"), "-").otherwise(""), F.rpad(digits, size, "0"), F.lit(".0"))


def _without_exponent(text: Column) -> Column:
    """Plain decimal text of a number such as '-1.25e-20'."""
    digits = F.regexp_replace(F.regexp_extract(text, r"([0-9.]+)e", 1), r"\.", "")
    zeros = F.repeat(F.lit("0"), F.regexp_extract(text, r"e-([0-9]+)", 1).cast("int") - 1)
    return F.concat(F.when(text.startswith("-"), "-").otherwise(""), F.lit("0."), zeros, digits)
