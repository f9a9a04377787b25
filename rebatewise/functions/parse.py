"""Lenient readers for dates, money and ids delivered as text.

Feeds are dirty, and ANSI mode is on by default in Spark 4, so every reader
uses the `try_` forms: text that cannot be read becomes NULL instead of
failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rebatewise.functions.text import _col, trim_edges

# Date layouts accepted in delivered files, tried in this order: ISO date,
# ISO timestamp (its date part is kept), and US month/day/year.
DATE_FORMATS: tuple[str, ...] = ("yyyy-MM-dd", "yyyy-MM-dd'T'HH:mm:ss", "M/d/yyyy")

# Characters a money text may carry that are not part of the number: the
# currency sign, thousands separators and ASCII whitespace.
MONEY_NOISE = "$, \t\n\x0b\x0c\r"

SILVER_MONEY = "decimal(28,8)"
MART_MONEY = "decimal(18,2)"


def parse_date(c: Column | str, formats: Sequence[str] = DATE_FORMATS,
               trimmed: bool = False) -> Column:
    """First layout that reads the trimmed text, as a DATE; else NULL.

    Impossible dates such as `2024-02-30` do not read under any layout.
    """
    t = _col(c) if trimmed else trim_edges(c)
    tries = []
    for fmt in formats:
        if "H" in fmt:
            tries.append(F.to_date(F.try_to_timestamp(t, F.lit(fmt))))
        else:
            tries.append(F.try_to_date(t, fmt))
    return F.coalesce(*tries)


def money_text(c: Column | str) -> Column:
    """Money text without currency signs, thousands separators or spaces.

    `translate` deletes the listed characters with a character map, which is
    much cheaper per row than a regular expression.
    """
    return F.translate(_col(c), MONEY_NOISE, "")


def parse_money(c: Column | str, dtype: str = SILVER_MONEY) -> Column:
    """Read money text as an exact decimal; `n/a`, `NaN`, `(5)` and blank give NULL.

    Parsing straight to decimal avoids the double cast, which accepts `NaN`
    and `inf`. With `decimal(18,2)` the value is rounded to cents, halves away
    from zero.
    """
    return money_text(c).try_cast(dtype)


def to_long_id(c: Column | str) -> Column:
    """Id text read as a number and rounded half to even, as BIGINT.

    `5001.0` gives 5001, `2.5` gives 2, non-numeric text gives NULL.
    """
    return F.bround(trim_edges(c).try_cast("decimal(38,6)"), 0).try_cast("bigint")


def digits_id(c: Column | str) -> Column:
    """Cleaned id text as BIGINT; text that isn't all digits gives NULL.

    The text is named once. Filters on ids are moved down to the scan together with all
    that an id is made of, and each further mention would write that out again.
    """
    return F.translate(_col(c), "+-", "xx").try_cast("bigint")


def whole_number(c: Column | str) -> Column:
    """Text read as a whole number (`3.0` is 3); fractions and junk give NULL."""
    d = trim_edges(c).try_cast("decimal(38,6)")
    return F.when(d == F.floor(d), d.try_cast("int"))


def month_of(d: Column | str) -> Column:
    """`yyyy-MM` text of a date; string order is time order."""
    return F.date_format(_col(d), "yyyy-MM")


def month_number(m: Column | str) -> Column:
    """Months since year 0 of a `yyyy-MM` text, for whole-month differences."""
    m = _col(m)
    return F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int")


def months_between_months(later: Column | str, earlier: Column | str) -> Column:
    """Whole months from `earlier` to `later`, both `yyyy-MM` texts."""
    return month_number(later) - month_number(earlier)


def month_end_instant(m: Column | str) -> Column:
    """First instant (UTC) of the month after the `yyyy-MM` month, as a TIMESTAMP.

    Built from the day number since the epoch, so the result does not depend
    on the session time zone.
    """
    return F.timestamp_seconds(month_end_epoch_seconds(m))


def month_end_epoch_seconds(m: Column | str) -> Column:
    """Epoch seconds of the first UTC instant of the month after the `yyyy-MM` month."""
    start = F.to_date(F.concat(_col(m), F.lit("-01")), "yyyy-MM-dd")
    return F.unix_date(F.add_months(start, 1)).cast("bigint") * 86400


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since the epoch of an instant, with fractions, independent of time zone."""
    return F.unix_micros(_col(ts).cast("timestamp")) / 1e6
