"""Column expressions that clean the scraped text fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never fail on unreadable input: text that cannot be
read gives NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# yyyy, yyyy-m or yyyy-m-d with one- or two-digit month and day.
DATE_PATTERN = r"^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?$"

# The licence text that marks a listing as exempt from registration.
EXEMPT_TEXT = "Exempt"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def clean_price(c: Column | str) -> Column:
    """Nightly price from currency text.

    Every ``$`` and ``,`` is removed and surrounding white space ignored; the
    rest must be a decimal number or ``NaN``. Anything else gives NULL, so
    ``1.250,00`` reads as 1.25 and ``€85`` as NULL.
    """
    text = strip_space(F.translate(_col(c), "$,", ""))
    return (
        F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
        .when(text == F.lit("NaN"), F.lit(float("nan")))
    )


def not_exempt_flag(c: Column | str) -> Column:
    """0 when the licence text is exactly ``Exempt``, else 1 (NULL included).

    Matching is case- and space-sensitive: `` Exempt`` and ``EXEMPT`` are 1.
    By the listings convention a missing licence is drawn as licensed.
    """
    return F.when(_col(c) == F.lit(EXEMPT_TEXT), F.lit(0)).otherwise(F.lit(1)).cast("int")


def parse_host_since(c: Column | str) -> Column:
    """Date from host-start text: yyyy-mm-dd, yyyy-mm (first day) or yyyy (1 January).

    The text is trimmed first; one-digit months and days are accepted; a date
    that does not exist (``2023-02-29``) or any other shape gives NULL.
    """
    text = strip_space(c)
    year = F.regexp_extract(text, DATE_PATTERN, 1)
    month = F.regexp_extract(text, DATE_PATTERN, 3)
    day = F.regexp_extract(text, DATE_PATTERN, 5)
    normalised = F.concat_ws(
        "-", year,
        F.when(month == "", F.lit("1")).otherwise(month),
        F.when(day == "", F.lit("1")).otherwise(day),
    )
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(normalised, "yyyy-M-d"))


def host_since_days(c: Column | str, as_of: dt.date | None = None) -> Column:
    """Days from the host start to ``as_of``, by default today; negative for later dates, NULL if unreadable."""
    return F.datediff(F.lit(as_of) if as_of else F.current_date(), parse_host_since(c)).cast("int")


def zero_fill(c: Column | str) -> Column:
    """The value as a double, with NULL and NaN replaced by 0."""
    return F.coalesce(F.nanvl(_col(c).cast("double"), F.lit(0.0)), F.lit(0.0))


def is_missing(c: Column | str) -> Column:
    """True when the value is NULL or NaN."""
    x = _col(c).cast("double")
    return x.isNull() | F.isnan(x)
