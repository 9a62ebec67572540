"""Column expressions shared by the cohort, measurement and feature jobs.

Every function here returns a built-in Spark ``Column`` so that the
expressions stay inside whole-stage code generation and can be pushed
towards the scan. None of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ICD-9 diagnosis codes that mark a stay as septic: septic shock, sepsis and
# severe sepsis.
SEPSIS_CODES = ("78552", "99591", "99592")

# Text accepted as a plain number: an optional sign, then digits with at most
# one dot and at least one digit.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Death dates held as text: a date, optionally followed by a time of day.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# Integer ids held as text: an optional sign and decimal digits.
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+$"

# Days per year used to turn a day count into an age.
DAYS_PER_YEAR = 365.242


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def is_plain_number(c: str | Column) -> Column:
    """True when the trimmed text is a plain decimal number.

    ``try_cast`` alone is not enough: Spark accepts ``NaN``, ``Infinity`` and
    suffixed literals such as ``1d``, which are not doses.
    """
    return strip_whitespace(c).rlike(PLAIN_NUMBER_PATTERN)


def plain_number(c: str | Column) -> Column:
    """The trimmed text read as a double when it is a plain number that fits one, else NULL."""
    text = strip_whitespace(c)
    value = text.try_cast("double")
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def truncated_number(c: str | Column) -> Column:
    """The truncating compatibility reading of a dispensed amount.

    For plain numbers only: keep three characters from the first dot, or the
    first two characters when there is no dot, and read the kept text as a
    number. A lone dot gives NULL, so ``1.25`` becomes 0.25 and ``250`` 25.
    """
    text = strip_whitespace(c)
    dot = F.instr(text, ".")
    kept = F.when(dot > 0, F.substring(text, dot, 3)).otherwise(F.substring(text, 1, 2))
    kept = F.nullif(kept, F.lit("."))
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), kept.try_cast("double"))


def unit_key(c: str | Column) -> Column:
    """Normalize a unit of measure: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(col(c)))


def parse_date_text(c: str | Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DD`` text to ``timestamp_ntz``.

    Anything else, including empty text and impossible dates, gives NULL.
    """
    text = col(c)
    return F.when(text.rlike(DATE_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def parse_integer_text(c: str | Column) -> Column:
    """Trimmed text that is an optional sign and digits, as a 64-bit integer."""
    text = strip_whitespace(c)
    return F.when(text.rlike(INTEGER_TEXT_PATTERN), text.try_cast("bigint"))


def stay_id(c: str | Column) -> Column:
    """The stay that a text names: trimmed, it must be the id as it is written in decimal, so ``007`` names none."""
    number = parse_integer_text(c)
    return F.when(number.cast("string") == strip_whitespace(c), number)


def minus_days(ts: str | Column, days: int) -> Column:
    """Subtract whole 24-hour days, keeping the time of day."""
    return col(ts) - F.make_dt_interval(F.lit(days))


def gender_indicator(gender: str | Column) -> Column:
    """1 for male, 0 for female, NULL otherwise; case and trailing white space ignored."""
    g = F.lower(F.regexp_replace(col(gender), r"\s+\z", ""))
    return F.when(g == "m", F.lit(1)).when(g == "f", F.lit(0)).cast("int")


def age_in_years(dob: str | Column, when: str | Column) -> Column:
    """Calendar days from birth to ``when`` over 365.242, rounded to 2 places."""
    return F.round(F.datediff(col(when), col(dob)) / F.lit(DAYS_PER_YEAR), 2)


# Age bands in the order they are tested; the first match wins, so the
# overlapping limits resolve the same way every time.
AGE_BANDS = (
    (">89", 6),
    ("60-89", 5),
    ("40-60", 4),
    ("26-40", 3),
    ("15-26", 2),
    ("neonate", 1),
    ("middle", 0),
)


def age_group(age: str | Column, has_admission: str | Column) -> Column:
    """Band an age; NULL when the patient has no admission at all."""
    a = col(age)
    band = (
        F.when(a > 89, ">89")
        .when((a >= 60) & (a <= 89), "60-89")
        .when((a >= 40) & (a < 60), "40-60")
        .when((a >= 26) & (a < 40), "26-40")
        .when((a >= 14) & (a < 26), "15-26")
        .when(a <= 1, "neonate")
        .otherwise("middle")
    )
    return F.when(col(has_admission), band)


def age_group_indicator(band: str | Column) -> Column:
    """Code an age band 6 (oldest) down to 1 (neonate); other bands and NULL 0."""
    b = F.lower(F.rtrim(col(band)))
    expr = None
    for label, code in AGE_BANDS:
        if code == 0:
            continue
        expr = F.when(b == label, code) if expr is None else expr.when(b == label, code)
    return expr.otherwise(0).cast("int")


def split_fraction(key: str | Column, seed: int) -> Column:
    """A repeatable pseudo-random number in [0, 1) from a seed and a key.

    The first 8 hex digits of ``md5('<seed>:<key>')`` read as an integer and
    divided by 2^32. It depends on nothing but the seed and the key, so a
    split does not move when partitioning or row order change.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))
