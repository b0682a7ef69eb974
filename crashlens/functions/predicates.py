"""Column expressions shared by the analyses.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation and
follows SQL NULL rules: a comparison with NULL is NULL, and a filter drops it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens import schema

# Outer white space including Unicode separators such as the non-breaking space.
_SPACE = r"[\s\x0B\x85\p{Z}]+"
_OUTER_SPACE = rf"^{_SPACE}|{_SPACE}$"


def col(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def is_licensed(c: str | Column = "DRVR_LIC_TYPE_ID") -> Column:
    """Holder of a driver or commercial licence, compared as stored."""
    return col(c).isin(*schema.LICENSED_TYPES)


def is_killed(c: str | Column = "PRSN_INJRY_SEV_ID") -> Column:
    return col(c) == F.lit("KILLED")


def contains(c: str | Column, text: str) -> Column:
    """Case-sensitive substring test; NULL input gives NULL, which a filter drops."""
    return col(c).contains(text)


def contains_any_case(c: str | Column, text: str) -> Column:
    """Substring test after upper-casing the value; ``text`` is given in upper case."""
    return F.upper(col(c)).contains(text)


def any_contains(cols: list[str] | tuple[str, ...], text: str) -> Column:
    """True when one of the columns contains ``text``; a NULL column simply does not match."""
    out = None
    for c in cols:
        term = F.coalesce(contains(c, text), F.lit(False))
        out = term if out is None else out | term
    return out


def trim_unicode(c: str | Column) -> Column:
    """Remove outer white space, Unicode spaces included."""
    return F.regexp_replace(col(c), _OUTER_SPACE, "")


def normalise_text(c: str | Column) -> Column:
    """Trim outer white space, collapse inner runs to one space and upper-case."""
    return F.upper(F.regexp_replace(trim_unicode(c), _SPACE, " "))


def lenient_int(c: str | Column) -> Column:
    """Text to a 32-bit integer, NULL when it is not an optional sign and digits.

    Outer spaces are ignored. Values such as ``9.5`` or ``1e3`` give NULL instead of an error,
    whatever the session's ANSI setting.
    """
    trimmed = F.trim(col(c))
    digits = trimmed.rlike(r"^[+-]?[0-9]+\z")
    return F.when(digits, trimmed.try_cast("int"))


def converts_to_int(c: str | Column) -> Column:
    """True when ``lenient_int`` gives a value; NULL input counts as not converting."""
    return lenient_int(c).isNotNull()


def is_severe_damage(c: str | Column) -> Column:
    """Damage scale text above ``DAMAGED 4`` in binary order and not a sentinel.

    The comparison is on text, so ``DAMAGED 7 HIGHEST`` and ``UNKNOWN`` pass while ``DAMAGED 10``
    does not.
    """
    return (col(c) > F.lit(schema.SEVERE_DAMAGE_FLOOR)) & ~col(c).isin(*schema.DAMAGE_SENTINELS)


def is_insured_severe(
    scale_1: str = "VEH_DMAG_SCL_1_ID",
    scale_2: str = "VEH_DMAG_SCL_2_ID",
    fin_resp: str = "FIN_RESP_TYPE_ID",
) -> Column:
    """One vehicle that is both insured and severely damaged on either damage scale."""
    severe = F.coalesce(is_severe_damage(scale_1), F.lit(False)) | F.coalesce(
        is_severe_damage(scale_2), F.lit(False)
    )
    return (col(fin_resp) == F.lit(schema.INSURED)) & severe


def damage_level(c: str | Column) -> Column:
    """Level n of a value that is exactly ``DAMAGED n`` or starts with ``DAMAGED n ``; else NULL."""
    return F.when(
        col(c).rlike(r"^DAMAGED [0-9]+( |\z)"),
        F.regexp_extract(col(c), r"^DAMAGED ([0-9]+)", 1).try_cast("int"),
    )


def age_band(c: str | Column = "PRSN_AGE") -> Column:
    """Age band with inclusive bounds; ``invalid`` for NULL or ages outside 0..120."""
    age = col(c)
    return (
        F.when(age.isNull() | (age < 0) | (age > 120), F.lit("invalid"))
        .when(age <= 15, F.lit("0-15"))
        .when(age <= 24, F.lit("16-24"))
        .when(age <= 44, F.lit("25-44"))
        .when(age <= 64, F.lit("45-64"))
        .otherwise(F.lit("65+"))
    )


def charge_category(c: str | Column = "CHARGE") -> Column:
    """Offence category from keywords in the normalised charge text; the first match wins."""
    text = F.upper(trim_unicode(c))
    return (
        F.when(col(c).isNull(), F.lit("missing"))
        .when(text.contains("SPEED"), F.lit("speed"))
        .when(text.contains("INSURANCE") | text.contains("FINANCIAL RESPONSIBILITY"), F.lit("insurance"))
        .when(text.contains("INTOXICATED") | text.contains("DWI"), F.lit("alcohol"))
        .when(text.contains("LICENSE"), F.lit("licence"))
        .otherwise(F.lit("other"))
    )


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since the epoch; independent of the session time zone."""
    return F.unix_micros(col(c))


def utc_day(c: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_month(c: str | Column) -> Column:
    """UTC month of a timestamp as ``YYYY-MM``."""
    return F.date_format(utc_day(c), "yyyy-MM")


def whole_days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down."""
    return F.floor((epoch_micros(later) - epoch_micros(earlier)) / F.lit(86_400_000_000)).cast("long")


def loaded_late(load_ts: str | Column, crash_ts: str | Column, seconds: int = schema.LATE_LOAD_SECONDS) -> Column:
    """Load time more than ``seconds`` after the crash time."""
    return (epoch_micros(load_ts) - epoch_micros(crash_ts)) > F.lit(seconds * 1_000_000)


def valid_vin(c: str | Column = "VIN") -> Column:
    """A usable vehicle id: not NULL, 17 characters and not ``UNKNOWN``."""
    return col(c).isNotNull() & (F.length(col(c)) == 17) & (col(c) != F.lit("UNKNOWN"))
