"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; the two text normalisers are the exception and are meant to
run on pre-aggregated distinct values only.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reporting date the network's reports are computed at unless told otherwise.
DEFAULT_AS_OF = "2024-07-01 00:00:00"

# Collation under which relabelling matches values: case- and accent-insensitive.
MATCH_COLLATION = "UNICODE_CI_AI"


def ntz(value: str | dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def months_before(as_of: str | dt.datetime, months: int) -> Column:
    """``as_of`` minus a calendar month interval; the 31st clamps to the month's end."""
    return ntz(as_of) - F.make_ym_interval(F.lit(0), F.lit(int(months)))


def exact_ratio(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` computed exactly and rounded once to ``scale`` decimals, halves up.

    For non-negative counts this is floor((2 * num * 10^s + den) / (2 * den)) / 10^s,
    done in 38-digit decimals so no intermediate rounding can move a half.
    NULL when ``den`` is 0 or NULL.
    """
    p = 10**scale
    a = num.cast("decimal(38,0)") * F.lit(2 * p).cast("decimal(38,0)") + den.cast("decimal(38,0)")
    b = den.cast("decimal(38,0)") * F.lit(2).cast("decimal(38,0)")
    quotient = (a - F.pmod(a, b)) / b
    return F.when(den != 0, (quotient / F.lit(p)).cast("double"))


def scaled_round(num: Column, den: Column, scale: int) -> Column:
    """The integer ``round(num / den, scale) * 10^scale``, exact, halves up; for comparisons."""
    p = 10**scale
    a = num.cast("decimal(38,0)") * F.lit(2 * p).cast("decimal(38,0)") + den.cast("decimal(38,0)")
    b = den.cast("decimal(38,0)") * F.lit(2).cast("decimal(38,0)")
    return F.when(den != 0, ((a - F.pmod(a, b)) / b).cast("decimal(38,0)"))


def month_start(ts: Column) -> Column:
    """First day of the calendar month of ``ts``, as a date."""
    return F.trunc(F.to_date(ts), "month")


def year_month(ts: Column) -> Column:
    """``yyyy-MM`` label of ``ts``; NULL stays NULL."""
    return F.date_format(ts, "yyyy-MM")


def equals_ignoring_case_accents(value: Column, target: str) -> Column:
    """Whole-value equality ignoring case and accents; blanks still count."""
    return F.collate(value, MATCH_COLLATION) == F.lit(target)


def _label_normalizer():
    # Built inside a function so the code ships to Python workers with the UDF,
    # without the package having to be installed there.
    def normalize(values: pd.Series) -> pd.Series:
        import unicodedata

        def one(text):
            if text is None:
                return None
            decomposed = unicodedata.normalize("NFD", text.strip())
            return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()

        return values.map(one)

    return F.pandas_udf(normalize, T.StringType())


def _tag_folder():
    def fold(values: pd.Series) -> pd.Series:
        def one(text):
            if text is None:
                return None
            text = text.strip()
            if text.startswith("#"):
                text = text[1:]
            return text.strip().casefold()

        return values.map(one)

    return F.pandas_udf(fold, T.StringType())


# Trim blanks, drop accents (decompose, remove combining marks), lower-case; NULL stays NULL.
normalize_label = _label_normalizer()

# Strip blanks, one leading "#", blanks again, then full Unicode case folding; NULL stays NULL.
fold_tag_name = _tag_folder()
