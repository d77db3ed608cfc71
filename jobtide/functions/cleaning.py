"""Missing-value rules: whole-cell sentinels, zero amounts, posting dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-cell text values that mean "missing" in collected postings (case-sensitive).
NULL_SENTINELS = ("[]", "", "nan", "None", "Unknown", "N/A", "<NA>")

# Text cells a CSV reader treats as missing (the pandas default NA tokens).
CSV_NA_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                 "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def null_if_in(c: Column, values) -> Column:
    """``c`` unless it equals one of ``values`` exactly, then null."""
    return F.when(~c.isin(*values), c)


def null_sentinel_columns(df: DataFrame, sentinels=NULL_SENTINELS, columns=None) -> DataFrame:
    """Replace sentinel cells with null in every string column (or the given ones)."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select([null_if_in(F.col(c), sentinels).alias(c) if c in targets else F.col(c)
                      for c in df.columns])


def missing_amount(c: Column) -> Column:
    """A salary amount with 0 or NaN meaning missing."""
    return F.when(~(F.isnan(c) | (c == 0)), c)


def zero_amounts_to_null(df: DataFrame, columns=("min_amount", "max_amount")) -> DataFrame:
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: missing_amount(F.col(c)) for c in present})


def parse_posting_date(c: Column) -> Column:
    """``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` naming a real instant, else null; never fails."""
    return F.when(c.rlike(DATE_TEXT_PATTERN), c.try_cast("timestamp_ntz"))
