"""Numeric expressions: missing-value handling and Python-style number text."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null, so that aggregates skip it as pandas would."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def float_text(col: Column | str) -> Column:
    """Shortest decimal text of a double with at least one fractional digit.

    Spark's string cast switches to scientific notation outside
    [1e-3, 1e7); those values are rewritten in positional notation.
    Null and NaN give ``nan``.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = c.cast("string")
    pat = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(s, pat, 1)
    lead = F.regexp_extract(s, pat, 2)
    frac = F.regexp_replace(F.regexp_extract(s, pat, 3), "0+$", "")
    exp = F.regexp_extract(s, pat, 4).cast("int")
    digits = F.concat(lead, frac)
    big = F.when(
        F.length(frac) <= exp,
        F.concat(sign, digits, F.repeat(F.lit("0"), exp - F.length(frac)), F.lit(".0")),
    ).otherwise(
        F.concat(sign, F.substr(digits, F.lit(1), exp + 1), F.lit("."),
                 F.substr(digits, exp + 2))
    )
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    positional = F.when(exp >= 0, big).otherwise(small)
    return (
        F.when(c.isNull() | F.isnan(c), F.lit("nan"))
        .when(s.rlike(pat), positional)
        .otherwise(s)
    )


@F.pandas_udf(T.StringType())
def format_general(values: pd.Series, spec: pd.Series) -> pd.Series:
    """Format doubles with a Python format spec such as ``g``, ``.4g`` or ``.2f``.

    Used only on aggregated rows (a handful per answer), where Python's exact
    rounding rules are part of the expected text.
    """
    out = []
    for v, f in zip(values, spec):
        if v is None or pd.isna(v):
            out.append(None)
        else:
            out.append(format(float(v), f))
    return pd.Series(out, dtype=object)
