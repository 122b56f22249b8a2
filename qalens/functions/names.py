"""One form for names that differ only in case, spacing or Unicode form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_name(name: str | None) -> str | None:
    """The name with single spaces, full case folding and composed letters."""
    if name is None:
        return None
    spaced = " ".join(name.split())
    return unicodedata.normalize("NFC", unicodedata.normalize("NFD", spaced).casefold())


@F.pandas_udf(T.StringType())
def normal_name(names: pd.Series) -> pd.Series:
    """``fold_name`` of a column. Group equal names first, so that each is folded once."""
    return names.map(fold_name, na_action="ignore")
