"""Text predicates and normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def is_blank(c) -> Column:
    """True when a string is null, empty or only white space (Unicode-aware)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | col.rlike(r"(?U)^\s*$")


def _fold(name):
    if name is None:
        return None
    return unicodedata.normalize("NFKC", name.strip()).casefold()


@pandas_udf(StringType())
def fold_username(names: pd.Series) -> pd.Series:
    """Fold a username: strip outer white space, NFKC-normalise, full case folding.

    Spark has no built-in Unicode normalisation or full case folding (``lower``
    maps one code point to one code point, so it misses foldings such as the
    German sharp s), hence an Arrow-batched pandas UDF.
    """
    return names.map(_fold, na_action="ignore")
