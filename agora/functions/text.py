"""Label comparison that ignores case and accents.

Two labels are equal when the full Unicode case folding of their canonical
decomposition, with combining marks removed, is the same string. Spaces and all
other characters count. Spark has no Unicode normalisation function, so the key
is computed by a vectorised (Arrow-batched) pandas UDF; grouping and joining on
the key then run JVM-side.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold(text: str | None) -> str | None:
    """Case- and accent-insensitive comparison key of one label."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text).casefold()
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))


@F.pandas_udf(T.StringType())
def _fold_batch(values: pd.Series) -> pd.Series:
    return values.map(fold, na_action="ignore")


def fold_key(label: Column | str) -> Column:
    """Comparison key of a label column; NULL stays NULL."""
    return _fold_batch(F.col(label) if isinstance(label, str) else label)
