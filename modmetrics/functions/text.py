"""Text normalisation that Spark has no built-in for.

Unicode compatibility normalisation (NFKC) is applied by a vectorised pandas
UDF; callers apply it to distinct values only, so it stays a small helper.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _body_normalizer() -> Callable[[str], str]:
    # Built as a closure so the UDF ships by value to Python workers that do
    # not have this package installed.
    import unicodedata

    def normalize(text: str) -> str:
        return " ".join(unicodedata.normalize("NFKC", text).lower().split())

    return normalize


def normalize_body_text(text: str | None) -> str | None:
    """NFKC form, lower case, outer white space removed, inner runs collapsed to one space."""
    return None if text is None else _body_normalizer()(text)


def normalized_body(col: Column | str) -> Column:
    """Column form of :func:`normalize_body_text` (an Arrow-batched pandas UDF)."""
    normalize = _body_normalizer()

    def batch(texts: pd.Series) -> pd.Series:
        return texts.map(normalize, na_action="ignore")

    return F.pandas_udf(batch, StringType())(F.col(col) if isinstance(col, str) else col)
