"""Matching and normalising names typed by people."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def match_key(text: Column) -> Column:
    """Key for matching a name ignoring case and trailing white space.

    Case is folded through upper case, so ``ß`` matches ``SS``. White space at
    the end goes in all its Unicode forms, no-break and em spaces included.
    Leading blanks are kept.
    """
    # Spark would reduce lower(upper(x)) to lower(x), so the blanks go in between.
    return F.lower(F.regexp_replace(F.upper(text), r"(?U)\s+$", ""))


def name_in(column: Column, names: Iterable[str] | None) -> Column:
    """``column`` matches one of ``names`` by :func:`match_key`.

    ``None`` means no restriction. The parameter side goes through the
    same expression, so Catalyst folds it to a constant ``IN`` list.
    """
    if names is None:
        return F.lit(True)
    if isinstance(names, str):
        names = [names]
    keys = [match_key(F.lit(n)) for n in names]
    if not keys:
        return F.lit(False)
    return match_key(column).isin(*keys)


def normalise_name(text: str | None) -> str | None:
    """NFKC, full case folding, trimmed, inner white space made one space."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", text).casefold())
    return " ".join(folded.split())


@pandas_udf(StringType())
def normalised_name(texts: pd.Series) -> pd.Series:
    """Vectorised :func:`normalise_name` (Unicode folding has no Spark built-in)."""
    return texts.map(normalise_name, na_action="ignore")
