"""Unicode normalization of names and texts, run as Arrow-batched pandas UDFs.

Spark has no Unicode normalization function, so this is the one place a Python
helper touches them. Names are folded once per distinct name, never per raw row.
"""

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType


def fold_text(name: str | None) -> str | None:
    """NFC, trimmed of Unicode white space, inner runs collapsed to one space, lower-cased."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).lower()


@pandas_udf(StringType())
def folded_name(names: pd.Series) -> pd.Series:
    return names.map(fold_text)


@pandas_udf(StringType())
def lowered_text(texts: pd.Series) -> pd.Series:
    """NFC and then lower case; white space stays."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t).lower(), na_action="ignore")


def person_key(name: str | None) -> str:
    """Last name and first initial without accents, from "First Last" or "Last, First"; '' without a name."""
    letters = unicodedata.normalize("NFD", name or "").casefold()
    words = " ".join("".join(c for c in letters if not unicodedata.combining(c)).split())
    last, comma, first = words.partition(",")
    if not comma:
        first, _, last = words.rpartition(" ")
    return f"{last.strip()}, {first.strip()[:1]}" if last.strip() else ""


@pandas_udf(ArrayType(StringType()))
def person_keys(names: pd.Series) -> pd.Series:
    return names.map(lambda team: [person_key(n) for n in team], na_action="ignore")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
