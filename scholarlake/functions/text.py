"""String rules shared by parsing, normalization and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trailing version suffix of an id: 'v' then decimal digits.
_VERSION_SUFFIX = r"v(\d+)$"


def work_id(paper_id: Column) -> Column:
    """The id without a final 'v' and digits: all versions of a work share it."""
    return F.regexp_replace(paper_id, _VERSION_SUFFIX, "")


def id_version(paper_id: Column) -> Column:
    """Integer after a final 'v' of the id, else null."""
    digits = F.regexp_extract(paper_id, _VERSION_SUFFIX, 1)
    return F.when(digits != "", digits.try_cast("int"))


def record_version(version: Column, paper_id: Column) -> Column:
    """The record's version when it is decimal digits (white space around allowed),
    else the id's version suffix, else null."""
    given = F.when(version.rlike(r"^\s*\d+\s*$"), F.trim(version).try_cast("int"))
    return F.coalesce(given, id_version(paper_id))


def null_if_empty(col: Column) -> Column:
    return F.when(col != F.lit(""), col)


def fold_name(col: Column) -> Column:
    """Spark-side approximation of a name's folded form (case and white space only).

    Unicode normal forms need the Python helper in ``functions.unicode``.
    """
    return F.lower(F.regexp_replace(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))


def strict_json(text: Column) -> Column:
    """The text as a VARIANT if it is exactly one JSON value, else null.

    The parser stops after the first value. Text after it can't also be right both inside
    a list and inside an object, so such text is found out by these two.
    """
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"r":'), text, F.lit("}")))
    return F.when(in_list.isNotNull() & in_object.isNotNull(), F.try_parse_json(text))
