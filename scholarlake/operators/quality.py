"""Data-quality checks and reports over raw lines and parsed records.

Raw JSON lines are read through Spark's VARIANT type: ``strict_json`` accepts
exactly one JSON value per line, and ``schema_of_variant`` reports each field's
real JSON type, so a number is never mistaken for a string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.functions.text import strict_json
from scholarlake.functions.time import parse_instant
from scholarlake.functions.unicode import folded_name
from scholarlake.operators.records import is_valid_record

# Fields a parsed record must carry, in the order a parser emits them.
REQUIRED_SCALARS = [
    "id",
    "title",
    "summary",
    "published",
    "updated",
    "doi",
    "primary_category",
    "journal_ref",
    "comment",
]
REQUIRED_LISTS = ["authors", "affiliations", "categories"]
OPTIONAL_SCALARS = ["version", "submitter"]

REPAIRED_FIELDS = [*REQUIRED_SCALARS, *OPTIONAL_SCALARS, *REQUIRED_LISTS, "authorships"]
_AUTHORSHIPS = "array<struct<name string, affiliation string>>"
_LIST_TYPES = ["ARRAY<STRING>", "ARRAY<VOID>"]


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _json_type(v: Column, name: str) -> Column:
    """JSON type of one field: 'STRING', 'BIGINT', 'ARRAY<STRING>', 'VOID' for null; null if absent."""
    return F.schema_of_variant(_field(v, name))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Adds ``_v``: the line as a VARIANT when it is one JSON object, else null."""
    v = strict_json(F.col("line"))
    return lines.withColumn(
        "_v", F.when(F.schema_of_variant(v).startswith("OBJECT"), v)
    )


def _is_absent(v: Column, name: str) -> Column:
    return F.coalesce(_json_type(v, name), F.lit("VOID")) == "VOID"


def _is_term_object(v: Column) -> Column:
    """True when categories is an object with a text as its term."""
    return F.coalesce(
        _json_type(v, "categories").startswith("OBJECT")
        & (F.schema_of_variant(F.try_variant_get(v, "$.categories.term", "variant")) == "STRING"),
        F.lit(False),
    )


def _wrong_type(v: Column, name: str) -> Column:
    t = _json_type(v, name)
    allowed = _LIST_TYPES if name in REQUIRED_LISTS else ["STRING"]
    return t.isNotNull() & (t != "VOID") & ~t.isin(allowed)


def jsonl_scan(lines: DataFrame) -> DataFrame:
    """Typed records from raw lines (path, line_no, line); ``malformed`` flags misfits."""
    df = parsed_lines(lines)
    v = F.col("_v")
    fields = []
    for name in REQUIRED_SCALARS + OPTIONAL_SCALARS:
        fields.append(
            F.when(_json_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string")).alias(name)
        )
    for name in REQUIRED_LISTS:
        fields.append(
            F.when(
                _json_type(v, name).isin(_LIST_TYPES),
                F.try_variant_get(v, f"$.{name}", "array<string>"),
            ).alias(name)
        )
    any_wrong = F.lit(False)
    for name in REQUIRED_SCALARS + OPTIONAL_SCALARS + REQUIRED_LISTS:
        any_wrong = any_wrong | _wrong_type(v, name)
    malformed = F.when(v.isNull(), F.lit(True)).otherwise(any_wrong)
    return df.select("path", "line_no", *fields, malformed.alias("malformed"))


def violations(v: Column) -> Column:
    """Sorted distinct violation codes of one parsed line (``v`` null when unparsable)."""
    codes = []
    for name in REQUIRED_SCALARS + REQUIRED_LISTS:
        t = _json_type(v, name)
        codes.append(F.when(t.isNull() | (t == "VOID"), F.lit(f"missing:{name}")))
    for name in REQUIRED_SCALARS + OPTIONAL_SCALARS + REQUIRED_LISTS:
        codes.append(F.when(_wrong_type(v, name), F.lit(f"type:{name}")))
    id_text = F.when(_json_type(v, "id") == "STRING", F.try_variant_get(v, "$.id", "string"))
    codes.append(F.when(id_text == "", F.lit("empty_id")))
    for name in ["published", "updated"]:
        text = F.when(_json_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))
        codes.append(
            F.when((text != "") & parse_instant(text).isNull(), F.lit(f"bad_timestamp:{name}"))
        )
    found = F.array_sort(F.array_distinct(F.array_compact(F.array(*codes))))
    return F.when(v.isNull(), F.array(F.lit("unparsable"))).otherwise(found)


def checked_lines(lines: DataFrame) -> DataFrame:
    """The raw lines with their ``violations``, [] if none.

    Store the result before filtering on ``violations``: a filter over this plan would parse
    each line again for every check in it.
    """
    return parsed_lines(lines).withColumn("violations", violations(F.col("_v"))).drop("_v")


def validation_report(checked: DataFrame) -> DataFrame:
    """(path, line_no, ok, violations) for every checked line."""
    return checked.select("path", "line_no", (F.size("violations") == 0).alias("ok"), "violations")


def schema_validate(lines: DataFrame) -> DataFrame:
    """(path, line_no, ok, violations) for every raw line."""
    return validation_report(checked_lines(lines))


def _is_text(v: Column, name: str) -> Column:
    return F.coalesce(_json_type(v, name) == "STRING", F.lit(False))


def _repaired_fields(v: Column) -> list[Column]:
    """The record's fields after repair; null where the type is wrong beyond repair."""
    fields = []
    for name in REQUIRED_SCALARS + OPTIONAL_SCALARS:
        text = F.when(_is_text(v, name), F.try_variant_get(v, f"$.{name}", "string"))
        if name in REQUIRED_SCALARS:
            text = F.when(_is_absent(v, name), F.lit("")).otherwise(text)
        fields.append(text.alias(name))
    none = F.array().cast("array<string>")
    for name in REQUIRED_LISTS:
        whole = F.when(
            _json_type(v, name).isin(_LIST_TYPES), F.try_variant_get(v, f"$.{name}", "array<string>")
        )
        if name == "categories":
            term = F.try_variant_get(v, "$.categories.term", "string")
            mended = F.when(_is_term_object(v), F.filter(F.array(term), lambda x: x != ""))
        else:
            parts = F.split(F.try_variant_get(v, f"$.{name}", "string"), "; ")
            mended = F.when(_is_text(v, name), F.filter(parts, lambda x: x != ""))
        fields.append(F.when(_is_absent(v, name), none).otherwise(F.coalesce(whole, mended)).alias(name))
    pairs = F.try_variant_get(v, "$.authorships", _AUTHORSHIPS)
    fields.append(F.coalesce(pairs, F.array().cast(_AUTHORSHIPS)).alias("authorships"))
    return [F.when(v.isNotNull(), f).alias(n) for f, n in zip(fields, REPAIRED_FIELDS)]


def repaired_lines(lines: DataFrame) -> DataFrame:
    """Every raw line with its record after repair.

    Adds ``rejected`` (the line broke the schema as it came), ``violations`` (the codes
    that remain, [] if none) and the record's fields. Repairs are those whose meaning is
    certain: an absent or null required field becomes '' or []; authors or affiliations
    joined into one text are split at '; '; categories given as an object become the list
    of its term. Accepted lines pass unchanged, so repairing twice changes nothing.
    """
    v = F.col("_v")
    mended = [F.lit(f"missing:{name}") for name in REQUIRED_SCALARS + REQUIRED_LISTS]
    mended += [F.when(_is_text(v, name), F.lit(f"type:{name}")) for name in ("authors", "affiliations")]
    mended.append(F.when(_is_term_object(v), F.lit("type:categories")))
    left = F.array_except("_found", F.array_compact(F.array(*mended)))
    # A missing id is repaired to an empty one, which is a violation of its own.
    no_id = F.when(F.array_contains("_found", "missing:id"), F.array(F.lit("empty_id")))
    left = F.array_sort(F.concat(left, F.coalesce(no_id, F.array().cast("array<string>"))))
    return (
        parsed_lines(lines)
        .withColumn("_found", violations(v))
        .select(*lines.columns, (F.size("_found") > 0).alias("rejected"), left.alias("violations"), *_repaired_fields(v))
    )


def duplicate_id_report(records: DataFrame) -> DataFrame:
    """Ids harvested more than once: copies, distinct copies, distinct updated values, run span."""
    cols = records.columns
    # Exact copies collapse first with map-side combining, so an id delivered
    # very many times never ships all its copies to one task.
    copies = records.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = copies.groupBy("id").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct("updated").alias("n_updated"),
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
    )
    return per_id.where(F.col("n_rows") > 1)


def field_coverage(records: DataFrame) -> DataFrame:
    """Per run_date: records, optional fields present, empty lists and invalid rows."""
    return records.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("doi") != "").alias("with_doi"),
        F.count_if(F.col("journal_ref") != "").alias("with_journal_ref"),
        F.count_if(F.col("comment") != "").alias("with_comment"),
        F.count_if(F.col("primary_category") != "").alias("with_primary_category"),
        F.count_if(F.size("authors") == 0).alias("no_authors"),
        F.count_if(F.size("categories") == 0).alias("no_categories"),
        F.count_if(~is_valid_record()).alias("invalid"),
    )


def name_variant_report(contributors: DataFrame) -> DataFrame:
    """Folded names shared by two or more exact names, with those names sorted.

    Folding runs once per distinct name (a dimension row), never per record.
    """
    folded = contributors.select("name", folded_name(F.col("name")).alias("folded"))
    return (
        folded.groupBy("folded")
        .agg(F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("name")).alias("names"))
        .where(F.col("n_names") >= 2)
    )


def primary_category_check(kept: DataFrame) -> DataFrame:
    """Kept papers whose primary category is '' or missing from their own list."""
    listed = F.array_contains(F.col("categories"), F.col("primary_category"))
    return kept.where((F.col("primary_category") == "") | ~F.coalesce(listed, F.lit(False))).select(
        "id",
        "primary_category",
        F.size("categories").cast("int").alias("n_categories"),
        F.when(F.col("primary_category") == "", F.lit("missing"))
        .otherwise(F.lit("not_listed"))
        .alias("problem"),
    )
