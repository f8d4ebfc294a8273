"""Declared schemas of the inputs, records and normalized tables.

Every reader declares its schema: inference costs an extra pass over the input
and silently changes types when a field is missing from a sample.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AUTHORSHIP = StructType(
    [StructField("name", StringType()), StructField("affiliation", StringType())]
)

# Text fields of one parsed feed entry, in the order a parser emits them.
ENTRY_TEXT_FIELDS = [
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
ENTRY_LIST_FIELDS = ["authors", "affiliations", "categories"]

ENTRY = StructType(
    [StructField(f, StringType()) for f in ENTRY_TEXT_FIELDS]
    + [StructField(f, ArrayType(StringType())) for f in ENTRY_LIST_FIELDS]
    + [StructField("authorships", ArrayType(AUTHORSHIP))]
)

# A parsed record as stored in JSON Lines: the entry plus optional fields.
RECORD_JSON = StructType(
    list(ENTRY.fields)
    + [StructField("version", StringType()), StructField("submitter", StringType())]
)

# Parsed records of a staged file, keyed by file and entry position.
PARSED_RECORD = StructType(
    [
        StructField("path", StringType()),
        StructField("entry_pos", IntegerType()),
        StructField("run_date", DateType()),
    ]
    + list(ENTRY.fields)
)

PAPER = StructType(
    [
        StructField("paper_id", StringType()),
        StructField("title", StringType()),
        StructField("abstract", StringType()),
        StructField("journal_publication_date", TimestampType()),
        StructField("updated_date", TimestampType()),
        StructField("journal_ref", StringType()),
        StructField("comment", StringType()),
        StructField("doi", StringType()),
        StructField("primary_category", StringType()),
    ]
)

CONTRIBUTOR = StructType(
    [
        StructField("contributor_id", LongType()),
        StructField("name", StringType()),
        StructField("affiliation", StringType()),
    ]
)

MANIFEST = StructType(
    [
        StructField("run_id", LongType()),
        StructField("run_date", DateType()),
        StructField("timestamp_utc", TimestampType()),
        StructField("expected_chunks", LongType()),
        StructField("successful_chunks", LongType()),
        StructField("failed_chunks", LongType()),
        StructField("status", StringType()),
        StructField("chunks", ArrayType(StringType())),
        StructField("failed_indexes", ArrayType(LongType())),
    ]
)

STAGE_EVENT_PAYLOAD = StructType([StructField("jobRunState", StringType())])

TABLE_NAMES = [
    "paper",
    "contributor",
    "paper_contributor",
    "category",
    "paper_category",
    "paper_submission",
]

BOOLEAN = BooleanType()
