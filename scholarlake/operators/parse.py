"""Parsing of Atom documents into feed-entry records.

One input row holds one whole document (a staged file or a fetched page body).
``parse_documents`` runs the strict parser (``functions.atom``) over Arrow
batches on the executors and emits flat rows: one outcome row per document
(``entry_pos`` null) and one row per entry. Output batches are flushed every few
thousand rows, so a task never holds more than a bounded slice of its documents'
entries in memory. Everything after that (selecting, counting, writing) is
plain Spark.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from scholarlake.functions.atom import parse_feed
from scholarlake.schemas import ENTRY, ENTRY_LIST_FIELDS, ENTRY_TEXT_FIELDS

# Rows per output Arrow batch of the parse step.
_FLUSH_ROWS = 2048

_OUTCOME_FIELDS = [
    StructField("entry_pos", IntegerType()),
    StructField("ok", BooleanType()),
    StructField("reason", StringType()),
    StructField("n_entries", IntegerType()),
]


def _arrow_type(name: str) -> pa.DataType:
    if name in ENTRY_TEXT_FIELDS:
        return pa.string()
    if name in ENTRY_LIST_FIELDS:
        return pa.list_(pa.string())
    return pa.list_(pa.struct([("name", pa.string()), ("affiliation", pa.string())]))


def parse_documents(
    docs: DataFrame, content: str, keys: list[str], fields: list[str] | None = None
) -> DataFrame:
    """Parse the document in column ``content`` of every row.

    Output columns: ``keys``, entry_pos, ok, reason, n_entries and the entry
    ``fields`` (all of ``schemas.ENTRY`` by default). A document gives one outcome
    row (entry_pos null; ok; reason 'empty', 'not_utf8', 'malformed' or null;
    n_entries) followed by one row per entry (entry_pos from 0, entry fields set).
    ``content`` may be binary or string.
    """
    fields = [f.name for f in ENTRY.fields] if fields is None else list(fields)
    is_text = isinstance(docs.schema[content].dataType, StringType)
    entry_fields = [ENTRY[f] for f in fields]
    out_schema = StructType([docs.schema[k] for k in keys] + _OUTCOME_FIELDS + entry_fields)
    names = keys + [f.name for f in _OUTCOME_FIELDS] + fields
    arrow_types = [_arrow_type(f) for f in fields]

    def run(batches):
        for batch in batches:
            key_values = [batch.column(k).to_pylist() for k in keys]
            key_types = [batch.schema.field(k).type for k in keys]
            raw = batch.column(content).to_pylist()
            cols: list[list] = [[] for _ in names]

            def flush():
                arrays = [pa.array(cols[i], key_types[i]) for i in range(len(keys))]
                base = len(keys)
                arrays += [
                    pa.array(cols[base], pa.int32()),
                    pa.array(cols[base + 1], pa.bool_()),
                    pa.array(cols[base + 2], pa.string()),
                    pa.array(cols[base + 3], pa.int32()),
                ]
                arrays += [
                    pa.array(cols[base + 4 + j], arrow_types[j]) for j in range(len(fields))
                ]
                for c in cols:
                    c.clear()
                return pa.RecordBatch.from_arrays(arrays, names=names)

            for row, value in enumerate(raw):
                if value is not None and is_text:
                    value = value.encode("utf-8")
                reason, count, entries = parse_feed(value)
                outcome = [None, reason is None, reason, count] + [None] * len(fields)
                for i in range(len(keys)):
                    cols[i].append(key_values[i][row])
                for j, v in enumerate(outcome):
                    cols[len(keys) + j].append(v)
                for pos, entry in enumerate(entries):
                    for i in range(len(keys)):
                        cols[i].append(key_values[i][row])
                    cols[len(keys)].append(pos)
                    cols[len(keys) + 1].append(None)
                    cols[len(keys) + 2].append(None)
                    cols[len(keys) + 3].append(None)
                    for j, f in enumerate(fields):
                        cols[len(keys) + 4 + j].append(entry[f])
                    if len(cols[0]) >= _FLUSH_ROWS:
                        yield flush()
                if len(cols[0]) >= _FLUSH_ROWS:
                    yield flush()
            if cols[0]:
                yield flush()

    return docs.select(*keys, content).mapInArrow(run, out_schema)


def document_outcomes(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """keys, ok, reason, n_entries: one row per document."""
    return parsed.where(F.col("entry_pos").isNull()).select(*keys, "ok", "reason", "n_entries")


def entry_rows(parsed: DataFrame, keys: list[str], fields: list[str] | None = None) -> DataFrame:
    """keys, entry_pos and the entry fields: one row per entry of a readable document."""
    fields = [f.name for f in ENTRY.fields] if fields is None else list(fields)
    return parsed.where(F.col("entry_pos").isNotNull()).select(*keys, "entry_pos", *fields)
