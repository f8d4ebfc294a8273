"""Blocks of documents, and numbers that they exchange with shares of the corpus.

Operators that look for repeated passages keep documents in blocks of a few megabytes. What
two blocks may have in common is dealt out to shares by a hash, so that equal strings meet.
Numbers travel as packed columns, with one row for each block and share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from scholarlake.llm.words import by_bytes


def schema_of(key: str, columns: dict, *more: str) -> str:
    return ", ".join([f"{key} long", *more, *(f"{c} binary" for c in columns)])


def _packed(values: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second bytes and so on, which compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def deal(key: str, keys: np.ndarray, columns: dict[str, np.ndarray], **fixed: int) -> pa.Table:
    """One row for each different key, with its share of each column as packed numbers."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(starts(keys[order]))
    found = keys[order[first]]
    out = {key: pa.array(found.astype(np.int64))}
    out |= {name: pa.array(np.full(len(found), value)) for name, value in fixed.items()}
    for name, values in columns.items():
        parts = np.split(values[order], first[1:]) if len(found) else []
        out[name] = pa.array(map(_packed, parts), pa.binary())
    return pa.table(out)


def gather(table: pa.Table, columns: dict[str, type]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The packed numbers of all rows, end to end, and the row of each."""
    out, rows = {}, np.zeros(0, int)
    for name, kind in columns.items():
        parts = [_unpacked(part, kind) for part in table[name].drop_null().to_pylist()]
        out[name] = np.concatenate([np.zeros(0, kind), *parts])
        rows = np.repeat(np.arange(len(parts)), [len(part) for part in parts])
    return out, rows


def starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """True where a new combination of the keys begins."""
    new = np.ones(len(sorted_keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in sorted_keys], axis=0)
    return new


def write_blocks(docs: DataFrame, size: int, path: str) -> DataFrame:
    """Blocks of about `size` bytes of text: `block` and its packed `rows`, stored at `path`."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in by_bytes([batch], batch.schema.get_field_index("text"), size):
                sink = pa.BufferOutputStream()
                options = pa.ipc.IpcWriteOptions(compression="zstd")
                with pa.ipc.new_stream(sink, part.schema, options=options) as stream:
                    stream.write_batch(part)
                yield pa.RecordBatch.from_pydict({"block": [block], "rows": [sink.getvalue().to_pybytes()]})
                block += 1

    docs.mapInArrow(packed, "block long, rows binary").write.option("compression", "none").parquet(path)
    return docs.sparkSession.read.parquet(path)


def rows_of_block(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all().combine_chunks()


def in_parts(groups: np.ndarray, sizes: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """Positions of whole groups at a time, together not much above `most` in size."""
    order = np.argsort(groups, kind="stable")
    first = np.flatnonzero(starts(groups[order]))
    before = np.concatenate(([0], np.cumsum(sizes[order])))[first]
    cuts = first[np.flatnonzero(np.diff(before // most, prepend=-1))]
    yield from np.split(order, cuts[1:]) if len(order) else []
