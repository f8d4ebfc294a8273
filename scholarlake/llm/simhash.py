"""Near-duplicate detection by SimHash with deletion-variant signatures.

Two fingerprints that differ in at most three of 64 bits differ in at most one bit
of one of their two halves. So each half is indexed as it is and with each single
bit deleted, 33 keys a half, and an equality join on these keys finds every such
pair; the full distance is then verified. Only different fingerprints are indexed:
any number of documents with one fingerprint cost a single entry.

Fingerprints under one key can only differ in the other half and the deleted bit,
so a crowded key is split again by quarters, then eighths. Verified links leave a
task as a spanning forest, never as all pairs, and connected components over these
links join whole groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.llm.text import keep_rows, read_documents, row_key, whole_text
from scholarlake.operators.components import connected_components
from scholarlake.session import new_work_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 3  # the two halves are chosen for this distance
SEED = 42
BLOCK = 1 << 16  # shingles hashed at a time
CROWDED = 256  # fingerprints under one key that are still compared one by one


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a lower-cased UTF-8 text over its word shingles, repeats included.

    Words are separated by space, tab, line feed, vertical tab, form feed and
    carriage return. A text of fewer words is one shingle; one without words is 0.
    """
    words = text.split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(ends) - last].tolist(), ends[last:].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at : at + BLOCK], ends[at : at + BLOCK])
        hashes = np.array([digest(line[a:b], SEED) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_sha256, fingerprint as a signed long) of every row of `docs`."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.ascii_lower(batch.column(2)).cast(pa.binary())
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(prints.view(np.int64))],
                ["doc_id", "text_sha256", "fingerprint"],
            )

    text = whole_text("text")
    return docs.select("doc_id", F.sha2(text, 256), text).mapInArrow(
        hashed, "doc_id long, text_sha256 string, fingerprint long"
    )


def _deletion_keys(prints: np.ndarray, low: int, width: int) -> np.ndarray:
    """Keys of the segment of `width` bits from bit `low`: itself, and each variant
    with one bit deleted, marked by the number of that bit."""
    one, size = np.uint64(1), np.uint64(width)
    segment = (prints >> np.uint64(low)) & np.uint64((1 << width) - 1)
    bits = np.arange(width, dtype=np.uint64)
    variants = (segment[:, None] & ~(one << bits)) | ((bits + one) << size)
    return np.concatenate([segment[:, None], variants], axis=1)


def _root(parent: list[int], x: int) -> int:
    while parent[x] != x:
        parent[x] = x = parent[parent[x]]
    return x


def _join(parent: list[int], a: int, b: int) -> None:
    a, b = _root(parent, a), _root(parent, b)
    parent[max(a, b)] = min(a, b)


def _link(prints: np.ndarray, members: np.ndarray, low: int, width: int, parent: list[int]) -> None:
    """Join all `members` within the distance, given that they share all bits but
    deleted ones and the `width` bits from bit `low`."""
    if len(members) <= CROWDED or width < 8:
        for at, one in enumerate(members[:-1].tolist(), 1):
            rest = members[at:]
            for other in rest[np.bitwise_count(prints[rest] ^ prints[one]) <= MAX_DISTANCE].tolist():
                _join(parent, one, other)
        return
    half = width // 2
    for fixed, free in ((low, low + half), (low + half, low)):
        keys = _deletion_keys(prints[members], fixed, half)
        _link_groups(prints, keys.ravel(), np.repeat(members, keys.shape[1]), free, half, parent)


def _link_groups(
    prints: np.ndarray, keys: np.ndarray, members: np.ndarray, low: int, width: int, parent: list[int]
) -> None:
    """Join close members that have a key in common."""
    order = np.argsort(keys, kind="stable")
    keys, members = keys[order], members[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    twos = starts[sizes == 2]  # nearly all shared keys have two members
    a, b = members[twos], members[twos + 1]
    near = np.bitwise_count(prints[a] ^ prints[b]) <= MAX_DISTANCE
    for one, other in zip(a[near].tolist(), b[near].tolist()):
        _join(parent, one, other)
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        _link(prints, members[start : start + size], low, width, parent)


def close_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within three bits of each other.

    `prints` has one column of different longs. Not every close pair is listed, but
    every one is connected through listed pairs that are close themselves.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for low in (0, 32):
                keys = _deletion_keys(values, low, 32) | np.uint64(low << 40)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys.ravel().view(np.int64)),
                        pa.array(np.repeat(values, keys.shape[1]).view(np.int64)),
                    ],
                    ["key", "fingerprint"],
                )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        keys = table["key"].to_numpy().view(np.uint64)
        prints, members = np.unique(table["fingerprint"].to_numpy().view(np.uint64), return_inverse=True)
        parent = list(range(len(prints)))
        for low in (0, 32):
            side = (keys >> np.uint64(40)) == low
            if side.any():
                _link_groups(prints, keys[side], members[side], 32 - low, 32, parent)
        tops = np.array([_root(parent, x) for x in range(len(parent))])
        moved = np.flatnonzero(tops != np.arange(len(tops)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(prints[moved].view(np.int64)), pa.array(prints[tops[moved]].view(np.int64))],
            ["a", "b"],
        )

    return (
        prints.mapInArrow(indexed, "key long, fingerprint long")
        .repartition("key")
        .mapInArrow(linked, "a long, b long")
    )


def _groups(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Every row's fingerprint with the row and the smallest id that stand for its group."""
    spark = docs.sparkSession
    path = f"{new_work_dir(spark, 'simhash')}/fingerprints"
    fingerprints(docs, shingle_words).write.parquet(path)
    rows = spark.read.parquet(path)
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_sha256")
    prints = rows.groupBy("fingerprint").agg(F.min(first).alias("first"))
    parts = connected_components(close_links(prints.select("fingerprint")))
    placed = prints.join(parts, prints.fingerprint == parts.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("part")
    )
    firsts = placed.groupBy("part").agg(F.min("first").alias("keep"))
    by_print = placed.join(firsts, "part").select("fingerprint", "keep")
    return rows.join(by_print, "fingerprint")


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Near-copy group of every row of `docs`: doc_id, fingerprint, component_id.

    The fingerprint is 16 hex digits. Rows are linked when their fingerprints differ
    in at most three bits, and the component is the smallest doc_id that links reach.
    Null, empty and blank texts have the fingerprint zero and are linked like others.
    A null id never names a component unless all ids in it are null.
    """
    return _groups(docs, shingle_words).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("keep.doc_id").alias("component_id"),
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each near-copy group of `docs`, with all its columns."""
    keep: Column = F.col("keep")
    keys = _groups(docs, shingle_words).select(row_key(keep.doc_id, keep.text_sha256).alias("key"))
    return keep_rows(docs, keys.distinct(), F.sha2(whole_text("text"), 256))


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return near_copies(read_documents(spark, data_dir))
