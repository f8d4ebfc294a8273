"""Packing of tokenised documents into fixed-length training sequences by best-two-fit.

A sequence is filled greedily with the longest pieces that fit. Then its shortest piece
is replaced by two others, if two are left that fill the sequence more tightly.

Only lengths matter for this, and there are no more different lengths than tokens in a
sequence. So the plan is made on the count of each length: a filling found once is
repeated as long as its lengths last. The plan stays small however many documents there
are, and every piece finds its place in it by its number among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scholarlake.llm.text import read_documents, whole_text
from scholarlake.llm.words import Ragged, by_bytes, distinct_parts
from scholarlake.session import new_work_dir

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
WORDS_AT_ONCE = 10_000
BATCH_BYTES = 32 << 20  # each different word of a batch is encoded once
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
    return Tokenizer.from_str(definition)


def _encode(tokenizer: Tokenizer, words: pa.Array) -> Ragged:
    """Token ids of each word."""
    ids, lengths = [], [0]
    for at in range(0, len(words), WORDS_AT_ONCE):
        for encoded in tokenizer.encode_batch_fast(
            words[at : at + WORDS_AT_ONCE].to_pylist(), add_special_tokens=False
        ):
            own = encoded.ids
            ids.extend(own)
            lengths.append(len(own))
    return Ragged(np.array(ids, "<u4"), np.cumsum(lengths))


def token_ids(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    """Token ids of each text.

    For a tokenizer that never joins text across spaces and line feeds, nor a letter with
    a full stop, comma or the like after it. Each different word is encoded once.
    """
    words, codes, bounds = distinct_parts(
        pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    )
    ends_apart = pc.replace_substring_regex(words, r"(\pL)([.,;:!?]+)$", r"\1 \2")
    parts, part_codes, part_bounds = distinct_parts(pc.split_pattern(ends_apart, " "))
    by_part = _encode(tokenizer, parts)
    part_ends = np.concatenate(([0], np.cumsum(by_part.lengths[part_codes])))
    by_word = Ragged(by_part.take(part_codes), part_ends[part_bounds])
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield by_word.take(codes[start:end])


def tokenised_pieces(docs: DataFrame, definition: str, tokens: int) -> DataFrame:
    """Pieces of at most `tokens` ids, each document closed by the id 0.

    Besides the piece: `part`, the task that made it, and `place`, its number among the
    pieces of the same length from that task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(tokens + 1, int)
        end = np.array([END_OF_DOCUMENT], "<u4")
        for batch in by_bytes(batches, 1, BATCH_BYTES):
            rows = []
            for doc_id, ids in zip(
                batch.column(0).to_pylist(), token_ids(_tokenizer(definition), batch.column(1))
            ):
                ids = np.concatenate((ids, end))
                for piece, start in enumerate(range(0, len(ids), tokens)):
                    own = ids[start : start + tokens]
                    rows.append((doc_id, piece, start, len(own), zlib.crc32(own), part, seen[len(own)]))
                    seen[len(own)] += 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"]
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", whole_text("text").alias("text")).mapInArrow(
        cut, f"{PIECE}, part int, place long"
    )


def _fill(left: np.ndarray) -> list[int]:
    """Lengths for one sequence, longest first, given how many of each length are left."""
    left, gap, chosen = left.copy(), len(left) - 1, []
    while gap and len(fits := np.flatnonzero(left[: gap + 1])):
        longest = int(fits[-1])
        times = min(int(left[longest]), gap // longest)
        chosen += [longest] * times
        left[longest] -= times
        gap -= longest * times
    if gap:
        shortest = chosen[-1]
        room = gap + shortest
        ones = np.flatnonzero(left[:room])
        if len(ones):
            at = np.searchsorted(ones, room - ones, "right") - 1
            # Two pieces of one length need two of it to be left.
            at -= (at >= 0) & (ones[at] == ones) & (left[ones] < 2)
            others = np.where(at >= 0, ones[at], 0)
            pairs = np.where(others > 0, ones + others, 0)
            best = int(pairs.argmax())
            if pairs[best] > shortest:
                chosen[-1:] = [int(ones[best]), int(others[best])]
    return sorted(chosen, reverse=True)


def packing_plan(counts: np.ndarray) -> np.ndarray:
    """Where the pieces of each length go; counts[n] is the number of pieces of n tokens.

    Rows of (length, number of the first piece, pieces in each sequence, first sequence,
    offset in the sequence), ordered by length and number.
    """
    left, rows, sequence = counts.copy(), [], 0
    while left.any():
        lengths, times = np.unique(_fill(left), return_counts=True)
        repeats = int((left[lengths] // times).min())
        offsets = np.cumsum(lengths * times) - lengths * times
        for length, count, offset in zip(lengths.tolist(), times.tolist(), offsets.tolist()):
            rows.append((length, int(counts[length] - left[length]), count, sequence, offset))
        left[lengths] -= times * repeats
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def packed_pieces(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all rows of `docs` into sequences of at most `tokens` token ids.

    `tokenizer` is the path of a tokenizer file, read where this is called. Returns for
    each piece of a document: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset. Only documents of more than `tokens` ids are cut. A null text is empty: its
    only token is the closing id 0. Repeated and null ids are packed row by row.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    path = f"{new_work_dir(spark, 'packing')}/pieces"
    tokenised_pieces(docs, definition, tokens).write.parquet(path)
    pieces = spark.read.parquet(path)
    by_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(tokens + 1, np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    plan = packing_plan(counts)
    plan_keys = plan[:, 0] << 48 | plan[:, 1]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(n).to_numpy() for n in ("length", "number"))
            row = plan[np.searchsorted(plan_keys, length << 48 | number, "right") - 1]
            past = number - row[:, 1]
            sequence = row[:, 3] + past // np.maximum(row[:, 2], 1)
            offset = row[:, 4] + past % np.maximum(row[:, 2], 1) * length
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (
        pieces.join(before, ["part", "length"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("number"))
        .mapInArrow(placed, f"{PIECE}, sequence_id long, offset long")
    )


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_pieces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of all documents."""
    return packed_pieces(read_documents(spark, data_dir), tokenizer_path())
