"""Alignment of the tokens that two tokenizers make of the same text.

Tokens are intervals of the text's bytes. Sorted by start, with the running maximum of
their ends, they fall into groups: a new one begins where a start reaches that maximum, so
each group is the shortest stretch that both tokenizers cut out. Within a group, overlapping
tokens are paired; those that end together are linked.

Neither tokenizer joins text across a space between two other characters. Such stretches are
aligned once for each different one in a batch, and a document is put together from its own.

How often two ids are linked is counted over the whole corpus. Of two linked tokens one ends in
the other's bytes, so there are no more different links than such pairs in the vocabularies.
This small table goes to every task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scholarlake.llm.text import read_documents, whole_text
from scholarlake.llm.words import Ragged, by_bytes, distinct_parts, sums

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
BATCH_BYTES = 8 << 20
AT_ONCE = 10_000  # stretches
TOGETHER = 100  # plain stretches given to a tokenizer as one text, as each call has a cost of its own
PLAIN = "^ [!-~]+$"
# How white space beyond ASCII starts in UTF-8: U+0085 and U+00A0, or one of three bytes.
WIDE_SPACES = [0xC2], [0xE19A, 0xE280, 0xE281, 0xE380]
SEPARATORS = ",|;"  # after a token: its own side goes on, the other side follows, the group ends
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the others follow from 256 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(hidden)}


class Vocabularies(NamedTuple):
    """Both tokenizers, with the bytes of each of their ids."""

    a: Tokenizer
    b: SentencePieceProcessor
    a_bytes: pa.BinaryArray
    b_bytes: pa.BinaryArray
    written: pa.StringArray  # each id with each separator


@lru_cache(maxsize=1)
def _vocabularies(byte_level: str, pieces: bytes) -> Vocabularies:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
    a, b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
    a.encode_special_tokens = True
    alphabet = byte_alphabet()
    a_bytes = [b""] * a.get_vocab_size()
    for entry, number in a.get_vocab().items():
        a_bytes[number] = bytes(alphabet[c] for c in entry)
    b_bytes = [
        bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        for i in range(b.get_piece_size())
    ]
    most = max(len(a_bytes), len(b_bytes))
    written = pa.array([f"{i}{end}" for end in SEPARATORS for i in range(most)])
    return Vocabularies(a, b, pa.array(a_bytes), pa.array(b_bytes), written)


def groups_of(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of intervals by start, and in that order the number of each one's group."""
    order = np.lexsort((end, start))
    reached = np.maximum.accumulate(end[order])
    opens = np.concatenate(([True], start[order][1:] >= reached[:-1]))[: len(order)]
    return order, np.cumsum(opens) - 1


def overlaps(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an interval of `a` and one of `b` that share a byte, as positions.

    Both are (start, end) of intervals that follow each other without overlap.
    """
    first = np.searchsorted(b[1], a[0], "right")
    counts = np.searchsorted(b[0], a[1], "left") - first
    left = np.repeat(np.arange(len(counts)), counts)
    return left, np.arange(len(left)) + np.repeat(first - (np.cumsum(counts) - counts), counts)


def _joined(strings: pa.Array, picks: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The picked strings of each list, end to end."""
    taken = strings.take(pa.array(picks, pa.int64()))
    offsets = np.frombuffer(taken.buffers()[1], np.int32, len(taken) + 1) if len(taken) else np.zeros(1, np.int32)
    ends = pa.py_buffer(np.ascontiguousarray(offsets[bounds]))
    return pa.Array.from_buffers(strings.type, len(bounds) - 1, [None, ends, taken.buffers()[2]])


def stretches_of(texts: pa.StringArray) -> pa.ListArray:
    """Each text with a space before it, cut before every space between two other characters.

    A space beside a character that may be white space beyond ASCII is left uncut. Null and empty
    texts have no stretches.
    """
    spaced = pc.if_else(pc.equal(pc.fill_null(texts, ""), ""), "", pc.binary_join_element_wise(" ", texts, ""))
    lengths = pc.binary_length(spaced).to_numpy()
    text_ends = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
    own = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(spaced)], pa.int32()), spaced), "")[0].as_buffer()
    read = np.concatenate((np.zeros(3, np.uint8), np.frombuffer(own, np.uint8), np.zeros(3, np.uint8)))
    at = np.flatnonzero(read == 0x20)
    at = at[(read[at - 1] > 0x20) & (read[at + 1] > 0x20)]
    before, after = ((read[at + n].astype(np.int32) << 8) + read[at + n + 1] for n in (-3, 1))
    two, three = WIDE_SPACES
    wide = np.isin(before & 0xFF, two) | np.isin(before, three) | np.isin(after >> 8, two) | np.isin(after, three)
    begins = np.zeros(len(own), bool)
    begins[at[~wide] - 3] = begins[text_ends[:-1][lengths > 0]] = True
    starts = np.flatnonzero(begins)
    cuts = pa.py_buffer(np.append(starts, text_ends[-1]).astype(np.int32))
    parts = pa.Array.from_buffers(pa.string(), len(starts), [None, cuts, own])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, text_ends), pa.int32()), parts)


class Stretches(NamedTuple):
    """The alignment of different stretches of text."""

    right: np.ndarray  # both tokenizers give back the stretch's bytes
    counts: np.ndarray  # tokens of a and b, and groups
    links: Ragged  # a's id times b's vocabulary size, plus b's id
    groups: pa.Array  # "1,2|3;4|5,6;": ids of a and b in each group


def align_stretches(stretches: pa.StringArray, words: Vocabularies, together: int = 1) -> Stretches:
    """Align stretches of text, each with the space before it.

    With `together`, that many are encoded as one text. Every one must then be a space and other
    characters, so that no token reaches from one into the next.
    """
    spaced = stretches.to_pylist()
    if together > 1:
        spaced = ["".join(spaced[at : at + together]) for at in range(0, len(spaced), together)]
    a_ids = [e.ids for e in words.a.encode_batch_fast(spaced, add_special_tokens=False)]
    b_ids = words.b.encode([s[1:] for s in spaced], num_threads=1)
    own = stretches.cast(pa.binary())
    own_ends = np.cumsum(pc.binary_length(own).to_numpy(), dtype=np.int64)
    right, sides = np.ones(len(stretches), bool), []
    for ids, entries in ((a_ids, words.a_bytes), (b_ids, words.b_bytes)):
        bounds = np.cumsum([0, *map(len, ids)])
        flat = np.fromiter(chain.from_iterable(ids), np.int64, bounds[-1])
        if together > 1:
            ends = np.cumsum(pc.binary_length(entries).to_numpy()[flat], dtype=np.int64)
            bounds = np.concatenate(([0], np.searchsorted(ends, own_ends, "right")))
        right &= pc.equal(_joined(entries, flat, bounds), own).to_numpy(zero_copy_only=False)
        sides.append((flat, bounds, pc.binary_length(entries).to_numpy()))
    if together > 1 and not right.all():  # one text that is not given back shifts all after it
        return align_stretches(stretches, words)
    tokens, counts = [], []
    for flat, bounds, lengths in sides:
        sizes = np.diff(bounds) * right
        flat = flat[np.repeat(right, np.diff(bounds))]
        end = np.cumsum(lengths[flat])
        tokens.append((flat, end - lengths[flat], end))
        counts.append(sizes)
    (a, *a_span), (b, *b_span) = tokens
    start, end = (np.concatenate(both) for both in zip(a_span, b_span))
    order, group = groups_of(start, end)
    side = np.repeat([0, 1], [len(a), len(b)])[order]
    place = np.lexsort((np.arange(len(order)), side, group))  # a's tokens of each group, then b's
    order, group, side = order[place], group[place], side[place]
    ends_group = np.concatenate((group[1:] != group[:-1], [True]))[: len(group)]
    ends_side = np.concatenate((side[1:] != side[:-1], [True]))[: len(group)]
    separator = np.where(ends_group, 2, ends_side)
    most = len(words.written) // len(SEPARATORS)
    token_bounds = np.concatenate(([0], np.cumsum(counts[0] + counts[1])))
    written = _joined(words.written, separator * most + np.concatenate((a, b))[order], token_bounds)
    left, other = overlaps(a_span, b_span)
    together = a_span[1][left] == b_span[1][other]
    left, other = left[together], other[together]
    owner = np.repeat(np.arange(len(stretches)), counts[0])[left]
    link_bounds = np.searchsorted(owner, np.arange(len(stretches) + 1))
    n_groups = sums(ends_group.astype(np.int64), token_bounds)
    links = Ragged(a[left] * len(words.b_bytes) + b[other], link_bounds)
    return Stretches(right, np.stack((*counts, n_groups), axis=1), links, written)


class Batch:
    """The documents of one batch as lists of stretches."""

    def __init__(self, texts: pa.Array, words: Vocabularies):
        different, self.stretch, bounds = distinct_parts(stretches_of(texts))
        plain = pc.match_substring_regex(different, PLAIN).to_numpy(zero_copy_only=False)
        order = np.argsort(~plain, kind="stable")
        different, self.stretch = different.take(pa.array(order)), np.argsort(order)[self.stretch]
        found = [
            align_stretches(part[at : at + AT_ONCE], words, together)
            for part, together in ((different[: plain.sum()], TOGETHER), (different[plain.sum() :], 1))
            for at in range(0, max(1, len(part)), AT_ONCE)
        ]
        self.counts = np.concatenate([f.counts for f in found])
        sizes = np.concatenate([f.links.lengths for f in found])
        self.links = Ragged(np.concatenate([f.links.values for f in found]), np.concatenate(([0], np.cumsum(sizes))))
        self.groups = pa.chunked_array([f.groups for f in found]).combine_chunks()
        wrong = ~np.concatenate([f.right for f in found])
        fine = sums(wrong[self.stretch].astype(np.int64), bounds) == 0
        self.stretch = self.stretch[np.repeat(fine, np.diff(bounds))]
        self.bounds = np.concatenate(([0], np.cumsum(np.diff(bounds) * fine)))

    def link_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """The different links of the documents and how often each stands in them."""
        times = np.bincount(self.stretch, minlength=len(self.links.lengths))
        return summed(self.links.values, np.repeat(times, self.links.lengths))

    def document_sums(self, by_stretch: np.ndarray) -> np.ndarray:
        return sums(by_stretch[self.stretch], self.bounds)


def summed(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, ascending, and the sum of each one's amounts; none that sum to 0."""
    order = np.argsort(keys, kind="stable")
    keys, total = keys[order], np.concatenate(([0], np.cumsum(amounts[order])))
    last = np.flatnonzero(np.concatenate((keys[1:] != keys[:-1], [True]))[: len(keys)])
    amounts = np.diff(total[np.concatenate(([0], last + 1))])
    return keys[last][amounts > 0], amounts[amounts > 0]


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Align the tokens of each text of `docs` (doc_id, text) under two tokenizers.

    `byte_tokenizer` (a) is the path of a byte-level tokenizer file, which is given each text with a space
    before it; `piece_tokenizer` (b) that of a SentencePiece model that adds this space. Both
    are read where this is called. Returns a row for each row: doc_id, n_a and n_b tokens,
    n_groups, n_links between tokens that end together, n_best links of which no other is more
    frequent in the corpus for b's id, count_sum (corpus-wide counts, added over the links), and
    groups ("1,2|3;4|5,6": ids of a and b by group).

    A null or empty text has no tokens, nor one that a tokenizer does not give back byte for
    byte; its counts are 0 and its groups empty. Repeated and null ids are aligned row by row.
    """
    with open(byte_tokenizer, encoding="utf-8") as file:
        byte_level = file.read()
    with open(piece_tokenizer, "rb") as file:
        pieces = file.read()
    texts = docs.select("doc_id", whole_text("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabularies(byte_level, pieces)
        links, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in by_bytes(batches, 1, BATCH_BYTES):
            own, more = Batch(batch.column(1), words).link_counts()
            links, times = summed(np.concatenate((links, own)), np.concatenate((times, more)))
        yield pa.RecordBatch.from_pydict({"link": links, "times": times})

    counted = texts.mapInArrow(count, "link long, times long").groupBy("link").agg(F.sum("times").alias("times"))
    table = counted.orderBy("link").toArrow()
    links, times = table["link"].to_numpy(), table["times"].to_numpy()
    b_size = SentencePieceProcessor(model_proto=pieces).get_piece_size()
    most = np.zeros(b_size, np.int64)
    np.maximum.at(most, links % b_size, times)
    best = times == most[links % b_size]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabularies(byte_level, pieces)
        for batch in by_bytes(batches, 1, BATCH_BYTES):
            own = Batch(batch.column(1), words)
            # Links that stand only in texts without tokens are in no table, nor are they asked for.
            at = np.minimum(np.searchsorted(links, own.links.values), max(0, len(links) - 1))
            bounds = np.append(own.links.starts, len(own.links.values))
            by_link = np.stack((best[at], times[at]), axis=1) if len(links) else np.zeros((len(at), 2), np.int64)
            by_stretch = np.column_stack((own.counts, own.links.lengths, sums(by_link.astype(np.int64), bounds)))
            groups = pc.utf8_rtrim(_joined(own.groups, own.stretch, own.bounds), SEPARATORS[2])
            columns = [batch.column(0), *own.document_sums(by_stretch).T, groups]
            names = [field.split()[0] for field in ALIGNED.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return texts.mapInArrow(align, ALIGNED)


def tokenizer_paths(folder: str | None = None) -> tuple[str, str]:
    """Both tokenizer files in `folder`, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_TOKENIZER)


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token alignment of all documents, with the groups as a digest."""
    aligned = align_tokens(read_documents(spark, data_dir), *tokenizer_paths())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
