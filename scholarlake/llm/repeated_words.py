"""Removal of word sequences that stand earlier in the corpus, found with FM-indexes.

A word goes if it lies in a window of 20 words that also starts earlier: in a document with a
smaller id, or further up in its own. Comparing every document with an index of every other
would not end, so windows that could be equal are brought together first:

1. The anchor of a window is the smallest hash of the 8-word sequences in it. Neighbouring
   windows mostly have the same one and form a run. Each block of documents announces its runs
   by their hashes to the share of their anchor, which tells where each run stands first.
   Everywhere else all of its windows are repeats.
2. Where one anchor stands in different runs, as at the ends of a copied passage, their words go
   to the share, once each. The share keeps them in an FM-index and streams them through it.
   Matching statistics of 20 words or more show which windows are equal.
3. Each block removes its repeated words.

An anchor in very many different runs is crowded; its windows are then dealt out one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.llm.fm_index import FMIndex
from scholarlake.llm.shares import deal, gather, in_parts, rows_of_block, schema_of, starts, write_blocks
from scholarlake.llm.suffixes import mixed, string_hashes
from scholarlake.llm.text import read_documents
from scholarlake.session import new_work_dir

WINDOW = 20  # words of the shortest repeat
GRAM = 8  # words under one anchor hash
BLOCK_BYTES = 4 << 20
CROWDED = 2000  # different runs of one anchor that still go to one share
INDEXED_WORDS = 1 << 18  # words in one index, unless a single anchor has more
NO_ID = np.iinfo(np.int64).max
CONTESTED, DEALT_AGAIN = 1, 2
U = np.uint64

ANNOUNCED = {"anchor": np.uint32, "hash": U, "doc": np.int64, "at": np.int32}
ANSWERED = {"hash": U, "doc": np.int64, "at": np.int32, "state": np.int8}
STRINGS = {"anchor": np.uint32, "hash": U, "doc": np.int64, "at": np.int32, "length": np.int16}
LATER = {"hash": U, "begin": np.int16, "end": np.int16}


class Strings(NamedTuple):
    """Word sequences of a block: words[start:end], and where they stand in their document."""

    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    hash: np.ndarray
    doc: np.ndarray
    at: np.ndarray

    def take(self, picks: np.ndarray) -> Strings:
        return Strings(*[column[picks] for column in self])


def is_later(doc: np.ndarray, at: np.ndarray, first_doc: np.ndarray, first_at: np.ndarray) -> np.ndarray:
    return (first_doc < doc) | ((first_doc == doc) & (first_at < at))


def runs(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, anchor) of runs of windows whose smallest hash stands at one place.

    `codes` are the words of texts that lie end to end between `bounds`; no run crosses a bound.
    Equal windows have equal anchors and never share a run.
    """
    places = len(codes) - GRAM + 1
    windows = len(codes) - WINDOW + 1
    if windows < 1:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, U)
    grams = string_hashes(codes, np.arange(places), np.arange(GRAM, len(codes) + 1))
    # The low bits hold the place, so of equal hashes the first is the smallest.
    keys = grams >> U(32) << U(32) | np.arange(places, dtype=U)
    least, width, count = keys, 1, WINDOW - GRAM + 1
    while 2 * width <= count:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    place = (np.minimum(least[:windows], least[count - width :][:windows]) & U(0xFFFFFFFF)).astype(int)
    text = np.searchsorted(bounds, np.arange(windows), "right") - 1
    inside = np.arange(windows) + WINDOW <= bounds[text + 1]
    first = np.flatnonzero(inside & starts(place, text))
    last = np.flatnonzero(inside & np.concatenate((starts(place, text)[1:] | ~inside[1:], [True])))
    return first, last + WINDOW, grams[place[first]]


class Block:
    """The documents of one block with their runs."""

    def __init__(self, packed: bytes):
        self.rows = rows_of_block(packed)
        texts = self.rows["text"].cast(pa.binary()).to_pylist()
        # bytes.split() parts at space, tab, line feed, vertical tab, form feed and carriage return
        self.words = [(text or b"").split() for text in texts]
        self.bounds = np.cumsum([0, *map(len, self.words)])
        hashed = map(xxhash.xxh64_intdigest, chain.from_iterable(self.words))
        self.codes = np.fromiter(hashed, U, self.bounds[-1])
        start, end, anchor = runs(self.codes, self.bounds)
        self.runs = self._strings(start, end, anchor, string_hashes(self.codes, start, end))

    def _strings(self, start: np.ndarray, end: np.ndarray, anchor: np.ndarray, hashes: np.ndarray) -> Strings:
        row = np.searchsorted(self.bounds, start, "right") - 1
        ids = pc.fill_null(self.rows["doc_id"].cast(pa.int64()), NO_ID).to_numpy()
        doc = ids[row] if len(row) else np.zeros(0, np.int64)
        return Strings(start, end, anchor, hashes, doc, start - self.bounds[row])

    def announced(self) -> Strings:
        """Each different run, where it stands first in the block."""
        order = np.lexsort((self.runs.at, self.runs.doc, self.runs.hash))
        return self.runs.take(order[starts(self.runs.hash[order])])

    def firsts(self, answers: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each run stands first in the corpus (doc, at), and the state of its anchor."""
        own = self.announced()
        known = np.concatenate((answers["hash"], own.hash))
        doc, at = np.concatenate((answers["doc"], own.doc)), np.concatenate((answers["at"], own.at))
        state = np.concatenate((answers["state"], np.zeros(len(own.hash), np.int8)))
        order = np.lexsort((-state, at, doc, known))  # an answer is never after the block's own
        first = order[starts(known[order])]
        found = first[np.searchsorted(known[first], self.runs.hash)]
        return doc[found], at[found], state[found]

    def compared(self, doc: np.ndarray, at: np.ndarray, state: np.ndarray) -> tuple[Strings, np.ndarray]:
        """Strings that the shares must compare, ordered by hash, and the starts of windows that
        stand earlier in this block. `doc`, `at` and `state` are those of `firsts`."""
        asked = (state > 0) & (self.runs.doc == doc) & (self.runs.at == at)
        whole = self.runs.take(np.flatnonzero(asked & (state == CONTESTED)))
        again = self.runs.take(np.flatnonzero(asked & (state == DEALT_AGAIN)))
        counts = again.end - again.start - WINDOW + 1
        single = np.arange(counts.sum()) + np.repeat(again.start - (np.cumsum(counts) - counts), counts)
        hashes = string_hashes(self.codes, single, single + WINDOW)
        windows = self._strings(single, single + WINDOW, hashes, hashes)
        strings = Strings(*map(np.concatenate, zip(whole, windows)))
        order = np.lexsort((strings.at, strings.doc, strings.hash))
        strings = strings.take(order)
        new = starts(strings.hash)
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = is_later(strings.doc, strings.at, strings.doc[first], strings.at[first])
        return strings.take(~later), strings.start[later]

    def repeated_words(self, answers: dict, later: dict) -> np.ndarray:
        """Marks the words that lie in a window which also starts earlier."""
        doc, at, state = self.firsts(answers)
        whole = is_later(self.runs.doc, self.runs.at, doc, at)
        strings, known = self.compared(doc, at, state)
        low, high = (np.searchsorted(strings.hash, later["hash"], side) for side in ("left", "right"))
        part = np.repeat(np.arange(len(low)), high - low)
        place = strings.start[np.arange(len(part)) + np.repeat(low - (np.cumsum(high - low) - (high - low)), high - low)]
        edges = np.zeros(len(self.codes) + 1, np.int32)
        np.add.at(edges, np.concatenate((self.runs.start[whole], known, place + later["begin"][part])), 1)
        np.add.at(edges, np.concatenate((self.runs.end[whole], known + WINDOW, place + later["end"][part])), -1)
        return np.cumsum(edges[:-1]) > 0


def _first_places(announced: pa.Table, crowded: int) -> pa.Table:
    """Answers to each block: its runs that others hold too, or whose anchor is contested."""
    every, rows = gather(announced, ANNOUNCED)
    order = np.lexsort((every["at"], every["doc"], every["hash"], every["anchor"]))
    anchor, hashes, doc, at = (every[c][order] for c in ("anchor", "hash", "doc", "at"))
    new_anchor, new_run = starts(anchor), starts(anchor, hashes)
    run, group = np.cumsum(new_run) - 1, np.cumsum(new_anchor) - 1
    holders = np.bincount(run)[run]
    different = np.bincount(group, new_run)[group]
    state = np.where(different > crowded, DEALT_AGAIN, np.where(different > 1, CONTESTED, 0)).astype(np.int8)
    told = (holders > 1) | (state > 0)
    answers = {"hash": hashes, "doc": doc[new_run][run], "at": at[new_run][run], "state": state}
    blocks = announced["block"].to_numpy()[rows[order]]
    return deal("block", blocks[told], {name: values[told] for name, values in answers.items()})


def later_windows(codes: np.ndarray, length: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows of strings that also start earlier in one of them, as (string, offset).

    The strings lie end to end in `codes`; each starts at word `at` of document `doc`.
    """
    ends = np.cumsum(length)
    _, symbols = np.unique(codes, return_inverse=True)
    index = FMIndex(symbols, ends)
    counts = length - WINDOW + 1
    string = np.repeat(np.arange(len(length)), counts)
    offset = np.arange(len(string)) - np.repeat(np.cumsum(counts) - counts, counts)
    matched, place = index.matches(symbols, (ends - length)[string] + offset + WINDOW, WINDOW)
    equal = matched == WINDOW
    string, offset, place = string[equal], offset[equal], place[equal]
    order = np.lexsort((at[string] + offset, doc[string], place))
    string, offset, new = string[order], offset[order], starts(place[order])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    begin = at[string] + offset
    later = is_later(doc[string], begin, doc[string[first]], begin[first])
    return string[later], offset[later]


def _later_parts(strings: pa.Table) -> pa.Table:
    """Parts of the strings sent to a share whose windows all start earlier in another one.

    Only strings of one anchor can have a window in common, so a few anchors are indexed at a time.
    """
    each, rows = gather(strings, STRINGS)
    codes, _ = gather(strings, {"words": U})
    length = each["length"].astype(int)
    start = np.cumsum(length) - length
    parts, blocks = {name: [np.zeros(0, kind)] for name, kind in LATER.items()}, [np.zeros(0, int)]
    for chosen in in_parts(each["anchor"], length, INDEXED_WORDS):
        own = np.concatenate([codes["words"][a : a + n] for a, n in zip(start[chosen].tolist(), length[chosen].tolist())])
        string, offset = later_windows(own, length[chosen], each["doc"][chosen], each["at"][chosen])
        order = np.lexsort((offset, string))
        string, offset = string[order], offset[order]
        first = starts(string, offset - np.arange(len(offset)))  # windows that follow each other form one part
        last = np.concatenate((first[1:], [True]))[: len(first)]
        string = chosen[string[first]]
        parts["hash"].append(each["hash"][string])
        parts["begin"].append(offset[first])
        parts["end"].append(offset[last] + WINDOW)
        blocks.append(strings["block"].to_numpy()[rows[string]])
    packed = {name: np.concatenate(parts[name]).astype(kind) for name, kind in LATER.items()}
    return deal("block", np.concatenate(blocks), packed)


def remove_repeated_words(docs: DataFrame, block_bytes: int = BLOCK_BYTES, crowded: int = CROWDED) -> DataFrame:
    """Remove from each text of `docs` the words of windows that also start earlier.

    Words are parted by space, tab, line feed, vertical tab, form feed and carriage return and
    compared as they are, by 64-bit hashes. Returns one row per row of `docs`: `row` (its columns
    but the text), n_words, n_removed, and `text`, the words left with one space between. A null
    text has no words. A null doc_id comes after all others. Rows with the same doc_id count as one
    document whose words are numbered anew in each row, so equal rows don't take words from each other.
    """
    spark = docs.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_work_dir(spark, "repeated_words")
    blocks = write_blocks(docs, block_bytes, f"{folder}/blocks")

    def announce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, packed in zip(batch["block"].to_pylist(), batch["rows"]):
                found = Block(packed.as_py()).announced()
                columns = {name: getattr(found, name).astype(kind) for name, kind in ANNOUNCED.items() if name != "anchor"}
                columns["anchor"] = (found.anchor >> U(32)).astype(np.uint32)  # enough in one share
                columns = {name: columns[name] for name in ANNOUNCED}
                yield from deal("share", found.anchor % U(shares), columns, block=number).to_batches()

    def first_places(announced: pa.Table) -> pa.Table:
        return _first_places(announced, crowded)

    def compare(key: tuple, own: pa.Table, answered: pa.Table) -> pa.Table:
        block = Block(own["rows"][0].as_py())
        found, _ = block.compared(*block.firsts(gather(answered, ANSWERED)[0]))
        found = found.take(starts(found.hash))
        share = (found.anchor % U(shares)).astype(int)
        order = np.argsort(share, kind="stable")
        share, found = share[order], found.take(order)
        columns = {
            "anchor": (found.anchor >> U(32)).astype(np.uint32),
            "hash": found.hash,
            "doc": found.doc,
            "at": found.at.astype(np.int32),
            "length": (found.end - found.start).astype(np.int16),
        }
        dealt = deal("share", share, columns, block=key[0].as_py())
        words = [block.codes[a:b] for a, b in zip(found.start.tolist(), found.end.tolist())]
        sent = deal("share", np.repeat(share, found.end - found.start), {"words": np.concatenate([np.zeros(0, U), *words])})
        return dealt.append_column("words", sent["words"])

    def finish(own: pa.Table, told: pa.Table) -> pa.Table:
        block = Block(own["rows"][0].as_py())
        is_part = pc.is_valid(told["begin"])
        answers, later = told.filter(pc.invert(is_part)), told.filter(is_part)
        kept = ~block.repeated_words(gather(answers, ANSWERED)[0], gather(later, LATER)[0])
        spans = list(zip(block.words, block.bounds[:-1].tolist(), block.bounds[1:].tolist()))
        others = block.rows.drop_columns(["text"])
        return pa.table(
            {
                "row": others.to_struct_array().combine_chunks() if len(others) else pa.array([]),
                "n_words": np.diff(block.bounds),
                "n_removed": [b - a - int(np.count_nonzero(kept[a:b])) for _, a, b in spans],
                "text": [
                    b" ".join(words[i] for i in np.flatnonzero(kept[a:b]).tolist()).decode() for words, a, b in spans
                ],
            }
        )

    answers = f"{folder}/answers"
    blocks.mapInArrow(announce, schema_of("share", ANNOUNCED, "block long")).groupBy("share").applyInArrow(
        first_places, schema_of("block", ANSWERED)
    ).write.parquet(answers)
    answered = spark.read.parquet(answers)
    by_block = blocks.groupBy("block")
    later = (
        by_block.cogroup(answered.groupBy("block"))
        .applyInArrow(compare, schema_of("share", STRINGS, "block long") + ", words binary")
        .groupBy("share")
        .applyInArrow(_later_parts, schema_of("block", LATER))
    )
    told = answered.unionByName(later, allowMissingColumns=True)
    schema = docs.select(F.struct(*docs.drop("text").columns).alias("row")).schema
    schema = schema.add("n_words", "long").add("n_removed", "long").add("text", "string")
    return by_block.cogroup(told.groupBy("block")).applyInArrow(finish, schema)


def repeated_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of all documents without repeated word sequences."""
    found = remove_repeated_words(read_documents(spark, data_dir).select("doc_id", "text"))
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
