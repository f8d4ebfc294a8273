"""Removal of passages that repeat across documents, found with suffix arrays.

A byte goes if it lies in a 50-byte string that also starts in a document with a smaller
id. The work takes three steps, each over blocks of documents of a few megabytes:

1. Every run of positions with one anchor (see `suffixes`) is announced by its hash. The
   share that an anchor belongs to finds the smallest document that holds each run. In all
   others the run is a repeat from end to end.
2. Where one anchor stands in different runs, as at the ends of a copied passage, the bytes
   of these runs go to the anchor's share, once each. There an enhanced suffix array gives
   all maximal repeats among them.
3. Each block marks its repeated bytes and writes what is left.

Runs are announced once for each block, however many of its documents hold them, so a
passage in a third of all documents loads no share. An anchor in very many different runs is
crowded; its runs are dealt out again by their 50-byte strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.llm.shares import deal, gather, in_parts, rows_of_block, schema_of, starts, write_blocks
from scholarlake.llm.suffixes import LEAST, byte_hashes, maximal_repeats, runs
from scholarlake.llm.text import read_documents
from scholarlake.session import new_work_dir

BLOCK_BYTES = 4 << 20
CROWDED = 2000  # different runs of one anchor that still go to one share
COMPARED_BYTES = 1 << 20  # strings under one suffix array, unless a single anchor has more
NO_ID = np.iinfo(np.int64).max
CONTESTED, DEALT_AGAIN = 1, 2

ANNOUNCED = {"anchor": np.uint32, "hash": np.uint64, "owner": np.int64}
ANSWERED = {"hash": np.uint64, "owner": np.int64, "state": np.int8}
STRINGS = {"anchor": np.uint32, "hash": np.uint64, "owner": np.int64, "length": np.int32}
COVERED = {"hash": np.uint64, "begin": np.int32, "end": np.int32}


def same_strings(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A place of each different hash, in order of the hashes; the number of each place's hash
    among them; and the smallest owner of each. One sort by a single number is all it takes."""
    order = np.argsort(hashes)
    new = starts(hashes[order])
    different = np.empty(len(order), int)
    different[order] = np.cumsum(new) - 1
    least = np.minimum.reduceat(owners[order], np.flatnonzero(new)) if len(order) else owners
    return order[new], different, least


class Block:
    """The documents of one block with their runs."""

    def __init__(self, packed: bytes):
        self.rows = rows_of_block(packed)
        texts = [text or b"" for text in self.rows["text"].cast(pa.binary()).to_pylist()]
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.bounds = np.cumsum([0, *map(len, texts)])
        self.runs = runs(self.data, self.bounds)
        self.hash = byte_hashes(self.data, self.runs.start, self.runs.end)
        ids = pc.fill_null(self.rows["doc_id"].cast(pa.int64()), NO_ID).to_numpy()
        self.doc = ids[np.searchsorted(self.bounds, self.runs.start, "right") - 1] if len(self.hash) else self.hash.astype(int)
        self.first, self.different, self.least = same_strings(self.hash, self.doc)

    def different_runs(self) -> dict[str, np.ndarray]:
        """Each different run, with the smallest document of the block that holds it."""
        return {"anchor": self.runs.anchor[self.first], "hash": self.hash[self.first], "owner": self.least}

    def owners(self, answers: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The smallest document of all that holds each run, and the state of its anchor."""
        owner, state = self.least.copy(), np.zeros(len(self.least), np.int8)
        order = np.argsort(answers["hash"])  # a search for sorted numbers is much faster
        at = np.searchsorted(self.hash[self.first], answers["hash"][order])
        owner[at] = answers["owner"][order]  # never above the block's own
        state[at] = answers["state"][order]
        return owner[self.different], state[self.different]

    def contested(self, owner: np.ndarray, state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Strings that must be compared with those of other blocks, and the starts of 50-byte
        strings that a smaller document of this block has too."""
        asked = (state > 0) & (self.doc == owner)
        whole = np.flatnonzero(asked & (state == CONTESTED))
        again = np.flatnonzero(asked & (state == DEALT_AGAIN))
        counts = self.runs.end[again] - self.runs.start[again] - LEAST + 1
        run = np.repeat(again, counts)
        single = self.runs.start[run] + np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
        hashes = byte_hashes(self.data, single, single + LEAST)
        strings = {
            "start": np.concatenate((self.runs.start[whole], single)),
            "end": np.concatenate((self.runs.end[whole], single + LEAST)),
            "hash": np.concatenate((self.hash[whole], hashes)),
            "anchor": np.concatenate((self.runs.anchor[whole], hashes)),
            "owner": self.doc[np.concatenate((whole, run))],
        }
        order = np.argsort(strings["hash"])
        strings = {name: values[order] for name, values in strings.items()}
        _, different, owner = same_strings(strings["hash"], strings["owner"])
        least = strings["owner"] == owner[different]
        return {name: values[least] for name, values in strings.items()}, strings["start"][~least]


def _smallest_holders(announced: pa.Table, crowded: int) -> pa.Table:
    """Answers to each block: its runs that others hold too, or whose anchor is contested."""
    all_runs, rows = gather(announced, ANNOUNCED)
    first, run, owner = same_strings(all_runs["hash"], all_runs["owner"])
    holders = np.bincount(run, minlength=len(first))
    _, anchor, _ = same_strings(all_runs["anchor"][first], owner)
    different = np.bincount(anchor)[anchor]
    state = np.where(different > crowded, DEALT_AGAIN, np.where(different > 1, CONTESTED, 0)).astype(np.int8)
    told = np.flatnonzero(((holders > 1) | (state > 0))[run])
    run = run[told]
    answers = {"hash": all_runs["hash"][told], "owner": owner[run], "state": state[run]}
    return deal("block", announced["block"].to_numpy()[rows[told]], answers)


def _covered_parts(strings: pa.Table) -> pa.Table:
    """Parts of strings that are repeats of others with a smaller document.

    Only strings of one anchor can have a repeat in common, so a few anchors are searched at a time.
    """
    each, rows = gather(strings, STRINGS)
    data = np.frombuffer(b"".join(strings["bytes"].to_pylist()), np.uint8)
    length = each["length"].astype(int)
    start = np.cumsum(length) - length
    parts = {name: [np.zeros(0, kind)] for name, kind in COVERED.items()}
    blocks = [np.zeros(0, int)]
    for chosen in in_parts(each["anchor"], length, COMPARED_BYTES):
        own = np.concatenate([data[a : a + n] for a, n in zip(start[chosen].tolist(), length[chosen].tolist())])
        end = np.cumsum(length[chosen])
        found = maximal_repeats(own, end - length[chosen], end)
        positions, sizes = found.positions.values, found.positions.lengths
        string = np.searchsorted(end, positions, "right")
        owner = each["owner"][chosen][string]
        least = np.minimum.reduceat(owner, found.positions.starts) if len(owner) else owner
        later = owner > np.repeat(least, sizes)
        begin = (positions - (end - length[chosen])[string])[later]
        string = chosen[string[later]]
        parts["hash"].append(each["hash"][string])
        parts["begin"].append(begin)
        parts["end"].append(begin + np.repeat(found.length, sizes)[later])
        blocks.append(strings["block"].to_numpy()[rows[string]])
    packed = {name: np.concatenate(parts[name]).astype(kind) for name, kind in COVERED.items()}
    return deal("block", np.concatenate(blocks), packed)


def _repeated_bytes(block: Block, answers: dict, covered: dict) -> np.ndarray:
    """Marks the bytes of a block that are repeats."""
    owner, state = block.owners(answers)
    whole = block.doc > owner
    strings, known = block.contested(owner, state)
    low, high = (np.searchsorted(strings["hash"], covered["hash"], side) for side in ("left", "right"))
    counts = high - low
    part = np.repeat(np.arange(len(counts)), counts)
    place = strings["start"][np.arange(len(part)) + np.repeat(low - (np.cumsum(counts) - counts), counts)]
    edges = np.zeros(len(block.data) + 1, np.int32)
    np.add.at(edges, np.concatenate((block.runs.start[whole], known, place + covered["begin"][part])), 1)
    np.add.at(edges, np.concatenate((block.runs.end[whole], known + LEAST, place + covered["end"][part])), -1)
    return np.cumsum(edges[:-1], out=edges[:-1]) > 0


def remove_repeats(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, crowded: int = CROWDED
) -> DataFrame:
    """Remove from each text of `docs` what a document with a smaller doc_id has too.

    Returns one row per row of `docs`: `row` (its columns but the text), n_bytes, n_removed,
    n_spans, kept_sha256 of the bytes left, and `text`, which is these bytes without
    characters that were cut apart. A null text is empty. A null doc_id comes after all
    others; rows with the same doc_id do not take bytes from each other.
    """
    spark = docs.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_work_dir(spark, "repeated_text")
    blocks = write_blocks(docs, block_bytes, f"{folder}/blocks")

    def announce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, packed in zip(batch["block"].to_pylist(), batch["rows"]):
                found = Block(packed.as_py()).different_runs()
                share = found["anchor"] % np.uint64(shares)
                found["anchor"] = (found["anchor"] >> np.uint64(32)).astype(np.uint32)  # enough in one share
                yield from deal("share", share, found, block=number).to_batches()

    def smallest_holders(announced: pa.Table) -> pa.Table:
        return _smallest_holders(announced, crowded)

    def compare(key: tuple, own: pa.Table, answered: pa.Table) -> pa.Table:
        block = Block(own["rows"][0].as_py())
        found, _ = block.contested(*block.owners(gather(answered, ANSWERED)[0]))
        found = {name: values[starts(found["hash"])] for name, values in found.items()}
        share = (found["anchor"] % np.uint64(shares)).astype(int)
        order = np.argsort(share, kind="stable")
        share, start, end = share[order], found["start"][order], found["end"][order]
        strings = {
            "anchor": (found["anchor"][order] >> np.uint64(32)).astype(np.uint32),
            "hash": found["hash"][order],
            "owner": found["owner"][order],
            "length": (end - start).astype(np.int32),
        }
        dealt = deal("share", share, strings, block=key[0].as_py())
        data = memoryview(block.data)
        pieces = [data[a:b] for a, b in zip(start.tolist(), end.tolist())]
        cuts = [*np.flatnonzero(starts(share)).tolist(), len(share)]
        parts = [b"".join(pieces[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        return dealt.append_column("bytes", pa.array(parts, pa.binary()))

    def finish(own: pa.Table, told: pa.Table) -> pa.Table:
        block = Block(own["rows"][0].as_py())
        is_part = pc.is_valid(told["begin"])
        repeated = _repeated_bytes(
            block, gather(told.filter(pc.invert(is_part)), ANSWERED)[0], gather(told.filter(is_part), COVERED)[0]
        )
        opened = repeated.copy()
        opened[1:] &= ~repeated[:-1]
        firsts = block.bounds[:-1][np.diff(block.bounds) > 0]
        opened[firsts] = repeated[firsts]
        texts = list(zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist()))
        kept = [block.data[a:b][~repeated[a:b]].tobytes() for a, b in texts]
        others = block.rows.drop_columns(["text"])
        return pa.table(
            {
                "row": others.to_struct_array().combine_chunks() if len(others) else pa.array([]),
                "n_bytes": np.diff(block.bounds),
                "n_removed": [int(np.count_nonzero(repeated[a:b])) for a, b in texts],
                "n_spans": [int(np.count_nonzero(opened[a:b])) for a, b in texts],
                "kept_sha256": [hashlib.sha256(text).hexdigest() for text in kept],
                "text": [text.decode(errors="ignore") for text in kept],
            }
        )

    answers = f"{folder}/answers"
    blocks.mapInArrow(announce, schema_of("share", ANNOUNCED, "block long")).groupBy("share").applyInArrow(
        smallest_holders, schema_of("block", ANSWERED)
    ).write.parquet(answers)
    answered = spark.read.parquet(answers)
    by_block = blocks.groupBy("block")
    covered = (
        by_block.cogroup(answered.groupBy("block"))
        .applyInArrow(compare, schema_of("share", STRINGS, "block long") + ", bytes binary")
        .groupBy("share")
        .applyInArrow(_covered_parts, schema_of("block", COVERED))
    )
    told = answered.unionByName(covered, allowMissingColumns=True)
    others = docs.drop("text")
    schema = docs.select(F.struct(*others.columns).alias("row")).schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    schema = schema.add("kept_sha256", "string").add("text", "string")
    return by_block.cogroup(told.groupBy("block")).applyInArrow(finish, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with repeated passages taken out of the texts; rows left without text go."""
    left = remove_repeats(docs).where("text != ''")
    return left.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def repeated_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of all documents without repeated passages."""
    found = remove_repeats(read_documents(spark, data_dir).select("doc_id", "text"))
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
