"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton over all pieces reads a text once. At each position it follows the output
links to every piece that ends there and relaxes the best score so far, so one pass is a
whole Viterbi search. Characters without a piece are written as their UTF-8 bytes, so
decoding gives back exactly the text.

The public vocabulary ranks its pieces but has no probabilities for them. A piece of
rank r gets the logarithm of 1 / (1 + r), which is how frequencies fall with rank.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.llm.text import read_documents, whole_text
from scholarlake.llm.words import by_bytes

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"  # how the vocabulary writes a space
CHUNKS = re.compile(" *[^ ]+| +")  # no piece has a space after another character
BYTES_SCORE = -100.0  # of a character written as bytes, below every piece
REMEMBERED_CHUNKS = 500_000
LONGEST_REMEMBERED = 64


class Encoder(dict):
    """Piece ids of chunks of text, as packed 32-bit numbers; remembers common chunks."""

    def __init__(self, pieces: list[tuple[str, int, float]], byte_ids: list[int]):
        super().__init__()
        self.byte_ids = byte_ids
        self.automaton = ahocorasick.Automaton()
        for text, piece, score in pieces:
            self.automaton.add_word(text, (len(text), piece, score))
        self.automaton.make_automaton()

    def segment(self, chunk: str) -> list[int]:
        """The ids of the segmentation with the best total score."""
        best, choice = [0.0], [(0, -1)]  # by number of characters
        for last, (length, piece, score) in self.automaton.iter(chunk):
            while len(best) < last + 2:  # a character on its own, until a piece does better
                best.append(best[-1] + BYTES_SCORE)
                choice.append((1, -1))
            score += best[last + 1 - length]
            if score > best[-1]:
                best[-1], choice[-1] = score, (length, piece)
        ids, at = [], len(chunk)
        while at:
            length, piece = choice[at] if at < len(choice) else (1, -1)
            at -= length
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(chunk[at].encode())]
        return ids[::-1]

    def __missing__(self, chunk: str) -> bytes:
        packed = np.array(self.segment(chunk), np.int32).tobytes()
        if len(chunk) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_CHUNKS:
                self.clear()
            self[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Packed ids of a text; like the vocabulary's own library, with a space put before it."""
        return b"".join([self[chunk] for chunk in CHUNKS.findall(" " + text)]) if text else b""


class Vocabulary:
    """Pieces of a SentencePiece model, small enough to go along with each task."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        texts, self.pieces, self.byte_ids = [], [], [0] * 256
        for piece in range(model.get_piece_size()):
            name = model.id_to_piece(piece)
            if model.is_byte(piece):
                value = int(name[1:-1], 16)
                self.byte_ids[value] = piece
                texts.append(bytes([value]))
            elif model.is_control(piece) or model.is_unknown(piece):
                texts.append(b"")
            else:
                text = name.replace(WORD_START, " ")
                texts.append(text.encode())
                self.pieces.append((text, piece, -math.log1p(-model.get_score(piece))))
        self.texts = np.array(texts, object)

    def encoder(self) -> Encoder:
        return Encoder(self.pieces, self.byte_ids)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(self.texts[ids].tolist()).decode(errors="replace")
        return text.removeprefix(" ")


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, ids) of every row of `docs`. A null or empty text has no ids."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        for batch in by_bytes(batches, 1):
            packed = [encoder.encode(text) for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    texts = docs.select("doc_id", whole_text("text").alias("text"))
    return texts.mapInArrow(encoded, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, ids, text) of rows with `ids`; null ids give an empty text."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1).flatten().to_numpy()
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy())
            texts = pa.array(map(vocabulary.decode, np.split(ids, ends)[:-1]), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, text string")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def piece_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents, with the digest of the text that they decode to."""
    vocabulary = Vocabulary(vocabulary_path())
    rows = decode(encode(read_documents(spark, data_dir), vocabulary), vocabulary)
    return rows.select("doc_id", F.size("ids").alias("n_ids"), "ids", F.sha2("text", 256).alias("text_sha256"))
