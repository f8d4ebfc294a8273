"""Language identification by segmentation-marginalised unigrams.

A word is cut into pieces of a fixed public vocabulary. Each language has its own
probability for every piece, and a word's likelihood in a language is the sum over all
its segmentations of the product of piece probabilities, found by a forward pass over
the word. A text's likelihood is the product over its words; the probabilities of the
languages given the text follow by Bayes' rule with equal priors.

The piece probabilities are learned by expectation maximisation from labelled rows: a
sample of about `TRAINING_ROWS` rows for each language. Every text is then scored whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.llm.text import read_documents, whole_text
from scholarlake.llm.words import by_bytes, distinct_parts, sums

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
TRAINING_ROWS = 1000
TRAINING_TURNS = 3
SMOOTHING = 0.01
LONGEST_WORD = 24  # letters; a longer run of letters is cut into such words
WORDS_AT_ONCE = 20_000
UNDETERMINED = "und"
LEAST_SCORE = 0.5
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def letters(texts: pa.Array) -> pa.ListArray:
    """Each text's runs of letters with their marks in lower case, at most `LONGEST_WORD` letters each."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM]+", " ")
    spaced = pc.replace_substring_regex(spaced, r"(^| )\pM+", r"\1")  # a mark needs a letter
    cut = pc.replace_substring_regex(spaced, rf"((?:\pL\pM*){{{LONGEST_WORD}}})", r"\1 ")
    return pc.split_pattern(pc.utf8_trim(pc.replace_substring_regex(cut, " +", " "), " "), " ")


def is_lettered(piece: str) -> bool:
    """Whether a piece has nothing but letters and their marks."""
    return piece != "" and all(c.isalpha() or category(c)[0] == "M" for c in piece)


def _characters(words: list[str]) -> np.ndarray:
    width = max(map(len, words), default=1) or 1
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width).astype(np.uint64)


class Pieces:
    """The vocabulary's pieces, found in many words at once by rolling hashes."""

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces))
        hashes = np.zeros(len(pieces), np.uint64)
        chars, lengths = _characters(pieces), np.array([len(p) for p in pieces])
        for at in range(chars.shape[1]):
            inside = lengths > at
            hashes[inside] = hashes[inside] * HASH_BASE + chars[inside, at] + np.uint64(1)
        self.hashes = np.unique(hashes)
        self.unknown = len(self.hashes)  # stands for any single character without a piece
        self.size = self.unknown + 1

    def occurrences(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, rows, pieces): the words that hold a piece there; by rising end."""
        chars = _characters(words)
        hashes: list[np.ndarray] = []  # of the strings that end here, by length
        for end in range(1, chars.shape[1] + 1):
            last, inside = chars[:, end - 1], chars[:, end - 1] > 0
            hashes = [h * HASH_BASE + last + np.uint64(1) for h in [np.zeros_like(last), *hashes]][: self.longest]
            for length, own in enumerate(hashes, 1):
                at = np.minimum(np.searchsorted(self.hashes, own), self.unknown - 1)
                known = self.hashes[at] == own
                if length == 1:
                    at, known = np.where(known, at, self.unknown), inside
                rows = np.flatnonzero(known & inside)
                if len(rows):
                    yield end - length, end, rows, at[rows]


def forward(found: list, count: int, width: int, table: np.ndarray) -> np.ndarray:
    """Probability of each word's first n characters, for every n: (width + 1, words, languages)."""
    reach = np.zeros((width + 1, count, table.shape[1]))
    reach[0] = 1
    for start, end, rows, pieces in found:
        reach[end, rows] += reach[start, rows] * table[pieces]
    return reach


def likelihoods(pieces: Pieces, words: list[str], table: np.ndarray) -> np.ndarray:
    """Log-likelihood of each word in each language, over all segmentations."""
    out = np.zeros((len(words), table.shape[1]))
    lengths = np.array([len(w) + 1 for w in words], int)
    order = np.argsort(lengths, kind="stable")
    for at in range(0, len(words), WORDS_AT_ONCE):
        rows = order[at : at + WORDS_AT_ONCE]
        own = [WORD_START + words[i] for i in rows.tolist()]
        reach = forward(pieces.occurrences(own), len(own), int(lengths[rows].max()), table)
        out[rows] = np.log(reach[lengths[rows], np.arange(len(rows))])
    return out


def learn(pieces: Pieces, words: list[str], counts: np.ndarray) -> np.ndarray:
    """Probability of each piece in each language, from the count of each word in each."""
    table = np.full((pieces.size, counts.shape[1]), 1 / pieces.size)
    lengths = np.array([len(w) + 1 for w in words])
    order = np.argsort(lengths, kind="stable")
    for _ in range(TRAINING_TURNS):
        expected = np.full(table.shape, SMOOTHING)
        for at in range(0, len(words), WORDS_AT_ONCE):
            rows = order[at : at + WORDS_AT_ONCE]
            own, width = [WORD_START + words[i] for i in rows.tolist()], int(lengths[rows].max())
            found = list(pieces.occurrences(own))
            reach = forward(found, len(own), width, table)
            rest = np.zeros_like(reach)  # probability of what follows each position
            ends = (lengths[rows], np.arange(len(rows)))
            rest[ends] = counts[rows] / reach[ends]
            for start, end, here, piece in reversed(found):
                share = table[piece] * rest[end, here]
                rest[start, here] += share
                share *= reach[start, here]
                for language in range(table.shape[1]):
                    expected[:, language] += np.bincount(piece, share[:, language], pieces.size)
        table = expected / expected.sum(axis=0)
    return table


class LanguageModel:
    """Piece probabilities of each language."""

    def __init__(self, languages: list[str], pieces: Pieces, table: np.ndarray):
        self.languages, self.pieces, self.table = languages, pieces, table

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The likeliest language of each text and its probability."""
        words, codes, bounds = distinct_parts(pc.split_pattern(pc.replace_substring(texts, "\n", " "), " "))
        runs, run_codes, run_bounds = distinct_parts(letters(words))
        runs = runs.to_pylist()
        lettered = np.array([r != "" for r in runs], float).reshape(-1, 1)
        by_run = np.hstack([likelihoods(self.pieces, runs, self.table), np.ones((len(runs), 1))]) * lettered
        by_word = sums(by_run[run_codes], run_bounds)
        totals = np.stack([sums(column[codes], bounds) for column in by_word.T], axis=1)
        scores, lettered = totals[:, :-1], totals[:, -1] > 0.5
        if not self.languages:
            return pa.array([UNDETERMINED] * len(texts)), np.zeros(len(texts))
        best = scores.argmax(axis=1)
        shares = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        names = np.array([*self.languages, UNDETERMINED], object)
        return pa.array(names[np.where(lettered, best, -1)], pa.string()), np.where(lettered, shares, 0.0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word) rows, one for each language, word and batch with the count."""
    for batch in by_bytes(batches, 1):
        runs = letters(batch.column(1))
        table = pa.table({"lang": batch.column(0).take(pc.list_parent_indices(runs)), "word": runs.flatten()})
        counted = table.group_by(["lang", "word"]).aggregate([([], "count_all")])
        yield from counted.rename_columns(["lang", "word", "n"]).to_batches()


def train(labelled: DataFrame, vocabulary: str) -> LanguageModel:
    """Learn from rows with text and lang; rows where either is null are not used.

    `vocabulary` is the path of a SentencePiece model, read where this is called.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    names = map(model.id_to_piece, range(model.get_piece_size()))
    pieces = Pieces([p for p in names if p == WORD_START or is_lettered(p.removeprefix(WORD_START))])
    rows = labelled.where("text is not null and lang is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], pieces, np.zeros((pieces.size, 0)))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, TRAINING_ROWS / sizes[k]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    words = (
        rows.where(draw < share[F.col("lang")])
        .mapInArrow(_count_words, "lang string, word string, n long")
        .where("word != ''")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .orderBy("lang", F.desc("n"), "word")
        .toArrow()
    )
    known = words["word"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(known.dictionary), len(languages)))
    places = pc.index_in(words["lang"], pa.array(languages)).to_numpy()
    np.add.at(counts, (known.indices.to_numpy(), places), words["n"].to_numpy())
    return LanguageModel(languages, pieces, learn(pieces, known.dictionary.to_pylist(), counts))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a quarter of all, by the checksum of its id."""
    remainder = F.crc32(doc_id.cast("string").cast("binary")) % 4
    return F.coalesce(remainder == 2, F.lit(True))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """A column `row` with all columns of `docs`, and its `lang_pred` and `score`.

    The language of a text that is null or has no letters is `und`, with score 0. Only
    the text decides.
    """
    rows = docs.select(F.struct("*").alias("row"), whole_text("text").alias("text"))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 1):
            names, scores = model.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), names, pa.array(scores)], ["row", "lang_pred", "score"]
            )

    schema = rows.select("row").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(predicted, schema)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_languages(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Predict the language of every row of `docs`: doc_id, held_out, lang_pred, score.

    The model learns from the labelled rows that are not held out. A row without an id
    counts as held out. Without labelled rows every language is `und`.
    """
    model = train(docs.where(~held_out(F.col("doc_id"))), vocabulary)
    found = with_language(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of `docs` whose language is told with a score of `LEAST_SCORE` or more."""
    model = train(docs.where(~held_out(F.col("doc_id"))), vocabulary)
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE)
    return with_language(docs, model).where(known).select("row.*")


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents."""
    return document_languages(read_documents(spark, data_dir), vocabulary_path())
