import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scholarlake.llm import language

VOCABULARY = language.vocabulary_path()
SYLLABLES = {"aa": ["ba", "lo", "mi", "ter"], "bb": ["schu", "ung", "ter", "kö"], "cc": ["ção", "ter", "lo", "eux"]}


def all_segmentations(word, table, pieces):
    """Sum over every way to cut the word, one cut pattern at a time."""
    total = 0
    for cuts in product([False, True], repeat=len(word) - 1):
        parts, start = [], 0
        for at, cut in enumerate([*cuts, True], 1):
            if cut:
                parts.append(word[start:at])
                start = at
        if all(p in pieces or len(p) == 1 for p in parts):
            total += math.prod(table[pieces.get(p, -1)] for p in parts)
    return total


def test_likelihood_sums_over_all_segmentations():
    names = ["▁", "a", "b", "ab", "ba", "▁a", "aba", "▁ab"]
    pieces = language.Pieces(names)
    ids = {n: [p for s, e, _, ps in pieces.occurrences([n]) if (s, e) == (0, len(n)) for p in ps][0] for n in names}
    table = np.random.default_rng(1).random((pieces.size, 2))
    words = ["a", "abab", "babaab", "abxba", "zz"]
    got = np.exp(language.likelihoods(pieces, words, table))
    for word, row in zip(words, got):
        for k in range(2):
            assert row[k] == pytest.approx(all_segmentations("▁" + word, table[:, k], ids))


def made_text(rng, lang):  # invented words, made up for the test
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(30)) + "."


def test_held_out_accuracy_and_odd_rows(documents):
    rng = random.Random(2)
    rows = [(i, made_text(rng, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, " 12 ... ", None), (903, "ter" * 9000, None), (None, "ba", "cc")]
    docs = documents(rows + odd).selectExpr("*", "1 as score", "'x' as lang_pred", "true as held_out")
    got = {r.doc_id: r for r in language.document_languages(docs, VOCABULARY).collect()}
    assert len(got) == len(rows) + len(odd)
    held = [r for r in rows if got[r[0]].held_out]
    assert 20 < len(held) < 70
    assert sum(got[i].lang_pred == lang for i, _, lang in held) >= 0.97 * len(held)
    assert [(got[i].lang_pred, got[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert got[903].lang_pred in SYLLABLES and 0 <= got[903].score <= 1
    kept = language.keep_identified(docs, VOCABULARY)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {r[0] for r in rows}
    assert kept.where("doc_id in (900, 901, 902)").count() == 0


def test_marks_stay_with_their_letters(documents):
    """Hindi and Thai words hold vowel signs; a mark alone is no letter."""
    texts = ["हिन्दी, भाषा 12", "ภาษาไทยที่ดี!", "nai\u0308ve", "\u0301 \u0301a 7"]
    assert language.letters(pa.array(texts)).to_pylist() == [["हिन्दी", "भाषा"], ["ภาษาไทยที่ดี"], ["nai\u0308ve"], ["a"]]
    hindi, marathi = "यह एक किताब है और मैं पढ़ता हूँ", "हे एक पुस्तक आहे आणि मी वाचतो"
    rows = [(i, text, lang) for i, (text, lang) in enumerate([(hindi, "hi"), (marathi, "mr")] * 20)]
    got = {r.doc_id: r.lang_pred for r in language.document_languages(documents(rows + [(99, "\u0301")]), VOCABULARY).collect()}
    assert got == {i: lang for i, _, lang in rows} | {99: "und"}


def test_a_rare_language_keeps_its_words(documents):
    rng = random.Random(5)
    rows = [(i, made_text(rng, "aa"), "aa") for i in range(200)] + [(900, "schu ung", "zz")]
    model = language.train(documents(rows), VOCABULARY)
    assert model.languages == ["aa", "zz"]
    assert np.ptp(model.table, axis=0).min() > 1e-6  # without words all pieces are equally likely


def test_labels_of_held_out_rows_are_not_used(documents):
    rng = random.Random(4)
    rows = documents([(i, made_text(rng, "aa"), "aa") for i in range(40)])
    wrong = rows.withColumn("lang", F.when(language.held_out(F.col("doc_id")), "zz").otherwise(F.col("lang")))
    assert language.document_languages(wrong, VOCABULARY).where("lang_pred = 'zz'").count() == 0


def test_without_labels_or_rows(documents):
    unlabelled = documents([(1, "some words"), (2, None)])
    assert [r.lang_pred for r in language.document_languages(unlabelled, VOCABULARY).collect()] == ["und"] * 2
    assert language.document_languages(documents([]), VOCABULARY).count() == 0
