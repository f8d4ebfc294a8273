from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scholarlake.llm import sentencepieces as sp

VOCABULARY = sp.Vocabulary(sp.vocabulary_path())
ENCODER = VOCABULARY.encoder()


def ids_of(text):
    return np.frombuffer(ENCODER.encode(text), np.int32)


@settings(deadline=None, max_examples=500)
@given(st.text(max_size=40) | st.text(alphabet=" ▁\n\x00aé漢", max_size=20))
def test_decoding_gives_back_the_text(text):
    assert VOCABULARY.decode(ids_of(text)) == text


@settings(deadline=None, max_examples=100)
@given(st.text(alphabet=" theiñ▁", min_size=1, max_size=9))
def test_no_segmentation_scores_better(text):
    scores = {t: s for t, _, s in VOCABULARY.pieces}
    by_id = {i: s for _, i, s in VOCABULARY.pieces}
    full, best = " " + text, float("-inf")
    for cuts in product([False, True], repeat=len(full) - 1):
        total, start = 0.0, 0
        for at, cut in enumerate([*cuts, True], 1):
            if cut:
                part, start = full[start:at], at
                total += scores.get(part, sp.BYTES_SCORE if len(part) == 1 else float("-inf"))
        best = max(best, total)
    found = sum(by_id.get(i, 0) for i in ids_of(text).tolist()) + sp.BYTES_SCORE * text.count("▁")
    assert found == pytest.approx(best)


def test_documents(documents):
    rows = [(1, "two words"), (2, None), (3, ""), (4, "x" * 70_000), (4, "two  words "), (None, "no id")]
    encoded = sp.encode(documents(rows).selectExpr("*", "1 as ids"), VOCABULARY)
    got = sp.decode(encoded, VOCABULARY).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=repr) == sorted(((i, t or "") for i, t in rows), key=repr)
    assert {r.doc_id: r.ids for r in got}[2] == []
    assert sp.encode(documents([]), VOCABULARY).count() == 0
