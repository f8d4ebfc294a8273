import random
import re

import numpy as np
import pytest

from scholarlake.llm.fm_index import FMIndex, WaveletTree
from scholarlake.llm.repeated_words import WINDOW, remove_repeated_words


def expected(rows):
    """doc_id -> (words, removed, text left), from a table of all windows."""
    texts = [(float("inf") if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, words in texts:
        for at in range(len(words) - WINDOW + 1):
            window = tuple(words[at : at + WINDOW])
            first[window] = min((i, at), first.get(window, (i, at)))
    out = []
    for (i, words), (doc_id, _) in zip(texts, rows):
        gone = set()
        for at in range(len(words) - WINDOW + 1):
            if first[tuple(words[at : at + WINDOW])] < (i, at):
                gone.update(range(at, at + WINDOW))
        out.append((doc_id, len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)))
    return sorted(out, key=repr)


def removed(docs, *options):
    found = remove_repeated_words(docs, *options).select("row.doc_id", "n_words", "n_removed", "text")
    return sorted(map(tuple, found.collect()), key=repr)


def made_rows():
    rng = random.Random(6)

    def words(n, kinds):
        return [f"w{rng.randrange(kinds)}" for _ in range(n)]

    passages = [words(rng.randint(15, 120), 50) for _ in range(8)] + [words(60, 2)]
    rows = []
    for _ in range(120):
        parts = [words(rng.randint(0, 40), 10_000) for _ in range(4)]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            a = rng.randint(0, len(p) // 2)
            parts.insert(rng.randint(0, len(parts)), p[a : rng.randint(a, len(p))])
        rows.append((rng.randint(0, 10**6), rng.choice([" ", "\n", " \t\r"]).join(sum(parts, []))))
    whole = rows[3][1]
    rows += [(5, None), (6, ""), (7, "x " * 300), (8, "x " * 900), (9, "x y " * 200), (-4, "a b c " * 30)]
    rows += [(None, whole), (None, whole), (10, whole), (10, whole), (11, "é\x85é " * 60), (12, "y" * 90_000)]
    return rows


@pytest.mark.parametrize(("block_bytes", "crowded"), [(3000, 2000), (9000, 2), (4 << 20, 2000)])
def test_equals_a_table_of_all_windows(documents, block_bytes, crowded):
    rows = made_rows()
    docs = documents(rows).selectExpr("*", "1 as row", "2 as block", "'x' as n_words")
    assert removed(docs, block_bytes, crowded) == expected(rows)


def test_one_very_long_text(documents):
    rng = random.Random(2)
    words = [f"w{rng.randrange(5000)}" for _ in range(150_000)]
    rows = [(5, " ".join(words)), (3, " ".join(words[70_000:70_100])), (9, " ".join(words[1000:90_000])), (7, "short")]
    assert removed(documents(rows)) == expected(rows)


def test_empty_table(documents):
    assert removed(documents([])) == []


def test_wavelet_tree_counts_every_symbol():
    symbols = np.random.default_rng(1).integers(0, 11, 500)
    tree = WaveletTree(symbols, 10)
    for symbol in range(11):
        want = np.concatenate(([0], np.cumsum(symbols == symbol)))
        assert np.array_equal(tree.rank(np.full(501, symbol), np.arange(501)), want)


def test_matching_statistics():
    """The longest repeat up to each place, compared with a search over all strings."""
    rng = random.Random(3)
    texts = [[rng.randrange(3) for _ in range(rng.randint(6, 40))] for _ in range(12)] + [[1, 2] * 9]
    symbols, ends = np.array(sum(texts, [])), np.cumsum([len(t) for t in texts])
    every = [tuple(t[a:b]) for t in texts for a in range(len(t)) for b in range(a + 1, min(len(t), a + 5) + 1)]
    places = [(t, at) for t, text in enumerate(texts) for at in range(5, len(text) + 1)]
    want = [max([n for n in range(1, 6) if every.count(tuple(texts[t][at - n : at])) > 1], default=0) for t, at in places]
    at = np.array([ends[t] - len(texts[t]) + at for t, at in places])
    lengths, found = FMIndex(symbols, ends).matches(symbols, at, 5)
    assert lengths.tolist() == want
    names = {}
    for (t, end), length, place in zip(places, lengths, found.tolist()):
        if length == 5:
            assert names.setdefault(place, tuple(texts[t][end - 5 : end])) == tuple(texts[t][end - 5 : end])
    assert len(set(names.values())) == len(names)
