import hashlib
import itertools
import random

import numpy as np
import pytest

from scholarlake.llm import repeated_text, suffixes
from scholarlake.llm.suffixes import LEAST, maximal_repeats


def expected(rows):
    """doc_id -> (bytes, removed, spans, digest), from a table of all 50-byte strings."""
    texts = [(float("inf") if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, text in texts:
        for at in range(len(text) - LEAST + 1):
            part = text[at : at + LEAST]
            first[part] = min(i, first.get(part, i))
    out = []
    for (i, text), (doc_id, _) in zip(texts, rows):
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - LEAST + 1):
            if first[text[at : at + LEAST]] < i:
                gone[at : at + LEAST] = True
        spans = int((gone[:-1] & ~np.concatenate(([False], gone[:-2]))).sum()) if text else 0
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def made_rows():
    rng = random.Random(6)

    def words(n, alphabet):
        return "".join(rng.choices(alphabet, k=n))

    passages = [words(rng.randint(45, 400), "abcdé ") for _ in range(8)]
    rows = []
    for i in range(90):
        parts = [words(rng.randint(0, 120), "efgh ") for _ in range(4)]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            a = rng.randint(0, len(p) // 2)
            parts.insert(rng.randint(0, len(parts)), p[a : rng.randint(a, len(p))])
        rows.append((rng.randint(0, 10**6), "".join(parts)))
    whole = rows[3][1]
    rows += [(5, None), (6, ""), (7, "x" * 900), (8, "x" * 3000), (9, "xy" * 400), (None, whole), (None, whole)]
    return rows + [(10, whole), (10, whole), (11, "\x00" * 70), (12, "\x00" * 60 + "é" * 40), (13, "é" * 60)]


@pytest.mark.parametrize(("block_bytes", "crowded"), [(2000, 2000), (9000, 2)])
def test_equals_a_table_of_all_strings(documents, block_bytes, crowded):
    rows = made_rows()
    docs = documents(rows).selectExpr("*", "1 as row", "2 as block", "'x' as n_bytes")
    found = repeated_text.remove_repeats(docs, block_bytes, crowded)
    got = found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows)


@pytest.mark.parametrize("end", ["T", "\x00"])
def test_a_text_that_ends_does_not_part_those_that_go_on(documents, end):
    passage = "".join(random.Random(8).choices("abcdefgh", k=60))
    rows = [(2, f"{passage}{end}a"), (1, passage), (3, f"{passage}{end}z"), (4, f"{end}m{passage}")]
    for order in itertools.permutations(rows):
        texts = [t.encode() for _, t in order]
        ends = np.cumsum([len(t) for t in texts])
        found = maximal_repeats(np.frombuffer(b"".join(texts), np.uint8), ends - [len(t) for t in texts], ends)
        assert sorted(zip(found.length.tolist(), found.positions.lengths.tolist())) == [(60, 4), (61, 2)]
    found = repeated_text.remove_repeats(documents(rows))
    got = found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows)


def test_columns_stay_and_emptied_rows_go(documents):
    text = "A passage of well over fifty bytes that two documents have in common."
    docs = documents([(2, text), (1, text), (3, None)]).selectExpr("*", "7 as row")
    left = repeated_text.without_repeats(docs)
    assert left.columns == docs.columns
    assert [(r.doc_id, r.text, r.row) for r in left.collect()] == [(1, text, 7)]
    assert repeated_text.without_repeats(docs.where("false")).count() == 0


def test_repeats_are_maximal_and_complete():
    """Groups of equal strings with all their places, compared with a search over all pairs."""
    rng = random.Random(2)
    core = bytes(rng.choices(b"ab", k=70))
    texts = [b"1" + core + b"2", b"3" + core + b"4", b"5" + core[5:60] + b"6", b"1" + core[:55] + b"7"]
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    found = maximal_repeats(data, ends - [len(t) for t in texts], ends)
    got = set()
    for k, length in enumerate(found.length.tolist()):
        places = found.positions.take(np.array([k])).tolist()
        got.add((data[places[0] : places[0] + length].tobytes(), len(places)))
    assert got == {(core, 2), (core[5:60], 3), (core[:55], 3), (b"1" + core[:55], 2), (core[5:55], 4)}


def test_runs_do_not_depend_on_slices(monkeypatch):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefgh", k=rng.randint(0, 900))) for _ in range(20)] + ["ab" * 2000]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    whole = suffixes.runs(data, bounds)
    hashes = suffixes.byte_hashes(data, whole.start, whole.end)
    monkeypatch.setattr(suffixes, "SLICE", 130)
    for one, other in zip(whole, suffixes.runs(data, bounds)):
        assert np.array_equal(one, other)
    assert np.array_equal(hashes, suffixes.byte_hashes(data, whole.start, whole.end))


def test_one_very_long_text(documents):
    """A text of many slices and blocks, of which other documents hold passages."""
    rng = random.Random(9)
    long = "".join(rng.choices("abcdefgh ", k=400_000))
    rows = [(5, long), (3, long[131_000:131_400]), (9, long[200_000:330_000]), (7, "short")]
    found = repeated_text.remove_repeats(documents(rows), 5000)
    got = found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows)


def test_same_strings_are_grouped_with_their_smallest_document():
    hashes = np.array([9, 4, 9, 7, 4, 9], np.uint64)
    places, different, least = repeated_text.same_strings(hashes, np.array([5, 8, 2, 6, 3, 4]))
    assert hashes[places].tolist() == [4, 7, 9]
    assert different.tolist() == [2, 0, 2, 1, 0, 2]
    assert least.tolist() == [3, 6, 2]
    assert [len(part) for part in repeated_text.same_strings(hashes[:0], np.zeros(0, int))] == [0, 0, 0]
