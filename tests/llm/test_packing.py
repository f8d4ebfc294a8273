import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scholarlake.llm import packing

TOKENIZER = Tokenizer.from_file(packing.tokenizer_path())


def plain_ids(text):
    return TOKENIZER.encode(text, add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(st.text(alphabet="aBé Σσ'.,\n\r\t1\x1ć̸ <|>=漢", max_size=40))
def test_ids_equal_those_of_whole_texts(text):
    texts = [text, "it's. I'll, don't!? <|endoftext|>. é. x'.", text + "."]
    got = [ids.tolist() for ids in packing.token_ids(TOKENIZER, pa.array(texts))]
    assert got == [plain_ids(t) for t in texts]


def test_two_pieces_replace_the_shortest_where_they_fit_more_tightly():
    counts = np.zeros(11, int)
    counts[[6, 3, 2]] = 1, 1, 2
    assert packing._fill(counts) == [6, 2, 2]  # greedily it would be 6 and 3


def test_plan_places_every_piece_once():
    rng = random.Random(3)
    counts = np.zeros(101, int)
    for _ in range(5000):
        counts[min(100, int(rng.expovariate(0.05)) + 1)] += 1
    filled = defaultdict(int)
    plan = packing.packing_plan(counts)
    for at, (length, first, each, sequence, offset) in enumerate(plan.tolist()):
        more = at + 1 < len(plan) and plan[at + 1][0] == length
        last = plan[at + 1][1] if more else counts[length]
        for number in range(last - first):
            filled[sequence + number // each] += length
    total = int((counts * np.arange(101)).sum())
    assert sum(filled.values()) == total and max(filled.values()) <= 100
    assert len(filled) <= 1.01 * total / 100 + 1


def test_documents(documents):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["one", "two", "Tree,", "x7"], k=rng.randint(0, 60)))) for i in range(200)]
    rows += [(500, None), (501, ""), (502, "long " * 1000), (None, "no id"), (7, rows[7][1])]
    docs = documents(rows).selectExpr("*", "1 as part", "2 as length")
    got = packing.packed_pieces(docs, packing.tokenizer_path(), 64).collect()
    want = []
    for doc_id, text in rows:
        ids = plain_ids(text or "") + [0]
        for piece, start in enumerate(range(0, len(ids), 64)):
            own = np.array(ids[start : start + 64], "<u4")
            want.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes())))
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(want, key=repr)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans in sequences.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))]
        assert sum(n for _, n in spans) <= 64
    assert len(sequences) <= sum(w[3] for w in want) / 64 + 2


def test_empty_table(documents):
    assert packing.packed_pieces(documents([]), packing.tokenizer_path()).count() == 0
