import hashlib
from collections import defaultdict

from scholarlake.llm.exact_dedup import drop_exact_copies, exact_copies
from scholarlake.llm.text import UPPER

LOWER = str.maketrans(UPPER, UPPER.lower())


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max(ids, key=lambda i: (i is not None, i))
        digest = hashlib.sha256(text.encode()).hexdigest()
        for n, i in enumerate(sorted(ids, key=lambda i: (i is not None, i), reverse=True)):
            out.append((i, keep, len(ids), n == 0, digest))
    return sorted(out, key=repr)


ROWS = [
    (1, "Same text"),
    (2, "same TEXT"),
    (3, "same text "),
    (4, None),
    (5, ""),
    (6, "Ärger"),
    (7, "ärger"),  # only A-Z is lower-cased, so this is another text
    (8, "ÄRGER"),
    (9, "x" * 70_000),
    (10, "X" * 70_000),
    (11, "x" * 69_999 + "y"),
    (12, "x" * 700),
    (13, "x" * 700),
    (None, "no id"),
    (None, "no id, other text"),
    (14, "repeated row"),
    (14, "repeated row"),
    (14, "same id, other text"),
] + [(100 + i, "hot text") for i in range(50)]


def test_groups_equal_a_brute_force_grouping(documents):
    got = sorted(map(tuple, exact_copies(documents(ROWS)).collect()), key=repr)
    assert got == expected(ROWS)


def test_empty_table(documents):
    assert exact_copies(documents([]).where("false")).count() == 0


def test_one_row_of_each_group_stays_with_all_columns(documents):
    docs = documents(ROWS).selectExpr("*", "doc_id as keep_id", "'x' as path")
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == len({(t or "").translate(LOWER) for _, t in ROWS})
