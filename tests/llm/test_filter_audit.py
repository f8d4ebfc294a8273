import re
from itertools import permutations

from scholarlake.llm.filter_audit import audit_filters, document_failures

LONG = " ".join(f"w{i}" for i in range(210))
ROWS = [
    (1, LONG, "en"),
    (2, LONG, "en"),
    (3, LONG, "de"),
    (4, LONG + " 100%", "en"),
    (5, "same " * 300, "de"),
    (6, "same " * 300, "de"),
    (7, "SHOUT & SHOUT SHOUT SHOUT SHOUT", None),
    (8, None, "en"),
    (9, "", None),
    (10, "short\x0bbut good\x85text", "fr"),
    (11, LONG.upper(), "en"),
    (12, "\x1c ÄÖÜ", ""),
    (13, "x" * 100_000, "fr"),
]
LABELS = [(1, 1, 0), (2, 1, 0), (5, 0, 1), (6, 0, 1), (7, None, 1), (11, 1, None), (99, 1, 1)]


def failed(rows):
    """The filters that each document fails, by the plain definitions."""
    out = {}
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(i < doc_id and (t or "") == text for i, t, _ in rows),
        }
        out[doc_id] = {name for name, fails_it in fails.items() if fails_it}
    return out


def expected(rows, labels):
    fails = failed(rows)
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, mark in labels if mark == 1}
    orders = ["".join(p) for p in permutations("ABCDE")]
    out = []
    for part in {lang or "" for *_, lang in rows}:
        own = [i for i, _, lang in rows if (lang or "") == part]
        table, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in orders:
            left = list(own)
            for step, name in enumerate(order, 1):
                here = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                before = sum(name in fails[i] for i in own) - len(here)
                alone = sum(fails[i] == {name} for i in own)
                shapley[name] += len(here)
                lost = [len(good & set(here)), len(toxic & set(here))]
                table.append((part, order, step, len(left), len(here), before, alone, *lost))
        out += [(*row, shapley[row[1][row[2] - 1]]) for row in table]
    return sorted(out)


def test_report_equals_filtering_in_every_order(spark, documents):
    docs = documents(ROWS).selectExpr("*", "1 as part", "2 as digest", "3 as good", "4 as A")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = audit_filters(document_failures(docs, labels), list("ABCDE")).collect()
    assert sorted(map(tuple, got)) == expected(ROWS, LABELS)


def test_null_and_repeated_ids(spark, documents):
    """Of equal texts one passes, whatever their ids; repeated labels count once."""
    docs = documents([(None, LONG), (None, LONG), (1, LONG), (1, LONG)])
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    report = audit_filters(document_failures(docs, labels), list("ABCDE"))
    row = report.where("filter_order = 'EABCD' and step = 1").first()
    assert (row.kept, row.removed, row.good_lost, row.toxic_lost) == (1, 3, 1, 1)


def test_empty_tables(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(document_failures(documents([]), labels), list("ABCDE")).count() == 0


def test_fewer_filters_and_nulls(spark):
    rows = spark.createDataFrame(
        [("x", True, None, 5, 1, None), (None, True, True, 2, 0, 1)],
        "part string, P boolean, Q boolean, documents long, good long, toxic long",
    )
    got = sorted(map(tuple, audit_filters(rows, ["P", "Q"]).collect()))
    assert got[:2] == [("", "PQ", 1, 0, 2, 0, 0, 0, 1, 2), ("", "PQ", 2, 0, 0, 2, 0, 0, 0, 2)]
    assert got[6] == ("x", "QP", 1, 5, 0, 0, 0, 0, 0, 0)
