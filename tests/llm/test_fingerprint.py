import hashlib
import random

import pytest
from pyspark.sql import functions as F

from scholarlake.llm import fingerprint as fp


def expected(rows):
    """doc_id -> digest of the edited text, from sorted neighbours."""
    ordered = sorted((i, t or "") for i, t in rows if i is not None)
    out = []
    for at, (i, text) in enumerate(ordered):
        following = ordered[(at + 1) % len(ordered)][1]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        out.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("rows_per_block", [3, 1024])
def test_edited_texts_take_the_start_of_the_next_document(documents, monkeypatch, rows_per_block):
    monkeypatch.setattr(fp, "ROWS_PER_BLOCK", rows_per_block)
    rows = [(7 * i % 41, f"tëxt {i} " * (i % 9)) for i in range(41)] + [(90, None), (95, "a"), (95, "b")]
    got = fp.document_fingerprints(documents(rows).withColumn("at", F.lit(1))).collect()
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256) for r in got) == expected(rows)


def hashes(spark, *texts):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r[0] for r in frame.orderBy("i").select(fp.multiset_hash(F.col("text"))).collect()]


def test_order_of_paragraphs_does_not_matter_but_their_number_does(spark):
    a, b, c, d = hashes(spark, "one line\nother\nother", "other\none line\nother", "one line\nother", "other one line")
    assert a == b and a != c and c != d


def test_adding_and_removing_paragraphs(spark):
    frame = spark.createDataFrame([("one two three\nfour", "five\nsix seven")], "a string, b string")
    a, b = fp.multiset_hash(F.col("a")), fp.multiset_hash(F.col("b"))
    whole = fp.multiset_hash(F.concat("a", F.lit("\n"), "b"))
    row = frame.select(fp.combine(a, b) == whole, fp.combine(whole, b, -1) == a).first()
    assert tuple(row) == (True, True)


def test_likeness_follows_the_shared_text(documents):
    texts = [" ".join(f"w{i}x{j}" for j in range(600)) for i in range(6)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(10, ""), (11, None)]
    got = {r.doc_id: r for r in fp.document_fingerprints(documents(rows)).collect()}
    for i in range(5):
        assert 0.3 < got[i].near_edited < 0.7 and got[i].near_next < 0.3
    assert got[10].near_next == 1.0 and got[10].fingerprint == got[11].fingerprint


def test_rows_without_id_and_empty_table(documents):
    got = fp.document_fingerprints(documents([(None, "abcd"), (None, None)])).collect()
    assert sorted(r.edited_sha256 for r in got) == sorted(hashlib.sha256(t).hexdigest() for t in (b"ab", b""))
    assert fp.document_fingerprints(documents([])).count() == 0


def test_one_word_put_in_leaves_a_line_alike(spark):
    words = "".join(random.Random(1).choices("abcdefgh     ", k=4000)).split()
    line = " ".join(words)
    texts = [(line, f"new {line}"), (line, " ".join([*words[:9], "new", *words[9:]])), ("x " * 50_000, "x " * 50_001)]
    frame = spark.createDataFrame(texts, "a string, b string")
    hashes = frame.select(fp.multiset_hash(F.col("a")).alias("a"), fp.multiset_hash(F.col("b")).alias("b"))
    first, second, _ = [r[0] for r in hashes.select(fp.likeness(F.col("a"), F.col("b"))).collect()]
    assert 0.97 < first < 1 and 0.97 < second < 1
