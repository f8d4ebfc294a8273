import random
import re

import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scholarlake.llm import simhash
from scholarlake.operators.components import connected_components
from scholarlake.llm.simhash import close_links, drop_near_copies, fingerprint, near_copies


def slow_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, near):
    """Smallest member reachable from each value, by comparing all pairs."""
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if near(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@settings(deadline=None, max_examples=200)
@given(st.text(alphabet="ab é\t\n\x1c\x85Ä", max_size=60))
def test_fingerprint_equals_the_plain_definition(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    assert fingerprint(lower.encode()) == slow_fingerprint(text)


def test_links_connect_what_brute_force_connects(spark, monkeypatch):
    rng = random.Random(5)
    prints = set()
    for _ in range(12):
        center = rng.getrandbits(64)
        for _ in range(14):
            one = center
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                one ^= 1 << bit
            prints.add(one)
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    want = components(signed, lambda a, b: (a ^ b).bit_count() <= 3 if a * b >= 0 else ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    got = {r.node: r.component for r in connected_components(close_links(frame)).collect()}
    assert {p: got.get(p, p) for p in signed} == want


def test_crowded_keys_are_split_without_losing_links():
    import numpy as np

    rng = random.Random(7)
    base = rng.getrandbits(64)
    prints = {base}
    while len(prints) < 900:  # all differ in the low half only
        one = rng.choice(sorted(prints)[:40])
        for bit in rng.sample(range(32), rng.randint(1, 5)):
            one ^= 1 << bit
        prints.add(one)
    values = np.array(sorted(prints), np.uint64)
    parent = list(range(len(values)))
    simhash._link(values, np.arange(len(values)), 0, 32, parent)
    got = [simhash._root(parent, x) for x in range(len(values))]
    plain = list(range(len(values)))
    for a in range(len(values)):
        for b in np.flatnonzero(np.bitwise_count(values ^ values[a]) <= 3).tolist():
            simhash._join(plain, a, b)
    assert got == [simhash._root(plain, x) for x in range(len(values))]


def test_groups_of_documents(documents):
    words = [f"word{i}" for i in range(400)]
    long = " ".join(words)
    rows = [
        (5, long),
        (3, long.upper()),
        (9, long.replace("word77 ", "other ")),
        (4, " ".join(reversed(words))),
        (7, None),
        (6, " \t\n"),
        (None, ""),
        (8, "two words"),
        (8, "two words"),
        (10, "TWO  words"),
    ]
    docs = documents(rows).withColumn("fingerprint", F.lit("x")).withColumn("key", F.lit(1))
    got = near_copies(docs).collect()
    prints = {i: slow_fingerprint(t) for i, t in rows}
    assert {(r.doc_id, r.fingerprint) for r in got} == {(i, f"{p:016x}") for i, p in prints.items()}
    ids = [i for i in prints if i is not None]
    want = components(ids, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in got} == {**want, None: want[7]}
    assert len(got) == len(rows)
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(want.values()))


def test_empty_table(documents):
    assert near_copies(documents([])).count() == 0
