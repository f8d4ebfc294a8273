import random

import corpus_pipeline


def test_stages_leave_clean_documents(spark, documents, tmp_path):
    rng = random.Random(5)

    def text(n):  # invented words, made up for the test
        return " ".join("".join(rng.choices(["ba", "lo", "mi", "ter", "su"], k=3)) for _ in range(n))

    rows = [(i, text(3000 if i == 1 else 120), "aa") for i in range(40)]
    passage = text(60)
    copied = [(100, rows[0][1].upper(), "aa"), (101, rows[1][1] + " more", "aa"), (102, "12 34 ...", "aa"), (103, None, "aa")]
    shared = [(110, text(80) + " " + passage, "aa"), (111, text(80) + " " + passage, "aa")]
    documents(rows + copied + shared).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        found.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = {r.doc_id: r for r in docs.collect()}
    clean = set(range(2, 40))
    assert all(clean <= set(ids) for ids in left.values())
    assert not {102, 103} & set(left["language"])
    assert len({0, 100} & set(left["exact_dedup"])) == 1 and len({1, 101} & set(left["near_dedup"])) == 1
    assert passage in left["repeated_text"][110].text and passage not in left["repeated_text"][111].text
    assert all(r.n_chars == len(r.text) for r in left["repeated_text"].values())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(left["repeated_text"])
