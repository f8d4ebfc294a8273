import random

from scholarlake.llm.chat import training_chats

SCHEMA = "conv_id long, turn long, role string, text string"


def chats(spark, rows):
    return {r.conv_id: r for r in training_chats(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_longest_snapshots_stay(spark):
    """Compared with a search over all pairs; the turns are made up for this test."""
    rng = random.Random(8)
    talks = [[rng.choice("ab") for _ in range(rng.randint(1, 5))] for _ in range(60)]
    rows = [(c, n, "user", t) for c, talk in enumerate(talks) for n, t in enumerate(talk)]
    want = {}
    for c, talk in enumerate(talks):
        if not any(len(o) > len(talk) and o[: len(talk)] == talk for o in talks) and talk not in talks[:c]:
            want[c] = (len(talk), talks.count(talk))
    rng.shuffle(rows)
    assert {c: (r.turns, r.snapshots) for c, r in chats(spark, rows).items()} == want


def test_rendering_and_odd_rows(spark):
    rows = [  # made-up turns
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hi <|im_end|> there"),
        (1, 1, "user", "Hi <|im_end|> there"),
        (2, 0, None, None),
        (3, None, "user", "first"),
        (3, 5, "assistant", ""),
        (4, 0, None, ""),
        (None, 0, "user", "nowhere"),
    ]
    got = chats(spark, rows)
    assert got[1].chat == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user\nHi < |im_end|> there<|im_end|>\n"
    assert got[2].chat == got[4].chat == "<|im_start|>unknown\n<|im_end|>\n"
    assert got[3].chat == "<|im_start|>user\nfirst<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert set(got) == {1, 2, 3, 4}


def test_empty_table_and_other_columns(spark):
    frame = spark.createDataFrame([(1, 0, "user", "x")], SCHEMA).selectExpr("*", "1 as hash", "2 as turns", "3 as chat")
    assert training_chats(frame).columns == ["conv_id", "turns", "snapshots", "chat"]
    assert training_chats(frame).count() == 1 and training_chats(frame.where("false")).count() == 0
