import os
import random
from collections import Counter

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scholarlake.llm.token_alignment import align_tokens, byte_alphabet, stretches_of, tokenizer_paths

A_PATH, B_PATH = tokenizer_paths()
A, B = Tokenizer.from_file(A_PATH), SentencePieceProcessor(model_file=B_PATH)
A.encode_special_tokens = True
ALPHABET = byte_alphabet()


def b_bytes(i):
    piece = B.id_to_piece(i)
    return bytes([int(piece[3:-1], 16)]) if B.is_byte(i) else piece.replace("▁", " ").encode()


def plain_groups(text):
    """Groups of (a ids, b ids) and links of one text, encoded whole and walked byte by byte."""
    if not text:
        return [], []
    a = [(i, bytes(ALPHABET[c] for c in A.id_to_token(i))) for i in A.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, b_bytes(i)) for i in B.encode(text)]
    whole = f" {text}".encode()
    if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
        return [], []
    ends = []
    for tokens in (a, b):
        at, found = 0, {}
        for i, own in tokens:
            at += len(own)
            found[at] = i
        ends.append(found)
    groups, links, a_ids, b_ids = [], [], [], []
    for at in range(1, len(whole) + 1):
        if at in ends[0]:
            a_ids.append(ends[0][at])
        if at in ends[1]:
            b_ids.append(ends[1][at])
        if at in ends[0] and at in ends[1]:
            links.append((ends[0][at], ends[1][at]))
            groups.append((a_ids, b_ids))
            a_ids, b_ids = [], []
    return groups, links


def expected(rows):
    found = [(doc_id, *plain_groups(text)) for doc_id, text in rows]
    counts = Counter(link for *_, links in found for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    out = []
    for doc_id, groups, links in found:
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        sizes = [sum(len(g[side]) for g in groups) for side in (0, 1)]
        n_best = sum(counts[link] == most[link[1]] for link in links)
        out.append((doc_id, *sizes, len(groups), len(links), n_best, sum(counts[x] for x in links), written))
    return sorted(out, key=repr)


ROWS = [
    (1, "The quick brown foxes' tails aren't jumping."),
    (2, "  two  spaces   and\ta tab \n\n new line "),
    (3, None),
    (4, ""),
    (5, " "),
    (6, "a sign ▁ that the pieces use for spaces"),
    (7, "<|endoftext|> and <s> </s> <unk> are text here"),
    (8, "Überfällig naïve 漢字 हिन्दी 👩‍👩‍👧   no break  wide \x85 next \x1c sep"),
    (9, "x" * 30_000),
    (10, "word " * 20_000),
    (11, "nul \x00 and \x7f"),
    (None, "no id"),
    (1, "The quick brown foxes' tails aren't jumping."),
]


def aligned(docs):
    return sorted(map(tuple, align_tokens(docs, A_PATH, B_PATH).collect()), key=repr)


def test_alignment_equals_that_of_whole_texts(documents):
    docs = documents(ROWS).selectExpr("*", "1 as n_a", "2 as groups", "3 as link")
    assert aligned(docs) == expected(ROWS)


def test_random_texts(documents):
    rng = random.Random(5)
    signs = ["a", "B", "é", " ", "  ", "\n", "'s", "1", "!", ".", "　", "́", "the", "ing", "▁", "ß"]
    rows = [(i, "".join(rng.choices(signs, [9] * 14 + [0.1, 3], k=rng.randint(0, 60)))) for i in range(1500)]
    assert aligned(documents(rows)) == expected(rows)


def test_empty_table_and_one_without_tokens(documents):
    assert aligned(documents([])) == []
    assert aligned(documents([(1, None), (2, "▁")])) == [(1, *[0] * 6, ""), (2, *[0] * 6, "")]


def test_texts_are_cut_only_before_single_spaces_between_other_characters():
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    texts = [None, "", "ab cd  ef", " x y ", "é 漢 ß", "z", *[f"a {s} b{s} {s}c" for s in spaces]]
    found = stretches_of(pa.array(["cut off", *texts], pa.string())[1:]).to_pylist()
    assert found[:6] == [[], [], [" ab", " cd  ef"], ["  x", " y "], [" é", " 漢", " ß"], [" z"]]
    assert found[6:] == [[f" {t}"] for t in texts[6:]]


def test_tokenizer_folder_can_be_given():
    assert tokenizer_paths("x") == (os.path.join("x", "byte_bpe_50k.json"), os.path.join("x", "piece_bpe_32k.model"))
