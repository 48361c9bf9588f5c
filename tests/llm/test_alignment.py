"""Token alignment against a comparison of all token pairs; texts are made up for the test."""

import hashlib
import os
import random
from collections import Counter

import pytest

from netweave.llm.alignment import align_tokens, byte_alphabet

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def tokenizers():
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/{A}")
    a.encode_special_tokens = True
    return folder, a, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{B}")


def spans(tokens):
    at, out = 0, []
    for i, data in tokens:
        out.append((i, at, at + len(data)))
        at += len(data)
    return out


def by_all_pairs(texts, a, b):
    alphabet = byte_alphabet()

    def piece(i):
        p = b.id_to_piece(i)
        return bytes([int(p[3:-1], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode()

    found = []
    for text in texts:
        ta = [(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        tb = [(i, piece(i)) for i in b.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(d for _, d in ta) != whole or b"".join(d for _, d in tb) != whole:
            found.append(([], [], []))
            continue
        sa, sb = spans(ta), spans(tb)
        links = [(i, j) for i, s, e in sa for j, t, f in sb if s < f and t < e]
        cuts = sorted({e for *_, e in sa} & {e for *_, e in sb})
        groups, low = [], 0
        for cut in cuts:
            groups.append([",".join(str(i) for i, _, e in side if low < e <= cut) for side in (sa, sb)])
            low = cut
        found.append((links, groups, [len(sa), len(sb)]))
    counts = Counter(link for links, *_ in found for link in set(links))
    most = Counter()
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    return [
        (*(sizes or [0, 0]), len(groups), len(links), sum(counts[x] == most[x[0]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(map("|".join, groups)).encode()).hexdigest() if groups else "")
        for links, groups, sizes in found
    ]


def made_up_texts():
    rng = random.Random(4)
    parts = ["the", "Über", "naïve", "señor", "  ", "\n", " \n ", "\t", "don't", "12345", "$9.99", "東京都", "🙂", "<|endoftext|>", "</s>", "<0x41>", "▁", " ", "x" * 40, "straße", "　", "é", "ſ", "\x00", "a b", "...", "I'll"]
    made = ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 25))) for _ in range(150)]
    return [*made, *made[:3], None, "", " ", "\n", "a", "a ", " a", "▁x", "long words " * 300]


def test_same_figures_as_all_pairs(spark, tokenizers):
    folder, a, b = tokenizers
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id int, text string, row string")
    for limits in ({}, {"cell_pairs": 100}):
        got = align_tokens(docs.repartition(3), f"{folder}/{A}", f"{folder}/{B}", **limits).collect()
        assert [tuple(r)[1:] for r in sorted(got)] == by_all_pairs(texts, a, b)


def test_odd_tables(spark, tokenizers):
    folder = tokenizers[0]
    rows = [(None, "same text"), (None, "same text"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = align_tokens(docs, f"{folder}/{A}", f"{folder}/{B}").collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in got) == [(0, 2, 4), (0, 2, 4), (3, 0, 0)]
    assert align_tokens(docs.where("false"), f"{folder}/{A}", f"{folder}/{B}").count() == 0
