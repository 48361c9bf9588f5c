"""Packing: tokens against the tokenizer itself, places against every limit."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from netweave.llm.packing import best_fit, pack, token_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts():
    """Texts invented for this test, with scripts, joins and special-token strings that split oddly."""
    rng = random.Random(3)
    parts = ["a", "The", "it's", "don't", "'", "1", "é", "é", "́", "\xa0", " ", "\n", "<|endoftext|>", "<|", "中文", "Σ", "\x00", "😀", ".", "--", "'S"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    return [*texts, None, "", " ", "word, " * 3000, "one two. " * 400]


def test_pieces_and_places(spark):
    rows = [(i if i % 50 else None, t, i) for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length int")
    found = pack(token_pieces(docs, PATH, 256), 256, table=100).collect()
    tokenizer = Tokenizer.from_file(PATH)
    wanted = []
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for k, at in enumerate(range(0, len(ids), 256)):
            part = np.array(ids[at : at + 256], "<u4")
            wanted.append((doc_id or -1, k, at, len(part), zlib.crc32(part.tobytes())))
    assert sorted((r[0] or -1, *r[1:5]) for r in found) == sorted(wanted)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256


@pytest.mark.parametrize("limits", [(2048, 2048, 2048**2), (2048, 6, 2048**2), (2048, 2048, 2_500_000)])
def test_every_limit_holds(limits):
    lengths = np.random.default_rng(1).integers(1, 1500, 3000)
    sequence, offset = best_fit(lengths, *limits, (1.0, 0.05, 0.05))
    for size, limit in zip((lengths, np.ones_like(lengths), lengths**2), limits, strict=True):
        assert np.bincount(sequence, size).max() <= limit
    if limits[1:] == (2048, 2048**2):
        assert sequence.max() + 1 <= 1.01 * np.ceil(lengths.sum() / 2048)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack(token_pieces(docs, PATH)).count() == 0
