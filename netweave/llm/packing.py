"""Packs tokenised documents into training sequences, by vector best fit.

A sequence has room for so many tokens, so many documents and so much attention cost
(the sum of squared lengths, which is what attention within documents costs).  Pieces
are placed longest first, each into the open sequence that has room for it in every
respect and whose weighted residual capacity has the smallest norm afterwards.

Pieces are dealt at random to tables of bounded size that are packed side by side.  A
table of thousands of pieces leaves only its last few sequences partly filled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netweave.llm.groups import in_groups
from netweave.llm.storage import saved
from netweave.llm.tokens import WordTokenizer

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Cuts the tokens of each document, and the ``end_id`` after them, into pieces that fit a sequence.

    Columns ``doc_id, piece, start, length, ids_crc32``: the piece's number, the tokens
    before it, its own tokens and their CRC-32 as little-endian 32-bit numbers.  An empty
    or null text is one piece that holds only ``end_id``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(tokenizer)
        for batch in batches:
            rows, piece, start, length, crc = [], [], [], [], []
            for lo, ids, begin in encoder.encode(batch.column("text")):
                for i in range(len(begin) - 1):
                    own = np.append(ids[begin[i] : begin[i + 1]], end_id).astype("<u4")
                    for k, at in enumerate(range(0, len(own), capacity)):
                        part = own[at : at + capacity]
                        rows.append(lo + i)
                        piece.append(k)
                        start.append(at)
                        length.append(len(part))
                        crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(piece, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (start, length, crc)),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def best_fit(
    lengths: np.ndarray, capacity: int, documents: int, attention: int, weights: tuple[float, float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, numbered from 0, and the piece's place in it."""
    limits = np.array([capacity, documents, attention], float)
    scale = np.array(weights) / limits
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room = np.zeros((1024, 3))  # what the open sequences have left
    name = np.zeros(1024, np.int64)
    opened = made = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = np.array([lengths[i], 1, float(lengths[i]) ** 2])
        left = room[:opened] - size
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if len(fits):
            norm = np.square(left[fits] * scale).sum(axis=1)
            k = fits[np.argmin(norm)]
            room[k] = left[k]
        else:
            if opened == len(room):
                room, name = np.concatenate((room, np.zeros_like(room))), np.concatenate((name, np.zeros_like(name)))
            k = opened
            room[k], name[k] = limits - size, made
            opened, made = opened + 1, made + 1
        sequence[i] = name[k]
        offset[i] = capacity - room[k, 0] - lengths[i]
        if room[k].min() < 1:  # full: the last open one takes its place
            opened -= 1
            room[k], name[k] = room[opened], name[opened]
    return sequence, offset


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    documents: int | None = None,
    attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05),
    table: int = 20_000,
) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``capacity``.

    ``documents`` and ``attention`` bound the pieces and the attention cost of a sequence
    and must admit the largest piece; left out, only the token capacity binds.
    ``weights`` say how much the norm of a residual counts tokens, documents and
    attention.  ``table`` is the number of pieces packed together in a task.
    """
    pieces = saved(pieces, "pieces")
    tables = max(1, -(-pieces.count() // table))
    limits = capacity, documents or capacity, attention or capacity**2

    def run(group: pa.Table) -> Iterator[pa.RecordBatch]:
        sequence, offset = best_fit(group.column("length").to_numpy(), *limits, weights)
        sequence += group.column("dealt")[0].as_py() << 32
        group = group.drop_columns(["dealt"])
        group = group.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from group.to_batches()

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(tables))
    return in_groups(
        pieces.withColumn("dealt", dealt), ["dealt"], run, f"{names}, sequence_id bigint, offset bigint"
    )
