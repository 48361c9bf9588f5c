"""Toxicity scores from confirmed toxic texts and unlabelled ones.

A linear classifier is trained with the non-negative positive-unlabelled risk (Kiryo et
al., NeurIPS 2017).  Unlabelled text holds toxic documents too; given their share, the class
prior, the risk of calling them toxic can be taken out of the unlabelled risk, and
training turns back where that correction would make the remaining risk negative.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweave.llm.words import NON_ALPHANUMERIC, find_words, prefix_hashes, slices, text_parts

#: Besides whole words, their first so many bytes are features, for endings and compounds.
PREFIXES = (5, 7)


class Model(NamedTuple):
    """Weights of chosen features (sorted 32-bit hashes) and a constant."""

    features: np.ndarray
    weights: np.ndarray
    constant: float


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each feature occurrence."""
    words = find_words(data, offsets, NON_ALPHANUMERIC)
    kinds = [words.hashes, *(prefix_hashes(words, n) + np.uint64(n) for n in PREFIXES)]
    text = np.repeat(np.arange(len(offsets) - 1), words.counts())
    return np.tile(text, len(kinds)), (np.concatenate(kinds) >> np.uint64(32)).astype(np.uint32)


def train(texts: list[np.ndarray], toxic: np.ndarray, prior: float, features: int = 1000, steps: int = 400) -> Model:
    """Fits the classifier; ``texts`` are distinct feature hashes, not ``toxic`` means unlabelled."""
    count = []
    for group in (toxic, ~toxic):
        found = np.concatenate([t for t, g in zip(texts, group, strict=True) if g] + [np.zeros(0, np.uint32)])
        count.append(np.unique(found, return_counts=True))
    (names, positive), (others, unlabelled) = count
    if not len(names) or toxic.all():
        return Model(np.zeros(0, np.uint32), np.zeros(0), -10.0)
    at = np.minimum(np.searchsorted(others, names), len(others) - 1) if len(others) else np.zeros(len(names), int)
    in_both = others[at] == names if len(others) else np.zeros(len(names), bool)
    p = positive / toxic.sum()
    u = np.where(in_both, unlabelled[at] if len(others) else 0, 0) / (~toxic).sum()
    strength = (p - u) / np.sqrt((u * (1 - u) + 1e-3) / toxic.sum())
    strength[positive < 3] = 0
    chosen = np.sort(names[np.argsort(-strength, kind="stable")[:features]])
    x = np.zeros((len(texts), len(chosen)), np.float32)
    for row, t in zip(x, texts, strict=True):
        row[np.isin(chosen, t, assume_unique=True)] = 1
    xp, xu = x[toxic], x[~toxic]
    weights, constant = np.zeros(len(chosen)), -1.0
    mean, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)

    def loss_and_slope(rows: np.ndarray, sign: int) -> tuple[float, np.ndarray]:
        loss = 1 / (1 + np.exp(np.clip(sign * (rows @ weights + constant), -30, 30)))
        slope = -sign * loss * (1 - loss) / len(rows)
        return loss.mean(), np.append(rows.T @ slope, slope.sum())

    for step in range(1, steps + 1):
        _, hit = loss_and_slope(xp, 1)
        false_hit, false_slope = loss_and_slope(xp, -1)
        risk, slope = loss_and_slope(xu, -1)
        if risk - prior * false_hit >= 0:
            gradient = prior * hit + slope - prior * false_slope
        else:
            gradient = prior * false_slope - slope
        gradient[:-1] += 1e-5 * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        change = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights -= change[:-1]
        constant -= change[-1]
    return Model(chosen, weights, float(constant))


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, most_toxic: int = 2000, most_unlabelled: int = 6000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``doc_id, text``.

    ``labels`` holds ``doc_id, toxic``.  Labels of a fifth of the documents, by a checksum of
    their ids, are held out.  Of the others at most ``most_toxic`` toxic texts are learned from,
    beside at most ``most_unlabelled`` texts of any kind, both picked by a hash of their ids.
    The class prior is the share of toxic ones among the labels learned from.  Null is an empty
    text and gets the score of a text without any known feature; without toxic labels
    all scores are near 0.
    """
    seen = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~_held_out(F.col("doc_id")))
    by_id = seen.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = by_id.agg(F.avg("toxic")).first()[0] or 0.0
    shuffled = F.xxhash64("doc_id", F.lit(7))
    toxic = by_id.where("toxic = 1").select("doc_id", F.lit(True).alias("confirmed")).orderBy(shuffled, "doc_id").limit(most_toxic)
    any_kind = (
        docs.where(F.col("doc_id").isNotNull() & ~_held_out(F.col("doc_id")))
        .select("doc_id", F.lit(False).alias("confirmed"))
        .orderBy(shuffled, "doc_id")
        .limit(most_unlabelled)
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_parts(batch.column("text"))
            for lo, hi in slices(offsets):
                text, feature = _features(data, offsets[lo : hi + 1])
                found = [np.unique(feature[text == i]).tobytes() for i in range(hi - lo)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("confirmed").slice(lo, hi - lo), pa.array(found, pa.binary())], ["confirmed", "features"]
                )

    # Both samples are bounded, so their ids may be broadcast.
    chosen = docs.select("doc_id", "text").join(F.broadcast(toxic.unionByName(any_kind)), "doc_id")
    sample = chosen.select("confirmed", "text").mapInArrow(extract, "confirmed boolean, features binary").toArrow()
    texts = [np.frombuffer(v, np.uint32) for v in sample.column("features").to_pylist()]
    model = train(texts, np.array(sample.column("confirmed").to_pylist(), bool), prior)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.full(batch.num_rows, model.constant)
            data, offsets = text_parts(batch.column("text"))
            for lo, hi in slices(offsets) if len(model.features) else ():
                text, feature = _features(data, offsets[lo : hi + 1])
                at = np.minimum(np.searchsorted(model.features, feature), len(model.features) - 1)
                known = model.features[at] == feature
                pairs = np.unique(text[known] * len(model.features) + at[known])
                np.add.at(total, lo + pairs // len(model.features), model.weights[pairs % len(model.features)])
            scores = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    return docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        score, "doc_id bigint, held_out boolean, score double, predicted int"
    )
