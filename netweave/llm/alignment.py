"""How the tokens of two tokenizers cover the same text.

Both token sequences of a text cut the same bytes.  Every token points to the token
farthest right that it overlaps; following these pointers, doubled until nothing changes,
leads each token to the last one of its group.  Groups end where tokens of both
sequences end together.

No token of either tokenizer reaches over a place where a visible character is followed by
a space (:class:`TokenAligner` checks the vocabularies), so texts are cut there, and each
distinct piece is encoded and aligned once.  Corpus-wide counts of token pairs meet the
documents' pairs in cells of bounded size, dealt by first token and by document.
"""

from __future__ import annotations

import functools
import hashlib
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netweave.llm.groups import in_groups
from netweave.llm.storage import saved
from netweave.llm.words import piece_hashes, slices, text_parts

BUCKETS = 16
#: Pieces that a task remembers before it starts afresh.
REMEMBERED = 300_000
DIGITS = 6

COVER = (
    "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "bucket int, pairs bigint, docs binary, sizes binary, codes binary, times binary"
)


def byte_alphabet() -> dict[str, int]:
    """The visible character by which byte-level vocabularies write each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def farthest_right(ends: np.ndarray, other: np.ndarray, ties_to_other: bool) -> tuple[np.ndarray, np.ndarray]:
    """For tokens with these ``ends``, the ``other`` token over their last byte, and whether it reaches farther."""
    over = np.searchsorted(other, ends)
    return over, other[over] >= ends if ties_to_other else other[over] > ends


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token, the number of its group's last token; tokens of B count on from those of A.

    Both sequences cut the same bytes, given by where their tokens end.  Of two tokens that
    end together, B's counts as farther right.
    """
    n = len(a_ends)
    over_a, moves_a = farthest_right(a_ends, b_ends, True)
    over_b, moves_b = farthest_right(b_ends, a_ends, False)
    points = np.concatenate((np.where(moves_a, n + over_a, np.arange(n)), np.where(moves_b, over_b, n + np.arange(len(b_ends)))))
    while not np.array_equal(further := points[points], points):
        points = further
    return points[:n], points[n:]


@functools.cache
def _aligner(byte_level: str, pieces: str) -> TokenAligner:
    """One aligner for all tasks of a worker process, with the pieces that it knows."""
    return TokenAligner(byte_level, pieces)


def _spread(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions ``begin[i] .. begin[i] + sizes[i] - 1`` for all ``i``, one after another."""
    stop = np.cumsum(sizes)
    return np.arange(stop[-1] if len(stop) else 0) + np.repeat(begin - (stop - sizes), sizes)


def _begins(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)


class Ragged:
    """Arrays of different lengths, one after another; grows by whole batches."""

    def __init__(self, kind: type):
        self.flat, self.begin, self._count = np.zeros(1 << 16, kind), np.zeros(1 << 16, np.int64), 0

    def extend(self, flat: np.ndarray, sizes: np.ndarray) -> None:
        end, n = self.begin[self._count], self._count
        while end + len(flat) > len(self.flat):
            self.flat = np.concatenate((self.flat, np.zeros_like(self.flat)))
        while n + len(sizes) + 1 > len(self.begin):
            self.begin = np.concatenate((self.begin, np.zeros_like(self.begin)))
        self.flat[end : end + len(flat)] = flat
        self.begin[n + 1 : n + 1 + len(sizes)] = end + np.cumsum(sizes)
        self._count = n + len(sizes)

    def sizes(self, places: np.ndarray) -> np.ndarray:
        return self.begin[places + 1] - self.begin[places]

    def take(self, places: np.ndarray) -> np.ndarray:
        return self.flat[_spread(self.begin[places], self.sizes(places))]


class Vocabulary:
    """The bytes of each token, and its number as decimal digits."""

    def __init__(self, tokens: list[bytes]):
        self.count = len(tokens)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.begin = _begins(self.sizes)
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        numbers = np.char.zfill(np.arange(len(tokens)).astype(f"S{DIGITS}"), DIGITS)
        self.digits = numbers.view(np.uint8).reshape(-1, DIGITS)
        self.width = np.char.str_len(np.arange(len(tokens)).astype(f"S{DIGITS}"))

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.data[_spread(self.begin[ids], self.sizes[ids])]


def _spells(vocabulary: Vocabulary, counts: np.ndarray, ids: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which pieces of ``text`` their tokens spell exactly, byte for byte."""
    ends = _begins(vocabulary.sizes[ids])[_begins(counts)]
    same = np.diff(ends) == sizes
    spelled = vocabulary.spell(ids[np.repeat(same, counts)])
    wrong = spelled != text[np.repeat(same, sizes)]
    same[np.repeat(np.flatnonzero(same), sizes[same])[wrong]] = False
    return same


class TokenAligner:
    """Tokens A of a byte-level vocabulary file and tokens B of a sentencepiece model, for pieces of text."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a Spark task has one core
        import sentencepiece
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_level)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        alphabet = byte_alphabet()
        spelled = [self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size())]
        self.a = Vocabulary([bytes(alphabet[c] for c in t) if all(c in alphabet for c in t) else b"" for t in spelled])
        self.b = Vocabulary([self._piece(i) for i in range(self._b.get_piece_size())])
        for v in (self.a, self.b):
            inner = np.ones(len(v.data), bool)
            inner[v.begin[:-1][v.sizes > 0]] = False
            if (inner & _word_ends(v.data)).any():
                raise ValueError("a token reaches over the end of a word, so texts cannot be cut there")
        self._forget()

    def _piece(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        if self._b.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        return b"" if self._b.is_control(i) or self._b.is_unknown(i) else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        self._place: dict[int, int] = {}
        self.whole = np.zeros(0, bool)
        self.counts = np.zeros((0, 3), np.int64)
        self.groups, self.links = Ragged(np.uint8), Ragged(np.int64)

    def _learn(self, hashes: list[int], pieces: list[str]) -> None:
        """Encode and align new pieces, each of which begins with a space."""
        encoded = [p.encode() for p in pieces]
        text, sizes = np.frombuffer(b"".join(encoded), np.uint8), np.array([len(p) for p in encoded], np.int64)
        tokens = [e.ids for e in self._a.encode_batch_fast(pieces, add_special_tokens=False)]
        others = self._b.encode([p[1:] for p in pieces], num_threads=1)
        coded, whole = [], np.ones(len(pieces), bool)
        for vocabulary, lists in ((self.a, tokens), (self.b, others)):
            counts = np.array([len(x) for x in lists], np.int64)
            ids = np.fromiter((i for x in lists for i in x), np.int64, counts.sum())
            coded.append((vocabulary, counts, ids))
            whole &= _spells(vocabulary, counts, ids, text, sizes)
        self._align(len(pieces), *((v, np.where(whole, c, 0), ids[np.repeat(whole, c)]) for v, c, ids in coded))
        self.whole = np.concatenate((self.whole, whole))
        self._place.update(zip(hashes, range(len(self._place), len(self._place) + len(hashes)), strict=True))

    def _align(self, n: int, a: tuple, b: tuple) -> None:
        (va, counts_a, ids_a), (vb, counts_b, ids_b) = a, b
        ends_a, ends_b = np.cumsum(va.sizes[ids_a]), np.cumsum(vb.sizes[ids_b])
        last_a, last_b = group_ends(ends_a, ends_b)
        labels, group = np.unique(np.concatenate((last_a, last_b)), return_inverse=True)
        place = np.concatenate((ends_a, ends_b))[labels]
        rank = np.argsort(np.argsort(place))[group]
        group_a, group_b = rank[: len(ids_a)], rank[len(ids_a) :]
        owner_a, owner_b = np.repeat(np.arange(n), counts_a), np.repeat(np.arange(n), counts_b)

        # Between two neighbouring token ends exactly one token of A overlaps one of B.
        cuts = np.union1d(ends_a, ends_b)
        over_a = np.searchsorted(ends_a, cuts)
        links = ids_a[over_a] * vb.count + ids_b[np.searchsorted(ends_b, cuts)]
        self.links.extend(links, np.bincount(owner_a[over_a], minlength=n))

        groups = np.bincount(owner_a[np.unique(group_a, return_index=True)[1]], minlength=n) if len(ids_a) else np.zeros(n, np.int64)
        self.counts = np.concatenate((self.counts, np.stack((counts_a, counts_b, groups), axis=1)))

        # A group is written as its A numbers, a bar, its B numbers and a semicolon.
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        side = np.concatenate((2 * group_a, 2 * group_b + 1))[order]
        closes = np.append(side[1:] != side[:-1], True)[: len(side)]
        sign = np.where(closes, np.where(side % 2 == 0, ord("|"), ord(";")), ord(","))
        digits = np.concatenate((va.digits[ids_a], vb.digits[ids_b]))[order]
        width = np.concatenate((va.width[ids_a], vb.width[ids_b]))[order]
        written = np.concatenate((digits, sign[:, None].astype(np.uint8)), axis=1)
        shown = np.arange(DIGITS + 1) >= DIGITS - width[:, None]
        owner = np.concatenate((owner_a, owner_b))[order]
        self.groups.extend(written[shown], np.bincount(owner, width + 1, minlength=n).astype(np.int64))

    def places(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of some texts, as numbers of known pieces, and where each text's begin."""
        if len(self._place) > REMEMBERED:
            self._forget()
        spaced, at = _with_spaces(data, offsets)
        cut = _cuts(spaced, at)
        hashes = piece_hashes(spaced, cut)
        distinct, first, codes = np.unique(hashes, return_index=True, return_inverse=True)
        names = distinct.tolist()
        new = [i for i, h in enumerate(names) if h not in self._place]
        if new:
            raw, ends = spaced.tobytes(), np.append(cut[1:], len(spaced))
            rows = first[new]
            found = [raw[a:b].decode() for a, b in zip(cut[rows].tolist(), ends[rows].tolist(), strict=True)]
            self._learn([names[i] for i in new], found)
        place = np.fromiter((self._place[h] for h in names), np.int64, len(names))
        return place[codes], np.searchsorted(cut, at)


def _with_spaces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts that are not empty, each after a space; where texts begin, and the end."""
    sizes = np.diff(offsets)
    filled = sizes > 0
    at = _begins(sizes + filled)
    out = np.full(at[-1], 0x20, np.uint8)
    own = np.ones(at[-1], bool)
    own[at[:-1][filled]] = False
    out[own] = data[offsets[0] : offsets[-1]]
    return out, at


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Spaces that follow a visible character, of ASCII or of two bytes from U+00C0 on."""
    before = np.concatenate(([0], data[:-1]))
    lead = np.concatenate(([0, 0], data[:-2]))[: len(data)]
    return (data == 0x20) & (((before > 0x20) & (before < 0x7F)) | ((before >= 0x80) & (lead >= 0xC3) & (lead <= 0xDF)))


def _cuts(spaced: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where pieces begin: at each text and at the end of each word, unless only one space follows."""
    begins = _word_ends(spaced)
    begins[at[1:][np.diff(at) > 0] - 1] = False
    begins[at[:-1][np.diff(at) > 0]] = True
    return np.flatnonzero(begins)


def _cover(aligner: TokenAligner, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Each text's figures, then its distinct token pairs, together with those of its neighbours."""
    data, offsets = text_parts(batch.column("text"))
    rows, names = batch.column("row").to_numpy(), batch.column("doc_id")
    for lo, hi in slices(offsets):
        places, first = aligner.places(data, offsets[lo : hi + 1])
        broken = _begins(~aligner.whole[places])[first]
        sound = np.diff(broken) == 0
        places = places[np.repeat(sound, np.diff(first))]
        first = _begins(np.diff(first) * sound)
        counts = np.stack([np.diff(_begins(aligner.counts[places, i])[first]) for i in range(3)])
        links = np.diff(_begins(aligner.links.sizes(places))[first])
        written, at = aligner.groups.take(places).tobytes(), _begins(aligner.groups.sizes(places))[first].tolist()
        digests = [hashlib.sha256(written[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(at, at[1:])]
        yield _rows(hi - lo, row=rows[lo:hi], doc_id=names.slice(lo, hi - lo), n_a=counts[0], n_b=counts[1], n_groups=counts[2], n_links=links, groups_sha256=digests)

        codes = aligner.links.take(places)
        doc = np.repeat(np.arange(hi - lo), links)
        span, cells = aligner.a.count * aligner.b.count, hi - lo
        pairs, times = np.unique((codes // aligner.b.count % BUCKETS * cells + doc) * span + codes, return_counts=True)
        cell, codes = pairs // span, (pairs % span).astype(np.uint32)
        for bucket in range(BUCKETS):
            a, b = np.searchsorted(cell, [bucket * cells, (bucket + 1) * cells])
            if b > a:
                here, sizes = np.unique(cell[a:b] - bucket * cells, return_counts=True)
                packed = rows[lo:hi][here], sizes.astype(np.uint32), codes[a:b], times[a:b].astype(np.uint32)
                docs, sizes, found, seen = ([x.tobytes()] for x in packed)
                yield _rows(1, bucket=[bucket], pairs=[b - a], docs=docs, sizes=sizes, codes=found, times=seen)


def _rows(n: int, **columns) -> pa.RecordBatch:
    """A batch of :data:`COVER` with nulls in the columns that are not given."""
    kinds = {"string": pa.string(), "int": pa.int32(), "binary": pa.binary(), "bigint": pa.int64()}
    fields = [c.split() for c in COVER.split(", ")]
    arrays = [columns[c] if isinstance(columns.get(c), pa.Array) else pa.array(columns.get(c, [None] * n), kinds[k]) for c, k in fields]
    return pa.RecordBatch.from_arrays(arrays, [c for c, _ in fields])


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(v, kind) for v in column.to_pylist() if v)])


def _pair_counts(covered: DataFrame, kinds: int) -> DataFrame:
    """``bucket, code, documents, best``: how many documents link each pair, and whether its A token links none more often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in [*batches, None]:
            if batch is not None:
                held.append(_unpacked(batch.column("codes"), np.uint32))
                size += len(held[-1])
            if held and (batch is None or size > 1 << 23):
                codes, documents = np.unique(np.concatenate(held), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(documents)], ["code", "documents"])
                held, size = [], 0

    counts = covered.select("codes").mapInArrow(run, "code bigint, documents bigint")
    counts = saved(counts.groupBy("code").agg(F.sum("documents").alias("documents")), "pairs")
    first = F.floor(F.col("code") / kinds).alias("a")
    most = counts.groupBy(first).agg(F.max("documents").alias("most"))
    return counts.withColumn("a", F.floor(F.col("code") / kinds)).join(most, "a").select(
        (F.col("a") % BUCKETS).cast("int").alias("bucket"), "code", "documents", (F.col("documents") == F.col("most")).alias("best")
    )


def _sum_up(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Per document of a cell: its links whose pair is its A token's most frequent, and the sum of all links' counts."""
    known = np.isfinite(table.column("code").to_numpy().astype(float))
    counts = table.filter(pa.array(known))
    codes, documents, best = (counts.column(c).to_numpy() for c in ("code", "documents", "best"))
    order = np.argsort(codes)
    for part in table.filter(pa.array(~known)).to_batches(max_chunksize=64):
        held = pa.Table.from_batches([part])
        at = order[np.searchsorted(codes, _unpacked(held.column("codes"), np.uint32), sorter=order)]
        times = _unpacked(held.column("times"), np.uint32).astype(np.int64)
        begin = _begins(_unpacked(held.column("sizes"), np.uint32))
        sums = [np.diff(_begins(times * v[at])[begin]) for v in (best.astype(np.int64), documents.astype(np.int64))]
        rows = _unpacked(held.column("docs"), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, sums)], ["row", "n_best", "count_sum"])


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, cell_pairs: int = 8_000_000) -> DataFrame:
    """How the tokens of both tokenizers cover each text of ``doc_id, text``, one row per row.

    A is the byte-level vocabulary of the file ``byte_level``, applied to a space and the text;
    B is the sentencepiece model ``pieces``, which adds the space itself.  Special tokens are not
    added, and their strings are plain text.  Columns:

    * ``n_a``, ``n_b``: tokens; ``n_groups``: groups, cut where tokens of A and B end together;
    * ``n_links``: pairs of an A and a B token whose bytes overlap;
    * ``n_best``: links of token numbers that no other B number outdoes for this A number in the
      number of documents that link them; ``count_sum``: these numbers of documents, over all links;
    * ``groups_sha256``: digest of the groups' token numbers, as ``a1,a2|b1;a3|b2,b3``.

    A text that is null, empty or not spelled exactly by both tokenizers has no tokens: zeros
    and an empty digest.  Repeated rows count as documents of their own, other columns are ignored, and
    an empty table gives an empty result.  ``cell_pairs`` bounds the pairs that a task takes together.
    """
    kinds = TokenAligner(byte_level, pieces).b.count

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        for batch in batches:
            yield from _cover(aligner, batch)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    covered = saved(numbered.mapInArrow(run, COVER), "covered")
    pairs = covered.where("bucket is not null")
    parts = max(1, math.ceil((pairs.agg(F.sum("pairs")).first()[0] or 0) / BUCKETS / cell_pairs))
    counts = _pair_counts(pairs, kinds).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = pairs.select("bucket", F.pmod(F.xxhash64("docs"), F.lit(parts)).cast("int").alias("part"), "docs", "sizes", "codes", "times")
    sums = in_groups(
        counts.unionByName(dealt, allowMissingColumns=True), ["bucket", "part"], _sum_up, "row bigint, n_best bigint, count_sum bigint"
    )
    per_row = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    none = F.lit(0).cast("bigint")
    return covered.where("bucket is null").join(per_row, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256",
    )
