"""Quality rules for documents, in DataFrame functions only.

Besides fixed limits on length and repetition, a document is held against its
language: the mix of character classes it uses, and how often it uses the common words
of each known language.  Both histograms are compared with the average of all documents of
the language by Jensen-Shannon distance, and only for texts long enough to have a
meaningful histogram.  How far is too far follows from the distances that are usual in the
language, for each histogram by itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweave.llm.columns import passing_on
from netweave.llm.storage import saved

SPACE = r" \t-\r"

#: Frequent function words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "on", "for", "with", "was", "by", "are", "at"],
    "de": ["der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "des", "auf", "für", "nicht", "ein", "sich"],
    "fr": ["le", "la", "les", "et", "des", "du", "un", "une", "que", "est", "dans", "pour", "pas", "qui", "sur"],
    "es": ["el", "los", "las", "y", "en", "que", "un", "una", "del", "por", "con", "no", "para", "su", "al"],
}

#: Character classes of the histogram; other characters of words form one more class.
CHARACTER_CLASSES = {
    "vowels": "[aeiou]",
    "consonants": "[b-df-hj-np-tv-z]",
    "capitals": "[A-Z]",
    "digits": "[0-9]",
}

_WINDOW = 5


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words`` from ``words``: words inside windows of five that occur again.

    Each step is a column of its own, which later steps read by position.
    """
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    windows = F.transform(
        F.slice("hashes", F.lit(1), F.greatest(F.lit(0), F.size("hashes") - _WINDOW + 1)),
        lambda h, i: F.xxhash64(h, *[F.get("hashes", i + k) for k in range(1, _WINDOW)]),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    in_order = F.when(
        repeats, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    )
    again = F.filter(
        "in_order",
        lambda x, k: (F.get("in_order", k - 1)["h"] == x["h"]).eqNullSafe(True)
        | (F.get("in_order", k + 1)["h"] == x["h"]).eqNullSafe(True),
    )
    covered = F.transform(
        "places", lambda p, k: F.least(F.lit(_WINDOW), F.coalesce(F.get("places", k + 1) - p, F.lit(_WINDOW)))
    )
    return (
        docs.withColumn("hashes", hashes)
        .withColumn("windows", windows)
        .withColumn("in_order", in_order)
        .withColumn("places", F.array_sort(F.transform(again, lambda x: x["i"])))
        .withColumn(
            "n_repeat_words",
            F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("bigint"),
        )
        .drop("hashes", "windows", "in_order", "places")
    )


def _is_one_of(words: list[str]):
    return lambda word: word.isin(words)


def quality_features(docs: DataFrame) -> DataFrame:
    """``doc_id, lang`` and the counts that the rules look at, for each row of ``doc_id, text, lang``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", "lang", text.alias("text"), F.xxhash64("text").alias("text_hash")).withColumn(
        "words", F.array_remove(F.split("text", f"[{SPACE}]+"), "")
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    counted = _repeated_words(split).withColumn("lines", lines)
    every = sorted({w for words in COMMON_WORDS.values() for w in words})
    counted = counted.select(
        "doc_id",
        "lang",
        "text_hash",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        F.filter("words", _is_one_of(every)).alias("common"),
        *[F.regexp_count("text", F.lit(p)).alias(name) for name, p in CHARACTER_CLASSES.items()],
    )
    of_language = [
        F.size(F.filter("common", _is_one_of(words))).alias(f"common_{name}")
        for name, words in COMMON_WORDS.items()
    ]
    return counted.select("*", *of_language).drop("common")


def _shares(names: list[str], total: str) -> list[Column]:
    """Each class's share of ``total``, and what is left."""
    whole = F.greatest(F.col(total), F.lit(1)).cast("double")
    shares = [F.col(n) / whole for n in names]
    return [*shares, F.greatest(F.lit(0.0), F.lit(1.0) - reduce(lambda a, b: a + b, shares))]


def jensen_shannon(p: list[Column], q: list[Column]) -> Column:
    """Distance of two histograms, from 0 (equal) to 1 (nothing in common)."""

    def towards(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    return F.sqrt(F.greatest(F.lit(0.0), reduce(lambda x, y: x + y, [towards(a, b) + towards(b, a) for a, b in zip(p, q, strict=True)]) / 2))


def _limits(judged: DataFrame, distances: list[str], spreads: float, alike: float) -> DataFrame:
    """For each ``language``, the largest usual value of each of ``distances``, named ``..._limit``."""
    measured = judged.where(F.col(distances[0]).isNotNull()).select("lang", *distances)
    middle = measured.groupBy(F.col("lang").alias("language")).agg(
        *[F.percentile_approx(d, 0.5).alias(f"{d}_median") for d in distances]
    )
    # The median deviation of a normal distribution is 1 / 1.4826 of its standard deviation.
    return (
        measured.join(F.broadcast(middle), F.col("lang").eqNullSafe(F.col("language")))
        .groupBy("language")
        .agg(
            *[
                F.greatest(
                    F.lit(alike),
                    F.first(f"{d}_median")
                    + spreads * 1.4826 * F.percentile_approx(F.abs(F.col(d) - F.col(f"{d}_median")), 0.5),
                ).alias(f"{d}_limit")
                for d in distances
            ]
        )
    )


def judge(
    docs: DataFrame,
    spreads: float = 6.0,
    alike: float = 0.2,
    least_words: int = 50,
    least_documents: int = 20,
) -> DataFrame:
    """The counts of each row of ``doc_id, text, lang`` and whether it is ``kept``.

    ``base_failed`` marks texts of fewer than 10 words and those with over 20 % of their
    words in repeated passages.  Of the others, texts of at least ``least_words`` words go
    if their histogram of character classes or that of common words is further from their
    language's than the median distance there and ``spreads`` standard deviations, which are
    estimated from the median deviation so that odd texts don't widen them.  Distances up to
    ``alike`` are never too far, however uniform a language's texts are.  Languages with
    fewer than ``least_documents`` such texts have no reference and drop nothing.  A null text
    is empty, and null is a language of its own.
    """
    features = saved(quality_features(docs), "quality")
    kinds = {
        "characters": _shares(list(CHARACTER_CLASSES), "word_chars"),
        "common_words": _shares([f"common_{name}" for name in COMMON_WORDS], "n_words"),
    }
    names = {kind: [f"{kind}_{i}" for i in range(len(shares))] for kind, shares in kinds.items()}
    references = (
        features.where(F.col("n_words") >= least_words)
        .groupBy(F.col("lang").alias("language"))
        .agg(
            F.count(F.lit(1)).alias("texts"),
            *[F.avg(s).alias(n) for kind in kinds for s, n in zip(kinds[kind], names[kind], strict=True)],
        )
        .where(F.col("texts") >= least_documents)
    )
    distance = {kind: jensen_shannon(kinds[kind], [F.col(n) for n in names[kind]]) for kind in kinds}
    long_enough = F.col("n_words") >= least_words
    judged = features.join(references, F.col("lang").eqNullSafe(F.col("language")), "left").select(
        "lang",
        "doc_id",
        "text_hash",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
        *[F.when(long_enough, d).alias(f"{kind}_distance") for kind, d in distance.items()],
    )
    limits = _limits(judged, [f"{kind}_distance" for kind in kinds], spreads, alike)
    odd = reduce(lambda a, b: a | b, [F.col(f"{kind}_distance") > F.col(f"{kind}_distance_limit") for kind in kinds])
    return judged.join(F.broadcast(limits), F.col("lang").eqNullSafe(F.col("language")), "left").select(
        *[c for c in judged.columns if c != "lang"],
        (~F.col("base_failed") & ~F.coalesce(odd, F.lit(False))).alias("kept"),
    )


@passing_on("doc_id", "text", "lang")
def drop_poor_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that :func:`judge`, whose options it takes, doesn't keep."""
    poor = judge(docs, **options).where("not kept").select(
        F.col("doc_id").alias("poor_id"), F.col("text_hash").alias("poor_hash")
    )
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("poor_id")) & (F.col("text_hash") == F.col("poor_hash"))
    return hashed.join(poor, same, "left_anti").select(*docs.columns)
