"""Benchmark passages in training documents, found with a positional inverted index.

The index lists where each word of the benchmark stands in which document.  A window of
an item can only stand where its rarest word does, so that word's list gives the places to
try.  The list of the second rarest word, moved by the distance between the two, leaves
almost only true places; the remaining words confirm them.  Everything is made of
DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netweave.llm.storage import saved

#: ASCII characters that separate words; everything but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands at the end of each document, so that documents without a known word are listed, too.
END = ""


def _words(text: str) -> Column:
    """Words with A to Z in lower case; empty words may stand at either end."""
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.split(plain, SEPARATORS)


def item_words(items: DataFrame) -> DataFrame:
    """``item, item_id, size, at, word``: the words of each row of ``item_id, text`` and their places."""
    rows = items.select(
        F.monotonically_increasing_id().alias("item"),
        F.col("item_id").cast("string").alias("item_id"),
        F.filter(_words("text"), lambda w: w != END).alias("words"),
    )
    return rows.select("item", "item_id", F.size("words").alias("size"), F.posexplode("words").alias("at", "word"))


def positional_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``row, doc_id, place, term``: where words of ``vocabulary`` (``word, term``) stand in each row of ``docs``."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(_words("text"), F.array(F.lit(END))).alias("words"))
    places = rows.select("row", "doc_id", F.posexplode("words").alias("place", "word"))
    return places.join(vocabulary, "word").select("row", "doc_id", "place", "term")


def _rarest_pairs(words: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """``item, start, first, second``: each window's two rarest words, as ``at, term``.

    Windows with a word that stands in no document are left out.  One of a single word has
    no second.
    """
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("places"))
    latest = F.least("at", F.greatest(F.col("size") - window, F.lit(0)))
    starts = F.explode(F.sequence(F.greatest(F.col("at") - window + 1, F.lit(0)), latest))
    by_rarity = F.array_sort(F.collect_list(F.struct("places", "at", "term")))
    found = (
        words.join(counts, "term", "left")
        .select("item", starts.alias("start"), F.struct(F.coalesce("places", F.lit(0)).alias("places"), "at", "term").alias("w"))
        .select("item", "start", "w.*")
        .groupBy("item", "start")
        .agg(by_rarity.alias("rare"))
        .where(F.col("rare")[0]["places"] > 0)
    )
    return found.select("item", "start", F.col("rare")[0].alias("first"), F.get("rare", F.lit(1)).alias("second"))


def _places_to_check(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """``row, item, shift, first_at, second_at``: where both rarest words of a window stand as in the item.

    ``shift`` is the place in the document of the item's word 0, were it all there.
    """
    distinct = pairs.select(
        "item", F.col("first.at").alias("first_at"), F.col("first.term").alias("term"),
        F.col("second.at").alias("second_at"), F.col("second.term").alias("second_term"),
    ).distinct()
    tried = index.join(distinct, "term").select(
        "row", "item", (F.col("place") - F.col("first_at")).alias("shift"), "first_at", "second_at", "second_term"
    )
    seconds = distinct.select(F.col("second_term").alias("term")).distinct()
    second = index.join(seconds, "term", "left_semi").select("row", "place", F.col("term").alias("second_term"))
    kept = ["row", "item", "shift", "first_at", "second_at"]
    both = tried.withColumn("place", F.col("shift") + F.col("second_at")).join(second, ["row", "place", "second_term"])
    return both.select(*kept).unionByName(tried.where("second_at is null").select(*kept))


def phrase_matches(words: DataFrame, index: DataFrame, window: int, near: int) -> DataFrame:
    """``row, item, begin, end, exact``: where words of an item stand in a document as in the item.

    An exact match is a run of at least ``window`` consecutive words, or all words of a shorter item.
    Otherwise ``near`` words of one window are in their places, the window's two rarest among them.
    """
    pairs = saved(_rarest_pairs(words, index, window), "windows")
    places = saved(_places_to_check(pairs, index), "places")
    windows = pairs.select("item", "start", F.col("first.at").alias("first_at"), F.col("second.at").alias("second_at"))
    same = ["item", "first_at"]
    reach = F.explode(F.sequence("start", F.col("start") + window - 1)).alias("at")
    expected = (
        places.join(windows.withColumnRenamed("second_at", "other"), same)
        .where(F.col("second_at").eqNullSafe(F.col("other")))
        .select("row", "item", "shift", reach)
        .distinct()
        .join(words.select("item", "at", "size", "term"), ["item", "at"])
        .withColumn("place", F.col("shift") + F.col("at"))
    )
    there = expected.join(index.select("row", "place", "term"), ["row", "place", "term"])
    line = Window.partitionBy("row", "item", "shift").orderBy("at")
    runs = there.select(
        "row", "item", "shift", "size", "at",
        (F.col("at") - F.row_number().over(line)).alias("run"),
        (F.lead("at", near - 1).over(line) < F.col("at") + window).alias("close"),
    )
    found = runs.groupBy("row", "item", "shift", "size", "run").agg(
        F.min("at").alias("at"), F.count(F.lit(1)).alias("length"), F.max("close").alias("close")
    )
    exact = F.col("length") >= F.least("size", F.lit(window))
    begin = F.col("shift") + F.col("at")
    return found.where(exact | F.col("close")).select(
        "row", "item", begin.alias("begin"), (begin + F.col("length")).alias("end"), exact.alias("exact")
    )


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10, near: int = 8) -> DataFrame:
    """What each row of ``doc_id, text`` holds of the items ``item_id, text``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z in lower case.  A
    window is ``window`` consecutive words of an item, or all words of a shorter one.  Columns:

    * ``n_words``: words of the document; ``n_hit``: those inside any occurrence of a window;
    * ``n_items``: items with such windows; ``items_sha256``: digest of their ids, sorted as text
      and joined by commas (of nothing, if there are none);
    * ``contaminated``: whether ``n_hit`` is above 0;
    * ``n_near``: items of which a window stands there exactly or with at least ``near`` words in their places.

    Null and empty texts have no words.  Repeated rows each get their own result.  An item without an
    id is found but not counted among the items; an ``item_id`` that repeats counts once.  Other columns are
    ignored.  No documents give an empty result, and no items give documents without hits.
    """
    words = item_words(benchmark)
    terms = words.select("word").unionByName(docs.sparkSession.range(1).select(F.lit(END).alias("word"))).distinct()
    vocabulary = saved(terms.withColumn("term", F.monotonically_increasing_id()), "vocabulary")
    index = saved(positional_index(docs, vocabulary), "index")
    words = saved(words.join(vocabulary, "word"), "items")
    matches = saved(phrase_matches(words, index, window, near), "matches")

    before = Window.partitionBy("row").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = matches.where("exact").select("row", F.greatest(new, F.lit(0)).alias("new")).groupBy("row").agg(F.sum("new").alias("n_hit"))
    ids = words.select("item", "item_id").distinct()
    named = matches.join(ids, "item").groupBy("row").agg(
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("ids"), F.count_distinct("item_id").alias("n_near")
    )
    ends = index.join(vocabulary.where(F.col("word") == END), "term", "left_semi")
    sizes = ends.groupBy("row", "doc_id").agg((F.max("place") - F.count(F.lit(1)) + 1).alias("n_words"))
    found = F.coalesce("ids", F.array().cast("array<string>"))
    return sizes.join(hits, "row", "left").join(named, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.size(found).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(found, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
    )
