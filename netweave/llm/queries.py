"""Ready-made jobs over a folder of document tables, one function per operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netweave.llm.alignment import align_tokens
from netweave.llm.archives import archive_pages, read_pages
from netweave.llm.contamination import contaminated_documents
from netweave.llm.licences import scan_licences
from netweave.llm.mixing import mix
from netweave.llm.near_duplicates import near_duplicates
from netweave.llm.nearest import nearest_neighbours
from netweave.llm.packing import pack, token_pieces
from netweave.llm.quality import judge
from netweave.llm.toxicity import score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), words=2)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3, 1 and 2 in turn, takes from each document."""
    mixed = mix(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens, placed in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(_table(spark, folder, "documents"), tokenizer))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    return judge(_table(spark, folder, "documents")).drop("text_hash")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and tags in every document."""
    return scan_licences(_table(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to each whose id is a multiple of 100."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What a web archive written from all pages holds when read back."""
    pages = read_pages(spark, archive_pages(_table(spark, folder, "pages")))
    digest = F.sha2("payload", 256)
    responses = pages.where("record_type = 'response'").select(
        "page_id", F.octet_length("payload").cast("bigint").alias("payload_bytes"), digest.alias("payload_digest"), "record_type", "refers_to"
    )
    revisits = pages.where("record_type = 'revisit'").select(
        "page_id", F.col("full_bytes").alias("payload_bytes"), F.col("full_digest").alias("payload_digest"), "record_type", "refers_to"
    )
    return responses.unionByName(revisits)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a classifier that never saw a fifth of the labels."""
    return score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece tokenizer cover each document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return align_tokens(
        _table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model")
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and how many of their words those are."""
    return contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
