"""Toxicity: accuracy on labels that were held out."""

import zlib

from netweave.llm.toxicity import score_toxicity


def test_held_out_accuracy(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scores = score_toxicity(docs, labels)
    rows = scores.join(labels, "doc_id").where("held_out").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    print("found", sum(toxic) / len(toxic), "false", sum(clean) / len(clean))
    assert sum(toxic) / len(toxic) > 0.6
    assert sum(clean) / len(clean) < 0.03


def test_odd_tables(spark):
    """A few invented texts, with nulls, repeats and no toxic label at all."""
    schema = "doc_id bigint, text string, score int"
    rows = [(1, "you fool", 1), (1, "you fool", 1), (2, None, 1), (None, "", 1), (3, "fine words", 0)]
    docs = spark.createDataFrame(rows, schema)
    labels = spark.createDataFrame([(1, 1), (1, 0), (3, 0), (None, 1), (9, None)], "doc_id bigint, toxic int")
    for given in (labels, labels.where("toxic = 0")):
        found = score_toxicity(docs, given).collect()
        assert sorted(r.doc_id or 0 for r in found) == [0, 1, 1, 2, 3]
        for r in found:
            assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
            assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
    assert score_toxicity(docs.limit(0), labels).count() == 0
