"""Benchmark passages against a search through every document; texts are made up for the test."""

import hashlib
import random
import re

import pytest

from netweave.llm.contamination import contaminated_documents

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_search(docs, items, window):
    found = []
    for doc_id, text in docs:
        own, hit, ids = words(text), set(), set()
        for item_id, passage in items:
            w = words(passage)
            size = min(window, len(w))
            parts = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
            for i in range(len(own) - size + 1 if w else 0):
                if tuple(own[i : i + size]) in parts:
                    hit.update(range(i, i + size))
                    ids.add(str(item_id))
        found.append((doc_id, len(own), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)))
    return found


def made_up_tables():
    rng = random.Random(8)
    word = lambda: rng.choice(["the", "of", "a", "Ñu", "x1", "été", "run", "Run", *map(str, range(30))])
    passage = lambda n: [word() for _ in range(n)]
    items = [passage(rng.choice([1, 2, 3, 9, 10, 11, 25, 40])) for _ in range(25)] + [["the"] * 14, ["of", "the"] * 8]
    docs = []
    for _ in range(120):
        text = passage(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            w = rng.choice(items)
            a, at = rng.randrange(len(w)), rng.randint(0, len(text))
            text[at:at] = w[a : a + rng.randint(5, 40)]
        docs.append(rng.choice(["", "(", " "]) + rng.choice([" ", ", ", "\n"]).join(text) + rng.choice(["", "."]))
    docs += [None, "", " .. ", "the " * 40, docs[0], docs[1].upper()]
    return [(i, t) for i, t in enumerate(docs)], [(i % 24, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, "..")]


@pytest.mark.parametrize("window", [10, 4])
def test_same_hits_as_a_search(spark, window):
    docs, items = made_up_tables()
    table = spark.createDataFrame([(*d, "r", 1) for d in docs], "doc_id bigint, text string, row string, place int")
    got = contaminated_documents(table.repartition(3), spark.createDataFrame(items, "item_id bigint, text string"), window, 3)
    assert sorted(tuple(r)[:6] for r in got.collect()) == by_search(docs, items, window)


def test_passages_with_changed_words_are_near(spark):
    item = [f"w{i}" for i in range(12)]
    changed = [w if i not in (3, 8) else "other" for i, w in enumerate(item)]
    docs = [(1, " ".join(changed)), (2, " ".join(item[:3])), (3, " ".join(item)), (4, " ".join(reversed(item))), (5, " ".join(item)), (6, "w3 w8 w3 w8")]
    got = contaminated_documents(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame([(7, " ".join(item))], "item_id int, text string"))
    assert {r["doc_id"]: (r["n_hit"], r["n_near"]) for r in got.collect()} == {1: (0, 1), 2: (0, 0), 3: (12, 1), 4: (0, 0), 5: (12, 1), 6: (0, 0)}


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (2, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(None, "a b"), (5, "b")], "item_id bigint, text string")
    got = contaminated_documents(docs, items).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"], r["n_items"]) for r in got) == [(0, 2, 2, 1), (0, 2, 2, 1), (2, 0, 0, 0)]
    assert [r["n_hit"] for r in contaminated_documents(docs, items.where("false")).collect()] == [0, 0, 0]
    assert contaminated_documents(docs.where("false"), items).count() == 0
