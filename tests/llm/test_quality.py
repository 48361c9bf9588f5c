"""Quality counts against plain Python."""

import random
import re

from netweave.llm.quality import drop_poor_documents, judge

SCHEMA = "doc_id bigint, text string, lang string, n_words int, kept string"
SPACE = " \t\n\x0b\x0c\r"


def plain_counts(text):
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    seen, duplicates = set(), 0
    for line in text.split("\n"):
        if line.strip(SPACE):
            duplicates += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), duplicates, len(inside)


def made_up_texts():
    """Texts invented for this test, with repeats, odd white space and several scripts."""
    rng = random.Random(6)
    word = lambda: rng.choice(["the", "of", "a", "#x", "é", "😀b", "c\x00", "\xa0", "Z|", "le", "und"])
    texts = ["".join(word() + rng.choice([" ", "  ", "\n", "\t", "\r\n"]) for _ in range(rng.randint(0, 40))) for _ in range(150)]
    return [*texts, None, "", " \n ", "a b c d e a b c d e", "x " * 30, "a b c d e f\n" * 3, "one two three four"]


def test_counts(spark):
    texts = made_up_texts()
    rows = [(i, t, random.Random(i).choice(["en", None]), 0, "") for i, t in enumerate(texts)]
    for r in judge(spark.createDataFrame(rows, SCHEMA)).collect():
        counts = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, texts[r.doc_id]
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (r.base_failed and r.kept)


def test_unlike_its_language(spark):
    """Ordinary sentences stay; the same words drowned in symbols, or in capitals, go."""
    rng = random.Random(1)
    vocabulary = "the river and a house of stone in that valley was for many years home to people with sheep".split()
    plain = [" ".join(rng.choice(vocabulary) for _ in range(80)) for _ in range(60)]
    odd = [" ".join(w + "$$$###" for w in plain[0].split()), plain[1].upper(), plain[2] + " " + plain[3].upper()[:40]]
    docs = spark.createDataFrame([(i, t, "en", 0, "") for i, t in enumerate(plain + odd)], SCHEMA)
    assert {r.doc_id for r in drop_poor_documents(docs).collect()} == {*range(60), 62}


def test_word_lists_and_other_languages(spark):
    """Invented texts: a list without function words and German text marked as English go, sentences stay."""
    rng = random.Random(2)
    english = "the river and a house of stone in that valley was for many years home to people with sheep".split()
    german = "der alte fluss und das haus von stein ist mit den schafen auf dem berg nicht weit von der stadt".split()
    names = "home products contact garden tools news offers service login basket prices delivery help shoes".split()
    write = lambda words: " ".join(rng.choice(words) for _ in range(80))
    texts = [(write(english), "en") for _ in range(60)] + [(write(german), "de") for _ in range(60)]
    texts += [(write(names), "en"), (write(german), "en"), (write(english), "de"), (write(names), "de")]
    docs = spark.createDataFrame([(i, t, lang, 0, "") for i, (t, lang) in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in drop_poor_documents(docs).collect()} == {*range(120)}


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], SCHEMA)).count() == 0
