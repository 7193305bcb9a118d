"""Quality rules against a plain Python count, and the distance verdict on invented prose and junk."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pollfacts.llm.quality import quality_rules

SCHEMA = "doc_id long, text string, lang string, kept string, n_words int"


def measured(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(7)
    vocabulary = ["the", "of", "and", "to", "in"] * 8 + [f"w{chr(97 + i)}{chr(97 + k)}" for i in range(20) for k in range(9)]
    prose = [" ".join(rng.choices(vocabulary, k=rng.randint(60, 200))) + "." for _ in range(60)]
    loop = "one two three four five six seven eight nine ten "
    odd = [None, "", " \t\n\x0b\x0c\r", "é", "a\n\na\n a\na", loop * 9, loop + "x " + loop + "y z q r s t u v w " * 3, "x" * 50_000]
    odd += [" no break spaces 😀 " * 5, "% $ # | < > * & " * 40, " ".join(f"{w}%%%" for w in vocabulary)]
    texts = [*prose, *odd, odd[5]]
    langs = ["en"] * 58 + [None, "??"] + ["en"] * len(odd) + [None]
    return [(i, text, lang, "clash", 1) for i, (text, lang) in enumerate(zip(texts, langs, strict=True))]


def test_counts_and_verdict(spark, docs):
    rows = {r.doc_id: r for r in quality_rules(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert len(rows) == len(docs)
    for i, text, *_ in docs:
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measured(text)
    assert all(rows[i].kept for i in range(60))
    assert not any(rows[i].kept for i in range(60, len(docs)) if rows[i].base_failed)
    assert not rows[len(docs) - 2].base_failed and not rows[len(docs) - 2].kept  # a symbol after each word


def test_rare_languages_and_texts_of_no_language(spark, docs):
    """Junk made up for the test, under codes that hold nothing else, beside prose in a language of which there is little."""
    junk = "% $ # | < > * & ab " * 40
    junk = " ".join(f"{sign}{i}" for i, sign in enumerate(junk.split()))
    rng = random.Random(5)
    prose = lambda k: "".join(rng.choices("的一是不了人我在有他这为之大来以个中上们", k=k))
    rare = " ".join(f"{prose(9)}." for _ in range(60))
    cases = [("und", junk), ("zxx", junk), ("xx", junk), ("xx", junk + " #"), ("is", rare)]
    rows = [(1000 + i, text, lang, "clash", 1) for i, (lang, text) in enumerate(cases)]
    found = quality_rules(spark.createDataFrame([*docs[:60], *rows], SCHEMA)).where("doc_id >= 1000").orderBy("doc_id").collect()
    assert not any(r.base_failed for r in found)
    assert [r.kept for r in found] == [False, False, False, False, True]
    assert found[-1].word_distance is None
    alone = quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.kept and r.class_distance is None for r in alone)  # nothing to compare with


def test_empty_table(spark):
    assert quality_rules(spark.createDataFrame([], SCHEMA)).count() == 0
