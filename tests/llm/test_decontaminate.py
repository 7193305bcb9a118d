"""Benchmark items in documents: planted edits against the classic edit-distance table."""

from __future__ import annotations

import random

from pollfacts.llm.decontaminate import benchmark_matches, best_match, plain


def distance(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for k, b in enumerate(text, 1):
            row.append(min(last[k] + 1, row[-1] + 1, last[k - 1] + (a != b)))
    return min(row)


def edited(rng: random.Random, text: str, n: int) -> str:
    out = list(text)
    for _ in range(n):
        i = rng.randrange(len(out))
        out[i : i + 1] = rng.choice([[], ["#"], [out[i], "#"]])
    return "".join(out)


def test_distance():
    rng = random.Random(1)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (9, 30))
        edits, end = best_match(item, text)
        assert edits == distance(item, text) == min(distance(item, text[:end]), len(item))


def test_matches(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("aeinrst", k=rng.randint(1, 7))) for _ in range(60)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, prose(rng.randint(12, 60))) for i in range(12)]
    texts = [None, "", " ", prose(20_000), *(prose(80) for _ in range(15))]
    for _, item in items:
        budget = int(len(plain(item)) * 0.05)
        texts += [f"{prose(9)}\n{edited(rng, item, n).upper()}  {prose(30)}" for n in (0, budget, budget + 3)]
    texts.append(" ".join(item for _, item in items[:3]))
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string, edits string")
    benchmark = spark.createDataFrame([*items, items[0], (90, None), (91, ""), (92, "the")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in benchmark_matches(docs, benchmark).collect()}
    expected = {}
    for i, text in enumerate(texts):
        if i != 3 and text:
            for key, item in items:
                if (d := distance(plain(item), plain(text))) <= int(len(plain(item)) * 0.05):
                    expected[i, key] = d
    assert {k: v for k, v in found.items() if k[0] != 3} == expected
    assert len(expected) >= 2 * len(items) + 3
    assert benchmark_matches(docs, benchmark.limit(0)).count() == benchmark_matches(docs.limit(0), benchmark).count() == 0


def test_short_items_are_found_word_for_word(spark):
    items = {1: "Who won it", 2: "今天天气很好。", 3: "café", 4: "  ", 5: "12 + 3"}
    texts = {
        (1 << 60) + 1: "so\nwho  WON it? yes",
        2: "somewho won it",
        3: "who won its",
        4: "他说今天天气很好。我们走吧",
        None: "a Café, 12 + 3",
        6: "cafés 12 + 35",
        7: "who won at",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in benchmark_matches(docs, benchmark).collect()}
    assert found == {((1 << 60) + 1, 1, 0), (4, 2, 0), (None, 3, 0), (None, 5, 0)}
