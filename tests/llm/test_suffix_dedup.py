"""Removal of repeated passages against brute force over all 200-byte strings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from pollfacts.llm.suffix_dedup import remove_repeats


def removed(texts: list[bytes], keep_first: bool) -> list[tuple[bytes, int, int]]:
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    met = set()
    out = []
    for t in texts:
        gone, first = bytearray(len(t)), []
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                if keep_first and t[i : i + 200] not in met:
                    first.append(i)
                    met.add(t[i : i + 200])
                else:
                    gone[i : i + 200] = b"\1" * 200
        for i in first:
            if t[i : i + 200] in t[i + 1 : i + 399]:
                gone[i : i + 200] = bytes(200)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((bytes(b for b, g in zip(t, gone, strict=True) if not g), sum(gone), spans))
    return out


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("crowded", [10_000, 4])
def test_against_brute_force(spark, crowded, keep_first):
    rng = random.Random(12)
    prose = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    passages = [prose(n) for n in (150, 199, 200, 201, 420, 900)]
    texts = [None, "", "x", prose(199), prose(200), "a" * 200, "a" * 900, "ab" * 300, prose(5000), "\0" * 450]
    for _ in range(60):
        parts = [part for _ in range(rng.randint(1, 3)) for part in (prose(rng.randint(0, 300)), rng.choice(passages))]
        whole = "".join(parts)
        texts += [whole, whole] if rng.random() < 0.1 else [whole]
        if rng.random() < 0.3:
            texts.append(whole[: len(whole) // 2] + "#" + whole[len(whole) // 2 :])
    shared = prose(300)
    texts.append(prose(40) + shared)
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    rows.append(rows[-1])
    rows += [(None, t, "x", 1) for t in (None, shared + prose(90), prose(90) + passages[-1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, starts int")
    found = sorted(((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeats(docs, crowded, keep_first).collect()), key=str)
    wanted = removed([(t or "").encode() for _, t, *_ in rows], keep_first)
    assert found == sorted(((i, *w) for (i, *_), w in zip(rows, wanted, strict=True)), key=str)
    assert remove_repeats(docs.limit(0), keep_first=keep_first).count() == 0
