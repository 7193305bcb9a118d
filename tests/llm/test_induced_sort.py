"""Induced suffix sorting against Python's own sort."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pollfacts.llm import induced_sort


@pytest.mark.parametrize("memory", [1 << 20, 64])
def test_order_and_common_prefixes(memory, monkeypatch):
    rng = random.Random(9)
    for n in range(400):
        monkeypatch.setattr(induced_sort, "BUCKET", rng.choice([1, 64]))
        alphabet = rng.choice(["a", "ab", "abc", "abcdefghij"])
        block = rng.choices(alphabet, k=rng.randint(1, 20))
        symbols = [ord(c) for c in (block * 9 if n % 3 == 0 else rng.choices(alphabet, k=rng.randint(1, 150)))] + [0]
        text, limit = np.array(symbols, np.uint16), rng.choice([3, 1000])
        order = sorted(range(len(symbols)), key=lambda i: symbols[i:])
        assert induced_sort.sort_suffixes(text, memory).tolist() == order
        blocks = list(induced_sort.sorted_neighbours(text, limit, memory))
        found = np.concatenate([s for s, _ in blocks]).tolist()
        prefixes = np.concatenate([p for _, p in blocks]).tolist()
        assert found == order[:0:-1]
        for above, below, prefix in zip(found, found[1:], prefixes[1:], strict=False):
            same = next(k for k in range(len(symbols)) if symbols[above + k] != symbols[below + k])
            assert prefix == min(same, limit)
