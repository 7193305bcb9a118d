"""Finding test items of a benchmark in training documents, also when a few characters were edited.

An item of ``m`` characters may differ from the document's passage by up to ``k`` edits, a share of
``m``.  Cut into ``k + 1`` pieces, at least one piece survives ``k`` edits unchanged.  So one automaton
over all pieces finds every possible place in one pass over a text, and only there Myers'
bit-parallel algorithm computes the edit distance of the whole item.

The benchmark is the small side: its items go to every task, in blocks of a fixed size if it is
large.  Letter case and white space do not count.

Short items are found only word for word: a few edits, or a place inside a longer word, would make them common phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollfacts.sources.tables import read_table

EDIT_SHARE = 0.05
#: Items with fewer characters must occur unchanged and as whole words.
SHORT = 40
#: Letters and digits of scripts that put spaces between words.
SPACED = regex.compile(r"[\w--[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]]", regex.V1)
#: Characters of benchmark text that a task holds at once.
BLOCK_CHARS = 8_000_000


def plain(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` to any passage of ``text``, and where the first such passage ends."""
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        where[c] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for place, c in enumerate(text, 1):
        same = where.get(c, 0)
        vertical = same | down
        horizontal = (((same & up) + up) ^ up) | same
        more, less = down | (full & ~(horizontal | up)), up & horizontal
        distance += bool(more & last) - bool(less & last)
        more, less = (more << 1) & full, (less << 1) & full
        up, down = less | (full & ~(vertical | more)), more & vertical
        best = min(best, (distance, place))
    return best


def inside_word(text: str, place: int) -> bool:
    return 0 < place < len(text) and bool(SPACED.match(text[place - 1]) and SPACED.match(text[place]))


class ItemMatcher:
    """Searches texts for a set of items ``(item_id, plain text)``."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.items = [(key, text, int(len(text) * edit_share) if len(text) >= SHORT else 0) for key, text in items]
        pieces = defaultdict(list)
        for n, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, stop in zip(cuts, cuts[1:], strict=False):
                pieces[text[start:stop]].append((n, stop))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, uses)
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """``(item_id, edits, end)`` of each item that the text holds within its edit budget."""
        starts = defaultdict(set)
        for end, uses in self.automaton.iter(text):
            for n, stop in uses:
                if len(self.items[n][1]) >= SHORT or not (inside_word(text, end + 1 - stop) or inside_word(text, end + 1)):
                    starts[n].add(end + 1 - stop)
        for n, found in starts.items():
            key, item, budget = self.items[n]
            if not budget:
                yield key, 0, min(found) + len(item)
                continue
            best = (budget + 1, 0)
            low = high = None
            for start in [*sorted(found), None]:
                if low is not None and (start is None or start > high + 2 * budget):
                    begin = max(0, low - budget)
                    edits, end = best_match(item, text[begin : high + len(item) + budget])
                    best = min(best, (edits, begin + end))
                    low = None
                low, high = (start if low is None else low), start
            if best[0] <= budget:
                yield key, *best


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """``(doc_id, item_id, edits, ends_at)`` for each document and test item that it contains.

    ``edits`` counts characters inserted, deleted or replaced, at most ``edit_share`` of the item;
    ``ends_at`` is where the closest passage ends in the plain text.  ``docs`` has ``doc_id`` and ``text``,
    ``benchmark`` has ``item_id`` and ``text``; other columns are ignored.  Null and blank items match nothing;
    repeated items match once for each different ``item_id`` and text, repeated documents once for each row.  A null
    ``doc_id`` stays null.
    """
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 1 + chars // BLOCK_CHARS
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))

    def matches(n: int) -> DataFrame:
        rows = [(None if r.item_id is None else str(r.item_id), plain(r.text)) for r in items.where(block == n).collect()]
        shared = docs.sparkSession.sparkContext.broadcast([r for r in rows if r[1]])

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            matcher = ItemMatcher(shared.value, edit_share) if shared.value else None
            for batch in batches:
                found = [
                    (doc_id, *match)
                    for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                    if matcher and text
                    for match in matcher.find(plain(text))
                ]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "edits", "ends_at"])

        # Ids travel as text: beside a null, pandas would turn numbers into floating-point ones.
        texts = docs.select(F.col("doc_id").cast("string"), "text")
        found = texts.mapInPandas(search, "doc_id string, item_id string, edits long, ends_at long")
        return found.withColumns({c: F.col(c).cast("long") for c in ("doc_id", "item_id")})

    return reduce(DataFrame.unionByName, map(matches, range(n_blocks)))


def benchmark_match_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that contain items of the benchmark, with the items."""
    return benchmark_matches(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
