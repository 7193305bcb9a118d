"""Sorting the suffixes of a long text by induction, with queues on disk.

Few suffixes have to be compared: those that start a valley of the text (a symbol less than the next one, after a greater
one).  The order of all others follows from theirs in two sweeps.  A sweep takes the suffixes in order and queues each one's
left neighbour under its own first symbol, from where the sweep takes it in its turn.  Valleys are put in order by
the same method: they are named by what lies between them, and the text of their names is sorted.

A queue's entries carry the suffix and its common prefix with the entry before it.  A suffix adds one symbol to the one that
queued it, so its common prefix is one more than the least on the way between the two.  Neighbours in the final order
therefore come with their common prefixes, and no text has to be compared again.

The queues keep a fixed amount in memory and the rest in a scratch file of the task, which ends with it.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

QUEUE_BYTES = 64 << 20
#: A text with more distinct symbols than its length over this has buckets too small to sweep.
BUCKET = 64
Entries = tuple[np.ndarray, np.ndarray]


class DiskQueue:
    """A priority queue by symbol; entries of a symbol leave in the order in which they came."""

    def __init__(self, memory: int):
        self.memory, self.held = memory, 0
        self.waiting: dict[int, list] = defaultdict(list)
        self.file = None

    def push(self, symbol: int, entries: np.ndarray) -> None:
        self.waiting[symbol].append(entries)
        self.held += entries.nbytes
        if self.held > self.memory:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        for parts in self.waiting.values():
            for i, part in enumerate(parts):
                if isinstance(part, np.ndarray):
                    parts[i] = (self.file.seek(0, 2), part.shape)
                    self.file.write(part.tobytes())
        self.held = 0

    def _load(self, part: np.ndarray | tuple) -> np.ndarray:
        if isinstance(part, np.ndarray):
            self.held -= part.nbytes
            return part
        place, shape = part
        self.file.seek(place)
        return np.frombuffer(self.file.read(8 * shape[0] * shape[1]), np.int64).reshape(shape)

    def pop(self, symbol: int) -> Iterator[np.ndarray]:
        """All entries of the symbol, also those that are pushed meanwhile, in blocks that fit in memory."""
        parts = self.waiting[symbol]
        while parts:
            block = [self._load(parts.pop(0))]
            while parts and sum(b.nbytes for b in block) < self.memory:
                block.append(self._load(parts.pop(0)))
            yield np.concatenate(block, axis=1)


def falls(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is greater than the next one.  The last symbol is less than all others."""
    step = np.sign(np.diff(text.astype(np.int64)))
    at = np.where(step != 0, np.arange(len(step)), len(step))
    following = np.minimum.accumulate(at[::-1])[::-1]
    return np.append(step[np.minimum(following, len(step) - 1)] < 0, False)


def common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """Equal symbols at the start of the suffixes ``a`` and ``b``, pair by pair, up to ``limit``."""
    length = np.zeros(len(a), np.int64)
    padded = np.concatenate([text, np.zeros(8, text.dtype)])
    left = np.arange(len(a))
    last = len(text)
    while len(left):
        i, k = a[left] + length[left], b[left] + length[left]
        same = np.ones(len(left), bool)
        for step in range(8):
            same &= (padded[np.minimum(i + step, last)] == padded[np.minimum(k + step, last)]) & (np.maximum(i, k) + step < last)
            length[left] += same
        left = left[same & (length[left] < limit)]
    return np.minimum(length, limit)


class Sweep:
    """One direction of the induction: queues left neighbours with their common prefixes."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, n_symbols: int, limit: int, memory: int):
        self.text, self.wanted, self.limit = text, wanted, limit
        self.queue = DiskQueue(memory)
        self.least = np.full(n_symbols, -1, np.int64)  # common prefix since the last entry of each symbol

    def take(self, suffix: np.ndarray, prefix: np.ndarray) -> None:
        """Pass suffixes in order; ``prefix`` is shared with the suffix passed before."""
        if not len(suffix):
            return
        before = np.maximum(suffix - 1, 0)
        source = np.flatnonzero((suffix > 0) & self.wanted[before])
        symbols = self.text[before[source]]
        order = np.argsort(symbols, kind="stable")
        source, symbols = source[order], symbols[order]
        cuts = np.flatnonzero(np.diff(symbols)) + 1
        least = self.least.copy()
        np.minimum(self.least, prefix.min(), out=self.least)
        for at in np.split(source, cuts) if len(source) else ():
            symbol = int(self.text[before[at[0]]])
            ends = np.minimum.reduceat(prefix, np.concatenate(([0], at[:-1] + 1)))
            if len(at) < len(prefix) and at[-1] + 1 < len(prefix):  # the last stretch ends at its entry, not at the end
                ends[-1] = prefix[(at[-2] + 1 if len(at) > 1 else 0) : at[-1] + 1].min()
                self.least[symbol] = prefix[at[-1] + 1 :].min()
            else:
                self.least[symbol] = self.limit
            ends[0] = min(ends[0], least[symbol])
            self.queue.push(symbol, np.stack([before[at], np.minimum(ends + 1, self.limit)]))


def induce(text: np.ndarray, valleys: np.ndarray, prefix: np.ndarray, limit: int, memory: int) -> Iterator[Entries]:
    """All suffixes but the last, greatest first, from the ``valleys`` in order and their common prefixes.

    Yields blocks of suffixes, and of their common prefixes with the suffix yielded before.
    """
    down = falls(text)
    n_symbols = int(text.max()) + 1
    bounds = np.searchsorted(text[valleys], np.arange(n_symbols + 1))
    present = np.flatnonzero(np.bincount(text, minlength=n_symbols))

    def shared(a: int, b: int) -> int:
        return int(common_prefix(text, np.array([a]), np.array([b]), limit)[0])

    sweep = Sweep(text, down, n_symbols, limit, memory)
    falling = DiskQueue(memory)
    for symbol in present:
        last = None
        for suffixes, prefixes in sweep.queue.pop(symbol):
            falling.push(symbol, np.stack([suffixes, prefixes]))
            sweep.take(suffixes, prefixes)
            last = suffixes[-1]
        own = slice(bounds[symbol], bounds[symbol + 1])
        if len(seeds := valleys[own]):
            prefixes = prefix[own].copy()
            prefixes[0] = 0 if last is None else shared(last, seeds[0])
            sweep.take(seeds, prefixes)

    sweep = Sweep(text, ~down, n_symbols, limit, memory)
    for symbol in present[::-1]:
        last = None
        for suffixes, prefixes in sweep.queue.pop(symbol):
            yield suffixes, prefixes
            sweep.take(suffixes, prefixes)
            last = suffixes[-1]
        blocks = list(falling.pop(symbol))
        following = None  # common prefix of a block's greatest suffix with the one above it
        for suffixes, prefixes in reversed(blocks):
            if following is None:
                following = 0 if last is None else shared(last, suffixes[-1])
            turned = np.append(prefixes[1:], following)[::-1]
            following = prefixes[0]
            yield suffixes[::-1], turned
            sweep.take(suffixes[::-1], turned)


def _double(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by ranks of prefixes that double in length."""
    rank, length = text.astype(np.int64), 1
    while True:
        key = rank * (int(rank.max()) + 2)
        key[:-length] += rank[length:] + 1
        order = np.argsort(key)
        new = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank = np.empty_like(new)
        rank[order] = new
        length *= 2
        if new[-1] == len(text) - 1 or length >= len(text):
            return order


def sort_valleys(text: np.ndarray, memory: int) -> np.ndarray:
    """The valleys of a text, last symbol included, in the order of their suffixes."""
    down = falls(text)
    valleys = np.flatnonzero(np.append(False, down[:-1] & ~down[1:]))
    if len(valleys) < 2:
        return valleys
    is_valley = np.zeros(len(text), bool)
    is_valley[valleys] = True
    by_symbol = valleys[np.argsort(text[valleys], kind="stable")]
    blocks = [s[is_valley[s]] for s, _ in induce(text, by_symbol, np.zeros(len(by_symbol), np.int64), 1, memory)]
    order = np.concatenate([*blocks, valleys[-1:]])[::-1]

    length = np.zeros(len(text), np.int64)
    length[valleys] = np.diff(valleys, append=len(text) - 1) + 1
    a, b = order[:-1], order[1:]
    same = length[a] == length[b]
    same[same] = common_prefix(text, a[same], b[same], int(length.max())) >= length[a[same]]
    name = np.zeros(len(text), np.int64)
    name[order] = np.concatenate(([0], np.cumsum(~same)))
    if same.any():
        names = name[valleys]
        order = valleys[sort_suffixes(names, memory)]
    return order


def sort_suffixes(text: np.ndarray, memory: int = QUEUE_BYTES) -> np.ndarray:
    """All suffixes in order.  The last symbol must be less than all others."""
    if int(text.max()) * BUCKET > len(text):
        return _double(text)
    valleys = sort_valleys(text, memory)
    blocks = [s for s, _ in induce(text, valleys, np.zeros(len(valleys), np.int64), 1, memory)]
    return np.concatenate([*blocks, [len(text) - 1]])[::-1]


def sorted_neighbours(text: np.ndarray, limit: int, memory: int = QUEUE_BYTES) -> Iterator[Entries]:
    """As ``induce``, for the whole text: suffixes from the greatest down, with common prefixes up to ``limit``."""
    valleys = sort_valleys(text, memory)
    prefix = np.zeros(len(valleys), np.int64)
    prefix[1:] = common_prefix(text, valleys[:-1], valleys[1:], limit)
    yield from induce(text, valleys, prefix, limit, memory)
