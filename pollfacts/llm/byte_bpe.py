"""Byte-level BPE: texts to token ids by ranked merges, and ids back to the same bytes.

A text is split by a pattern, and each word is encoded on its own: starting from single bytes, the
adjacent pair with the lowest rank merges first, the leftmost of equals.  Words repeat, so a task
keeps the ids of the distinct words that it has met lately.  A text's ids are stored as
little-endian unsigned 32-bit integers in one binary value.  Decoding joins the bytes of the ids.

Texts are independent of each other: the work is one narrow pass without a shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollfacts.llm.vocabulary import tokenizer_file
from pollfacts.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Distinct words whose ids a task remembers; about 40 MB.
REMEMBERED_WORDS = 1 << 17


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word.  A heap of mergeable pairs keeps very long words fast."""
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    end = list(range(1, n + 1))  # of the piece that starts here; 0: no piece starts here any more
    before = list(range(-1, n))  # start of the piece that ends here
    pairs = [(ranks[word[i : i + 2]], i, i + 2) for i in range(n - 1) if word[i : i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, stop = heappop(pairs)
        middle = end[start]
        if not middle or middle >= n or end[middle] != stop:
            continue
        end[start], end[middle] = stop, 0
        if stop < n:
            before[stop] = start
            if (rank := ranks.get(word[start : end[stop]])) is not None:
                heappush(pairs, (rank, start, end[stop]))
        if start and (rank := ranks.get(word[before[start] : stop])) is not None:
            heappush(pairs, (rank, before[start], stop))
    return [ranks[word[i:stop]] for i, stop in enumerate(end) if stop]


def text_encoder(ranks: dict[bytes, int], pattern: str = PATTERN) -> Callable[[str | None], bytes]:
    """A function from a text to its ids; null counts as empty."""
    words = regex.compile(pattern).findall

    @lru_cache(REMEMBERED_WORDS)
    def ids(word: str) -> bytes:
        return np.array(merge_word(word.encode(), ranks), "<u4").tobytes()

    return lambda text: b"".join(map(ids, words(text or "")))


def text_decoder(ranks: dict[bytes, int]) -> Callable[[bytes], bytes]:
    """A function from ids back to the bytes of the text."""
    piece = {rank: token for token, rank in ranks.items()}.__getitem__
    return lambda ids: b"".join(map(piece, np.frombuffer(ids, "<u4").tolist()))


def encode_and_verify(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every document, with digests that prove the round trip.

    Returns ``doc_id``, ``ids`` (binary), ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``, the digest
    of the decoded bytes.  Other columns of ``docs`` are ignored; repeated rows stay; an empty or null
    text has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("struct<ids:binary,decoded_sha256:string>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoded, decoded = text_encoder(shared.value), text_decoder(shared.value)
        for batch in texts:
            ids = [encoded(text) for text in batch]
            yield pd.DataFrame({"ids": ids, "decoded_sha256": [sha256(decoded(i)).hexdigest() for i in ids]}, dtype=object)

    return docs.select("doc_id", encode("text").alias("e")).select(
        "doc_id",
        "e.ids",
        (F.octet_length("e.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("e.ids", 256).alias("ids_sha256"),
        "e.decoded_sha256",
    )


def byte_bpe_report(spark: SparkSession, source_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes, for every document."""
    ranks = read_ranks(ranks_path or tokenizer_file(RANKS_FILE))
    return encode_and_verify(read_table(spark, source_dir, "documents"), ranks).drop("ids")
