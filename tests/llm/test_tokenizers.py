"""Token ids and counts against the public tokenizer libraries, on texts with odd characters."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import sentencepiece
import tiktoken

from pollfacts.llm.byte_bpe import PATTERN, RANKS_FILE, encode_and_verify, read_ranks
from pollfacts.llm.token_counts import MODEL_FILE, token_counts
from pollfacts.llm.vocabulary import tokenizer_file

SCHEMA = "doc_id long, text string, n_tokens string, ids string, row string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(11)
    alphabet = [*"aeinrst  \n\t'.,0189▁é日😀ß 　\u0085\x1c\x1f​\x00ﬁ", "the", " and", "don't", "  ", "<s>", "</s>", "<0x0A>"]
    made = ["".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(600)]
    return [None, "", " ", "\n", "▁", "<|endoftext|>", "ab" * 20_000, " " * 5_000, "the cat " * 3_000, *made, made[0]]


def test_byte_bpe_ids_and_round_trip(spark, texts):
    ranks = read_ranks(tokenizer_file(RANKS_FILE))
    pattern = PATTERN.replace(r"\P{White_Space}", r"\S").replace(r"\p{White_Space}", r"\s")
    library = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "x", "x", "x") for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in encode_and_verify(docs, ranks).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(rows[i].ids).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode_and_verify(docs.limit(0), ranks).count() == 0


@pytest.mark.parametrize("frequent", [1 << 18, 20])
def test_token_counts(spark, texts, frequent):
    model = open(tokenizer_file(MODEL_FILE), "rb").read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = [(i, t, "x", "x", "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[-1]], SCHEMA)
    found = sorted(map(tuple, token_counts(docs, model, 4096, frequent).collect()))
    counts = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t, *_ in [*rows, rows[-1]]]
    assert found == [(*c, c[2] > 4096) for c in counts]
    assert token_counts(docs.limit(0), model).count() == 0
