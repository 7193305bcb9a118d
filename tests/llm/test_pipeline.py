"""The corpus pipeline on documents made for the test: each stage takes out what it should, and only that."""

from __future__ import annotations

import random
from collections.abc import Callable

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from pollfacts.llm.byte_bpe import RANKS_FILE, read_ranks
from pollfacts.llm.vocabulary import tokenizer_file


def invented_prose(seed: int) -> tuple[list[str], Callable[[int], str]]:
    rng = random.Random(seed)
    words = ["the", "of", "and", "to"] * 40 + ["".join(rng.choices("aeinrstlé", k=rng.randint(3, 9))) for _ in range(900)]
    return words, lambda n: " ".join(rng.choices(words, k=n)) + "."


def decoded_results(spark, folder, docs: list[tuple[int | None, str | None]], item: str) -> list[tuple[int | None, str]]:
    """Ids and texts of what the pipeline leaves, the texts decoded from their token ids."""
    rows = [(i, t, "en", "web", len(t or "")) for i, t in docs]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    tokens = {rank: token for token, rank in read_ranks(tokenizer_file(RANKS_FILE)).items()}
    out = corpus_pipeline.run(spark, str(folder)).collect()
    return [(r.doc_id, b"".join(tokens[x] for x in np.frombuffer(r.ids, "<u4")).decode()) for r in out]


def test_planted_cases(spark, tmp_path):
    words, prose = invented_prose(13)
    item, passage = prose(30), prose(60)
    texts = {i: prose(150) for i in range(80)}
    texts |= {100: None, 101: "", 102: "too short", 103: " ".join(f"{w}%%%" for w in words[:200])}
    texts |= {200: texts[5], 201: texts[6] + " more", 300: f"{texts[7]} {item} {prose(90)}"}
    texts |= {400: f"{prose(90)} {passage} {prose(90)}", 401: f"{prose(90)} {passage} {prose(90)}"}
    decoded = dict(decoded_results(spark, tmp_path, list(texts.items()), item))
    assert {*range(80), 400, 401} <= set(decoded)
    assert not set(decoded) & {100, 101, 102, 103, 200, 201, 300}
    assert all(decoded[i] == texts[i] for i in (*range(80), 400))
    assert passage[9:-9] not in decoded[401] and texts[401][:300] in decoded[401]


def test_repeated_rows_and_null_ids(spark, tmp_path):
    _, prose = invented_prose(14)
    item = prose(30)
    docs = [(i, prose(150)) for i in range(40)]
    unnamed = [(None, prose(150)) for _ in range(5)]
    same_id = [(7, prose(150)), (7, f"{prose(90)} {item} {prose(90)}")]
    dropped = [docs[3], docs[3], docs[4], unnamed[0], (None, docs[5][1]), (None, f"{prose(90)} {item} {prose(90)}")]
    out = decoded_results(spark, tmp_path, [*dropped, *docs, *unnamed, *same_id], item)
    assert sorted(out, key=str) == sorted([*docs, *unnamed, same_id[0]], key=str)


def test_passages_are_cut_from_documents_with_benchmark_items_too(spark, tmp_path):
    _, prose = invented_prose(15)
    item, passage = prose(60), prose(60)
    leaks = {i: f"{prose(90)} {item} {passage} {prose(90)}" for i in (1, 2, None)}
    clean = {i: f"{prose(90)} {passage} {prose(90)}" for i in (8, 9)}
    docs = spark.createDataFrame([*leaks.items(), *clean.items()], "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    cut = corpus_pipeline.remove_repeated_passages(spark, docs, str(tmp_path)).localCheckpoint()
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert [i for i, t in texts.items() if passage[9:-9] in t] == [8] and texts[8] == clean[8]
    assert len([i for i, t in texts.items() if item[9:-9] in t]) == 1
    left = corpus_pipeline.remove_benchmark_documents(spark, cut, str(tmp_path))
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {8, 9}
