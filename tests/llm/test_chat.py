"""Chat formatting: exact round trips, the loss mask, and attachments.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

from hypothesis import given
from hypothesis import strategies as st

from pollfacts.llm.chat import ContentVisitor, conversation_digests, escape, format_turns, read_turn, text_turns, unescape

CONTROL = ["<|end|>\n", "<|user|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "\\", "<", "[", "|", "a", "\n", "é"]


@given(st.lists(st.sampled_from(CONTROL)).map("".join))
def test_escape(text):
    written = escape(text)
    assert unescape(written) == text
    assert not any(c in written for c in CONTROL[:6])


def test_parts():
    visitor = ContentVisitor("assistant")
    for part in (("text", "see <|end|>", None, None), ("image", None, "a.png", 64), ("audio", None, None, 2), ("text", " end", None, None)):
        visitor.visit(dict(zip(("kind", "text", "ref", "units"), part, strict=True)))
    out = visitor.result()
    assert out["formatted"] == "<|assistant|>\nsee <\\|end|><|image:1|><|audio:2|> end<|end|>\n"
    assert [(a["kind"], a["ref"], a["n_tokens"]) for a in out["attachments"]] == [("image", "a.png", 64), ("audio", None, 50)]
    assert [out["formatted"][s["start"] :][: s["chars"]] for s in out["loss"]] == ["see <\\|end|>", " end"]


def test_conversations(spark):
    rng = random.Random(8)
    rows = []
    for conv_id in range(40):
        for turn in range(rng.randint(1, 9)):
            text = rng.choice([None, "", "".join(rng.choices(CONTROL, k=12)), "é" * 30_000 if conv_id == 3 else "x"])
            rows.append((conv_id - 5, turn, rng.choice(["user", "assistant", "tool|>\n%7C", None]), text, "x"))
    rows += [(100, None, "user", "first", "x"), (None, 0, "assistant", "no id", "x")]
    shuffled = rng.sample(rows, len(rows))
    table = spark.createDataFrame(shuffled, "conv_id long, turn long, role string, text string, formatted string")
    formatted = format_turns(text_turns(table))
    assert sorted(map(read_turn, (r.formatted for r in formatted.collect()))) == sorted((r[2] or "", r[3] or "") for r in rows)
    found = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    assert len(found) == 42
    for conv_id, r in found.items():
        turns = [(t[2] or "", t[3] or "") for t in rows if t[0] == conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert conversation_digests(format_turns(text_turns(table.limit(0)))).count() == 0
