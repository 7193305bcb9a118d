"""Chat turns with typed content parts as training text, with a loss mask.

A turn's content is a list of parts: text, images, audio and documents.  A visitor flattens them in order:
text is kept, and each attachment becomes a placeholder whose reference and token count are recorded
beside the text.  A turn is written as ``<|role|>``, a line break, its content, ``<|end|>`` and a line break.

A text may itself hold control strings, of this template or another.  Each gets a backslash behind its first
character, one more if there are some already; reading takes one away.  So formatting loses nothing, and no
user can end a turn.  Only the text of assistant turns lies under the loss mask.

Each turn is one row of the output, and a conversation is its rows in order: however long it is, no task
has to hold it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"
LEARNED_ROLE = "assistant"
#: Tokens that a model's encoder makes of an attachment, per unit: image patch, second of audio, document page.
UNIT_TOKENS = {"image": 1, "audio": 25, "document": 600}
PARTS = "array<struct<kind:string,text:string,ref:string,units:long>>"
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"
_escape = re.compile(rf"([<\[])(\\*){_CONTROL}")
_unescape = re.compile(rf"([<\[])\\(\\*){_CONTROL}")
_turn = re.compile(r"<\|([^|]*)\|>\n(.*)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return _escape.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return _unescape.sub(r"\1\2", text)


class ContentVisitor:
    """Flattens the parts of one turn into ``pieces``, the spans to learn, and ``attachments``."""

    def __init__(self, role: str):
        self.learned = role == LEARNED_ROLE
        self.pieces = [f"<|{quote(role, safe=' ')}|>\n"]
        self.length = len(self.pieces[0])
        self.loss: list[dict] = []
        self.attachments: list[dict] = []

    def _add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def visit(self, part: dict) -> None:
        kind = part["kind"] or "text"
        if kind == "text":
            self.text(part["text"] or "")
        elif kind in UNIT_TOKENS:
            self.attachment(kind, part["ref"], part["units"])
        else:
            raise ValueError(f"unknown kind of content part: {kind}")

    def text(self, text: str) -> None:
        written = escape(text)
        if self.learned and written:
            self.loss.append({"start": self.length, "chars": len(written)})
        self._add(written)

    def attachment(self, kind: str, ref: str | None, units: int | None) -> None:
        tokens = UNIT_TOKENS[kind] * int(units or 0)
        self.attachments.append({"kind": kind, "ref": ref, "start": self.length, "n_tokens": tokens})
        self._add(f"<|{kind}:{len(self.attachments)}|>")

    def result(self) -> dict:
        self._add(END)
        return {"formatted": "".join(self.pieces), "loss": self.loss, "attachments": self.attachments}


FORMATTED = (
    "formatted string, loss array<struct<start:int,chars:int>>, "
    "attachments array<struct<kind:string,ref:string,start:int,n_tokens:long>>"
)


def format_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, formatted, loss, attachments`` for each row of ``turns`` (``conv_id, turn, role, parts``).

    ``parts`` has the type ``PARTS``; ``loss`` and ``attachments`` name places in ``formatted`` by code point.  Null roles,
    parts and texts count as empty, and unknown kinds of parts are an error.  Other columns are ignored; repeated rows stay.
    """

    @F.pandas_udf(f"struct<{FORMATTED.replace(' string', ':string').replace(' array', ':array')}>")
    def written(roles: pd.Series, contents: pd.Series) -> pd.DataFrame:
        rows = []
        for role, parts in zip(roles, contents, strict=True):
            visitor = ContentVisitor(role or "")
            for part in parts if parts is not None else ():
                visitor.visit(part)
            rows.append(visitor.result())
        return pd.DataFrame(rows, columns=["formatted", "loss", "attachments"])

    return turns.select("conv_id", "turn", written("role", F.col("parts").cast(PARTS)).alias("w")).select("conv_id", "turn", "w.*")


def text_turns(conversations: DataFrame) -> DataFrame:
    """Turns whose content is the one column ``text``, in the shape that ``format_turns`` takes."""
    none = F.lit(None)
    part = F.struct(F.lit("text").alias("kind"), "text", none.cast("string").alias("ref"), none.cast("long").alias("units"))
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; placeholders of attachments stay in the text."""
    role, text = _turn.fullmatch(formatted).groups()
    return unquote(role), unescape(text)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and sum them up, one row for each ``conv_id``.

    ``turns_sha256`` covers role, line break, text and line break of each turn, ``loss_sha256`` all text under the loss mask;
    ``loss_chars`` and ``formatted_chars`` count code points.  Turns are taken by ``turn``, nulls first, and equal ones by
    their formatted text.  A task streams over the turns and holds one batch, also of the longest conversation.
    """
    key = F.col("conv_id").cast("string").alias("conv_id")
    ordered = formatted.select(key, "turn", "formatted", "loss").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "formatted").drop("turn")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None
        done: list[tuple] = []

        def close() -> None:
            if state:
                n, turns, learned, loss, length = state
                done.append((now, n, turns.hexdigest(), learned, loss.hexdigest(), length))

        for batch in batches:
            for conv_id, piece, spans in zip(batch["conv_id"], batch["formatted"], batch["loss"], strict=True):
                if state is None or conv_id != now:
                    close()
                    now, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(piece)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                for span in spans:
                    learned = unescape(piece[span["start"] : span["start"] + span["chars"]])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(piece)
            yield pd.DataFrame(done, columns=names)
            done.clear()
        close()
        yield pd.DataFrame(done, columns=names)

    schema = "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.mapInPandas(digest, schema).withColumn("conv_id", F.col("conv_id").cast("long"))
