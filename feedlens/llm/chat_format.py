"""Chat transcripts from typed content parts.

A turn's content is a list of parts: text, image, audio or document. A visitor
flattens the parts in order into one string, in which attachments are
placeholders, and records what each placeholder stands for and how many model
tokens it expands to. Control strings inside texts are escaped, so the output
can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, LINE = "<|im_start|>", "<|im_end|>", "<|nl|>"
#: Pixels along one side of an image patch, audio tokens per second, and tokens per document page.
PATCH, PER_SECOND, PER_PAGE = 28, 25, 768
#: Type of the ``parts`` column. ``size`` is (width, height), (seconds) or (pages).
PARTS = "array<struct<kind:string,text:string,ref:string,size:array<double>>>"
_TURN = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*)" + re.escape(CLOSE) + r"\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without any ``<|``: each gets a backslash inside, and escaped ones one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class Flattener:
    """Visits the parts of one turn and collects the string, its text spans and its attachments."""

    def __init__(self, role: str, learned: bool) -> None:
        # A role is one line: its line breaks become placeholders.
        self.out = [OPEN, LINE.join(escape(line) for line in role.split("\n")), "\n"]
        self.at = sum(map(len, self.out))
        self.learned, self.spans, self.attachments = learned, [], []

    def _add(self, text: str) -> None:
        self.out.append(text)
        self.at += len(text)

    def visit(self, part: dict) -> None:
        kind = part["kind"] or "text"
        handler = getattr(self, f"visit_{kind}", None)
        if handler is None:
            raise ValueError(f"unknown content part: {kind}")
        handler(part)

    def visit_text(self, part: dict) -> None:
        start = self.at
        self._add(escape(part["text"] or ""))
        if self.learned and self.at > start:
            self.spans.append({"start": start, "end": self.at})

    def visit_image(self, part: dict) -> None:
        width, height = part["size"] or (PATCH, PATCH)
        self._attach("image", part, ceil(width / PATCH) * ceil(height / PATCH))

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, ceil((part["size"] or (1,))[0] * PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, ceil((part["size"] or (1,))[0]) * PER_PAGE)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": kind, "ref": part["ref"], "at": self.at, "tokens": tokens})
        self._add(f"<|{kind}|>")

    def close(self) -> str:
        self._add(CLOSE + "\n")
        return "".join(self.out)


_MADE = pa.schema(
    [
        ("formatted", pa.string()),
        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("at", pa.int64()), ("tokens", pa.int64())]))),
    ]
)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = []
        for role, parts in zip(batch.column("role").to_pylist(), batch.column("parts").to_pylist()):
            turn = Flattener(role or "", role == "assistant")
            for part in parts or []:
                turn.visit(part)
            made.append({"formatted": turn.close(), "loss": turn.spans, "attachments": turn.attachments})
        told = pa.RecordBatch.from_pylist(made, schema=_MADE)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), *told.columns], names=["conv_id", "turn", *_MADE.names])


def format_turns(turns: DataFrame) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``parts`` of type :data:`PARTS`), one row each.

    Returns ``conv_id``, ``turn``; ``formatted``, which joined by turn is the
    conversation's transcript; ``loss``, the spans in it that a model learns
    from, which are the texts of assistant turns; ``attachments`` in order, with
    the position of their placeholder and their number of tokens. Positions
    count characters. Null roles, parts and texts are empty. Other columns are ignored.
    """
    columns = [F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.col("role").cast("string"), F.col("parts").cast(PARTS)]
    schema = "conv_id bigint, turn bigint, formatted string, loss array<struct<start:bigint,end:bigint>>, "
    schema += "attachments array<struct<kind:string,ref:string,at:bigint,tokens:bigint>>"
    return turns.select(*columns).mapInArrow(_format, schema)


def text_turns(turns: DataFrame) -> DataFrame:
    """Turns with a plain ``text`` column as turns with one text part."""
    part = F.struct(F.lit("text").alias("kind"), F.col("text").cast("string").alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("size"))
    return turns.select("conv_id", "turn", "role", F.array(part).cast(PARTS).alias("parts"))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and content of a formatted turn, unescaped; placeholders stay in the content."""
    role, content = _TURN.fullmatch(formatted).groups()
    return unescape(role.replace(LINE, "\n")), unescape(content)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    now, open_, done = None, False, []

    def start(conv: int | None) -> list:
        return [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]

    def told() -> pa.RecordBatch:
        rows = [[c.hexdigest() if hasattr(c, "hexdigest") else c for c in row] for row in done]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    for batch in batches:
        for conv, formatted, loss in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss")]):
            if not open_ or conv != now[0]:
                if open_:
                    done.append(now)
                now, open_ = start(conv), True
            role, text = read_turn(formatted)
            learned = [unescape(formatted[s["start"] : s["end"]]) for s in loss]
            now[1] += 1
            now[2].update(f"{role}\n{text}\n".encode())
            for part in learned:
                now[3] += len(part)
                now[4].update(part.encode())
            now[5] += len(formatted)
        if done:
            yield told()
            done.clear()
    if open_:
        done.append(now)
        yield told()


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and digest every conversation, one row each.

    Returns ``conv_id``; ``n_turns``; ``turns_sha256`` over role, line break,
    content, line break of each turn; ``loss_chars`` and ``loss_sha256`` of the
    text to learn from; ``formatted_chars``. Turns stream through their task in
    order, so a conversation is never held whole. Equal turn numbers are ordered
    by their formatted text. Turns without a conv_id form one conversation.
    """
    dealt = formatted.select("conv_id", "turn", "formatted", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return dealt.mapInArrow(_read_back, schema)
