"""Conversations as training text that parses back to exactly the same turns.

Instructions are written ``[INST]role, line break, text[/INST]`` and answers of the
assistant ``<s>text</s>``. Rendered text is parsed again by the grammar below
and compared with the source. Where a text holds control strings of its own
and comes back changed, its control strings get a backslash more, until the
result is identical.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANSWER = "assistant"

#: One turn: an answer, or a role and its text.
TURN = re.compile(r"<s>(?P<answer>.*?)</s>|\[INST\](?P<role>[^\n]*)\n(?P<text>.*?)\[/INST\]", re.S)

#: A control string, with the backslashes that escape it.
CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")

Turn = tuple[str, str]


def escape(text: str) -> str:
    """Adds a backslash to each control string."""
    return CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    """Takes a backslash from each control string that has one."""
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _plain_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _render_turn(role: str, text: str) -> str:
    return f"<s>{text}</s>" if role == ANSWER else f"[INST]{_role(role)}\n{text}[/INST]"


def parse(formatted: str) -> tuple[list[Turn], list[tuple[int, int]]]:
    """The turns of a formatted conversation, and where the answers' texts stand in it.

    Raises ValueError if anything but whole turns is found.
    """
    turns, answers, at = [], [], 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        if found["answer"] is not None:
            answers.append(found.span("answer"))
            turns.append((ANSWER, unescape(found["answer"])))
        else:
            turns.append((_plain_role(found["role"]), unescape(found["text"])))
        at = found.end()
    return turns, answers


def _returns(rendered: str, turns: list[Turn]) -> bool:
    try:
        return parse(rendered)[0] == turns
    except ValueError:
        return False


def render(turns: list[Turn]) -> str:
    """The formatted conversation; texts are escaped only where parsing would change them."""
    parts = []
    for role, text in turns:
        written = text
        while not _returns(part := _render_turn(role, written), [(role, text)]):
            if written != text:
                raise ValueError("a turn does not survive formatting")
            written = escape(text)
        parts.append(part)
    formatted = "".join(parts)
    if not _returns(formatted, turns):
        raise ValueError("a conversation does not survive formatting")
    return formatted


def format_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans) of every conversation of ``conversations`` (conv_id, turn, role, text).

    ``loss_spans`` are the (start, stop) characters of ``formatted`` to learn
    from: the answers' texts. Rows are ordered by turn, ties by role and text,
    and repeated rows are turns of their own. Null roles and texts are empty;
    rows without a conv_id form one conversation. Other columns are ignored.
    """

    def run(batches):
        for batch in batches:
            texts, spans = [], []
            for turns in batch.column("turns"):
                formatted = render([(t["role"], t["text"]) for t in turns.as_py()])
                texts.append(formatted)
                spans.append([{"start": a, "stop": b} for a, b in parse(formatted)[1]])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(texts, pa.string()), pa.array(spans, kind)], ["conv_id", "formatted", "loss_spans"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(run, f"conv_id {kind}, formatted string, loss_spans array<struct<start: long, stop: long>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """(conv_id, turns, learned, formatted_chars): turns and text under the loss mask, recovered from the formatted text alone."""

    def run(batches):
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            turns = [[{"role": r, "text": t} for r, t in parse(x)[0]] for x in texts]
            learned = ["".join(unescape(x[s["start"] : s["stop"]]) for s in spans) for x, spans in zip(texts, batch.column("loss_spans").to_pylist(), strict=True)]
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(turns, kind), pa.array(learned, pa.string()), pa.array([len(x) for x in texts], pa.int64())],
                ["conv_id", "turns", "learned", "formatted_chars"],
            )

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(run, f"conv_id {kind}, turns array<struct<role: string, text: string>>, learned string, formatted_chars long")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats all conversations and digests what is read back from the result."""
    back = read_back(format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
