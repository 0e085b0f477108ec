"""Chats as training text: turns between markers, which a reader recovers exactly.

The grammar: a user's turn is ``[INST]text[/INST]``, a system turn
``<<SYS>>text<</SYS>>``, an assistant's ``<s>text</s>``, and one of any other role
``[TURN]role[TEXT]text[/TURN]``. Inside roles and texts, a backslash after the
first character of a marker makes it ordinary text; one that is there already gets
another. The reader takes one such backslash away.

Texts are written as they are, if they can be. Each piece of a chat is parsed again
and compared with its turns, and what doesn't come back is escaped until it does.

Chats are written in pieces of whole turns, dealt by chat and turn, so that a very
long chat is spread over many tasks and never held in one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role, text

MARKERS = {"user": ("[INST]", "[/INST]"), "system": ("<<SYS>>", "<</SYS>>"), "assistant": ("<s>", "</s>")}
OTHER_OPEN, OTHER_TEXT, OTHER_CLOSE = "[TURN]", "[TEXT]", "[/TURN]"
_ALL = [m for pair in MARKERS.values() for m in pair] + [OTHER_OPEN, OTHER_TEXT, OTHER_CLOSE]
_REST = "|".join(re.escape(marker[1:]) for marker in _ALL)
ESCAPABLE = re.compile(rf"([<\[])(\\*)({_REST})")
ESCAPED = re.compile(rf"([<\[])\\(\\*)({_REST})")
#: A piece ends with the turn that reaches so many characters.
PIECE = 1 << 18


def escape(text: str) -> str:
    return ESCAPABLE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def render_turn(role: str, text: str) -> tuple[str, int]:
    """The turn between its markers, and where its text starts."""
    if role in MARKERS:
        opening, closing = MARKERS[role]
    else:
        opening, closing = OTHER_OPEN + role + OTHER_TEXT, OTHER_CLOSE
    return opening + text + closing, len(opening)


def parse(text: str) -> list[Turn]:
    """The turns of a formatted text; ValueError if it isn't one."""
    turns, at = [], 0

    def until(marker: str) -> str:
        nonlocal at
        end = text.find(marker, at)
        if end < 0:
            raise ValueError(f"{marker} is missing after character {at}.")
        found, at = text[at:end], end + len(marker)
        return unescape(found)

    while at < len(text):
        role = next((role for role, (opening, _) in MARKERS.items() if text.startswith(opening, at)), None)
        if role:
            at += len(MARKERS[role][0])
            turns.append((role, until(MARKERS[role][1])))
        elif text.startswith(OTHER_OPEN, at):
            at += len(OTHER_OPEN)
            turns.append((until(OTHER_TEXT), until(OTHER_CLOSE)))
        else:
            raise ValueError(f"No turn starts at character {at}.")
    return turns


def comes_back(text: str, turns: list[Turn]) -> bool:
    try:
        return parse(text) == turns
    except ValueError:
        return False


def render(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted turns, and (start, end) of each assistant's text in them."""
    written = list(turns)
    while True:
        text, spans = "", []
        parts = [render_turn(*turn) for turn in written]
        text = "".join(part for part, _ in parts)
        if comes_back(text, turns):
            break
        # A turn that alone comes back can't disturb its neighbours.
        wrong = [i for i, turn in enumerate(turns) if not comes_back(parts[i][0], [turn])]
        for i in wrong:
            written[i] = escape(written[i][0]), escape(written[i][1])
    at = 0
    for (role, content), (part, start) in zip(written, parts):
        if role == "assistant":
            spans.append((at + start, at + start + len(content)))
        at += len(part)
    return text, spans


def write_chats(turns: DataFrame, path: str) -> None:
    """Format ``turns`` (conv_id, turn, role, text; a row each) and write them to ``path``.

    Turns are ordered by turn, then role and text; null turns come first. Every row
    is a turn, repeated or not. Null roles and texts count as empty; a null conv_id
    is a chat like any other. Other columns are ignored.

    Writes Parquet: conv_id, piece (in order within a chat), text, and trained: the
    (start, end) characters of the assistants' texts.
    """
    order = ["conv_id", "turn", "role", "text_order"]
    sorted_turns = (
        turns.select(
            F.col("conv_id").cast("long"),
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        # Stands for the text where turns are dealt, so that no whole texts are sampled.
        .withColumn("text_order", F.struct(F.substring("text", 1, 32), F.xxhash64("text")))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("conv_id", "role", "text")
    )

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for conv_id, some in _pieces(frames):
            text, spans = render(some)
            trained = [{"start": start, "end": end} for start, end in spans]
            ids = pd.array([conv_id], dtype="Int64")
            yield pd.DataFrame({"conv_id": ids, "piece": number, "text": text, "trained": [trained]})
            number += 1

    schema = "conv_id long, piece long, text string, trained array<struct<start: int, end: int>>"
    sorted_turns.mapInPandas(pieces, schema).write.parquet(path)


def _pieces(frames: Iterable[pd.DataFrame]) -> Iterator[tuple[int | None, list[Turn]]]:
    """Neighbouring turns of one chat, up to the length of a piece."""
    current, turns, length = None, [], 0
    for frame in frames:
        ids = frame["conv_id"].astype("Int64")
        for conv_id, role, text in zip((None if i is pd.NA else int(i) for i in ids), frame["role"], frame["text"]):
            if turns and (conv_id != current or length >= PIECE):
                yield current, turns
                turns, length = [], 0
            current = conv_id
            turns.append((role, text))
            length += len(text)
    if turns:
        yield current, turns


def read_chats(spark: SparkSession, path: str) -> DataFrame:
    """What the formatted chats below ``path`` say, read back from their texts: a row per chat.

    conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per turn),
    loss_chars and loss_sha256 (characters and digest of the trained texts, without
    escapes), and formatted_chars. Digests are of UTF-8, in lower-case hex.

    A digest runs over a whole chat in order, so a chat's pieces pass through one
    task, one at a time.
    """

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chat = None
        for frame in frames:
            done = []
            ids = frame["conv_id"].astype("Int64")
            for conv_id, text, trained in zip((None if i is pd.NA else int(i) for i in ids), frame["text"], frame["trained"]):
                if chat is None or chat.conv_id != conv_id:
                    if chat:
                        done.append(chat.row())
                    chat = _Chat(conv_id)
                chat.add(text, [(span["start"], span["end"]) for span in trained])
            yield _frame(done)
        if chat:
            yield _frame([chat.row()])

    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    pieces = spark.read.parquet(path).repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return pieces.select("conv_id", "text", "trained").mapInPandas(digests, schema)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})


class _Chat:
    """Running totals and digests of one chat."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.turns = self.loss_chars = self.chars = 0
        self.said, self.trained = sha256(), sha256()

    def add(self, text: str, spans: list[tuple[int, int]]) -> None:
        for role, content in parse(text):
            self.turns += 1
            self.said.update(f"{role}\n{content}\n".encode())
        for start, end in spans:
            content = unescape(text[start:end])
            self.loss_chars += len(content)
            self.trained.update(content.encode())
        self.chars += len(text)

    def row(self) -> tuple:
        digests = self.said.hexdigest(), self.trained.hexdigest()
        return self.conv_id, self.turns, digests[0], self.loss_chars, digests[1], self.chars
