"""Conversations as training text, cut into windows of a token budget.

Running sums of turn lengths choose how many whole turns a window takes. Every window
repeats the system turn and a little history; only assistant turns that are new in
a window count for the loss, so each is learnt once. Turns stream through in order:
a conversation of any length needs memory for its system turn, the history and one window.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autostar.llm.token_shards import pieces_of, read_ranks

START, END = "<|turn|>", "<|end|>"
#: Strings that chat templates use as controls, without their first character.
_CONTROLS = r"\|[a-z_]+\|>|/?s>|</?SYS>>|/?INST\]"
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_CONTROLS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_CONTROLS})")
_TURN = re.compile(rf"{re.escape(START)}(.*)\n(?s:(.*?)){re.escape(END)}\n")


def escape(text: str) -> str:
    """Put a backslash after the first character of every control string."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_back(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


_WINDOW = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("n_tokens", pa.int64()), ("fresh", pa.int64()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
_SCHEMA = "conv_id bigint, window bigint, text string, n_tokens bigint, fresh bigint, loss array<struct<start:bigint,end:bigint>>"


class _Windows:
    """Lays out the turns of one conversation after the other."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.open(None)

    def open(self, conv_id) -> None:
        self.conv_id, self.number, self.system = conv_id, 0, None
        self.past: deque = deque()
        self.fresh: list = []
        self.tokens = 0

    def turn(self, role: str, text: str, tokens: int) -> dict | None:
        """Add a turn; returns the window that had no room for it, if any."""
        done = self.close() if self.fresh and self.tokens + tokens > self.budget else None
        if not self.fresh:
            fixed = self.system[2] if self.system else 0
            while self.past and fixed + sum(t[2] for t in self.past) + tokens > self.budget:
                self.past.popleft()
            self.tokens = fixed + sum(t[2] for t in self.past)
        self.fresh.append((role, text, tokens))
        self.tokens += tokens
        return done

    def close(self) -> dict:
        parts, loss, at, repeated = [], [], 0, [*([self.system] if self.system else []), *self.past]
        for i, (role, text, _) in enumerate([*repeated, *self.fresh]):
            if i == len(repeated):
                fresh = at
            head, body = f"{START}{_role(role)}\n", escape(text)
            if i >= len(repeated) and role == "assistant":
                loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts += (head, body, f"{END}\n")
            at += len(head) + len(body) + len(END) + 1
        row = {"conv_id": self.conv_id, "window": self.number, "text": "".join(parts), "n_tokens": self.tokens, "fresh": fresh, "loss": loss}
        if not self.number and self.fresh[0][0] == "system":
            self.system = self.fresh.pop(0)
        self.past.extend(self.fresh)
        while self.past and sum(t[2] for t in self.past) > self.history:
            self.past.popleft()
        self.number, self.fresh, self.tokens = self.number + 1, [], 0
        return row


def format_windows(conversations: DataFrame, budget: int = 2048, history: int = 256, vocabulary: str | None = None) -> DataFrame:
    """Windows of training text from ``conversations`` (conv_id, turn, role, text).

    Turns go by ``turn``, equal ones by role and text, null first; null roles and texts are empty;
    repeated rows are repeated turns. A window holds the conversation's opening system turn, up to ``history`` tokens of whole turns
    before it, and new turns up to ``budget`` tokens in all, though always one new turn, however long.
    Tokens are counted with the rank file ``vocabulary`` (byte_bpe_50k.tiktoken in TOKENIZER_DIR by default), template
    marks not included.

    Returns ``conv_id``, ``window`` (from 0), ``text``, ``n_tokens``, ``fresh`` (the character where new turns begin)
    and ``loss``, the (start, end) of each text to learn. Control strings inside texts carry a backslash that
    :func:`unescape` removes. Other columns are ignored; an empty table gives no windows.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    shared, job = conversations.sparkSession.sparkContext.broadcast(ranks), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, layout, rows = pieces_of(job, shared.value, "<u4"), _Windows(budget, history), []
        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != layout.conv_id:
                    if layout.fresh:
                        rows.append(layout.close())
                    layout.open(conv_id)
                rows.append(layout.turn(role or "", text or "", len(pieces.ids(text or "")) // 4))
            rows = [r for r in rows if r]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _WINDOW)
                rows = []
        if layout.fresh:
            yield pa.RecordBatch.from_pylist([layout.close()], _WINDOW)

    turns = conversations.select(F.col("conv_id").cast("bigint"), "turn", "role", "text")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.drop("turn").mapInArrow(run, _SCHEMA)


def new_turns(text: str, fresh: int) -> list[tuple[str, str]]:
    """The (role, text) of the turns that a window adds, read from its text."""
    return [(_role_back(role), unescape(body)) for role, body in _TURN.findall(text, fresh)]


def window_digests(windows: DataFrame) -> DataFrame:
    """Read conversations back from their windows; a row for each.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed for every turn),
    ``loss_chars`` and ``loss_sha256`` (of all text to learn, unescaped) and ``formatted_chars``.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for w in batch.to_pylist():
                if current is None or current[0] != w["conv_id"]:
                    rows.append(current)
                    current = [w["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in new_turns(w["text"], w["fresh"]):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode("utf-8"))
                for span in w["loss"]:
                    learnt = unescape(w["text"][span["start"] : span["end"]])
                    current[3] += len(learnt)
                    current[4].update(learnt.encode("utf-8"))
                current[5] += len(w["text"])
            yield table(rows)
            rows = []
        yield table([current])

    def table(rows: list) -> pa.RecordBatch:
        done = [(r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5]) for r in rows if r]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in done], kind) for k, kind in enumerate(kinds)], names)

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return ordered.mapInArrow(run, schema)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` and return what reading the windows back gives, see :func:`window_digests`."""
    return window_digests(format_windows(conversations))
