"""Chat formatting: conversations as one training text each, with a loss mask.

Every turn is ``<|im_start|>role``, a new line, the text, ``<|im_end|>`` and a new
line. A control string inside a text gets a backslash behind its first character
(one more if it has some already), so it no longer acts as one and can be
restored exactly. The loss mask covers the texts of the assistant's turns.

A batch of conversations is assembled by columns: all segments' lengths, their
running sum and the place of every byte are numpy arrays, and headers and texts
are copied into one preallocated Arrow buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.text_arrays import Texts

HEAD, BREAK, TAIL = b"<|im_start|>", b"\n", b"<|im_end|>\n"
LOSS_ROLE = "assistant"
BATCH_BYTES = 4 << 20

#: Control strings of common chat templates, after their first character.
_REST = r"(\|[A-Za-z0-9_]+\|>|/?s>|/?INST\]|<SYS>>|</SYS>>)"
ESCAPE = (r"([<\[])(\\*)" + _REST, r"\1\\\2\3")
UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _REST)

FORMATTED = "conv_id long, text string, loss array<struct<start: bigint, end: bigint>>"


def escape(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(column, *ESCAPE)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2\3", text)


def _role_names(column: pa.Array) -> pa.Array:
    """Roles on one line: a backslash and a new line are written with a backslash before them."""
    return escape(pc.replace_substring(pc.replace_substring(column, "\\", "\\\\"), "\n", "\\n"))


def read_role(name: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))


def assemble(roles: pa.Array, texts: pa.Array, turns: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Format conversations; ``turns`` are their offsets into ``roles`` and ``texts``.

    Returns the texts, then start, end (in characters) and conversation of every loss span.
    """
    loss = pc.fill_null(pc.equal(roles, LOSS_ROLE), False).to_numpy(zero_copy_only=False)
    role, text = Texts.of(_role_names(pc.fill_null(roles, ""))), Texts.of(escape(pc.fill_null(texts, "")))
    n = len(text)
    fixed = np.frombuffer(HEAD + BREAK + TAIL, np.uint8)
    source = np.concatenate([fixed, role.data, text.data])
    # five segments a turn: where each begins in the source, and its length
    begin = np.empty((n, 5), np.int64)
    begin[:, [0, 2, 4]] = [0, len(HEAD), len(HEAD) + len(BREAK)]
    begin[:, 1] = len(fixed) + role.offsets[:-1]
    begin[:, 3] = len(fixed) + len(role.data) + text.offsets[:-1]
    length = np.empty((n, 5), np.int64)
    length[:, [0, 2, 4]] = [len(HEAD), len(BREAK), len(TAIL)]
    length[:, 1], length[:, 3] = np.diff(role.offsets), np.diff(text.offsets)
    begin, length = begin.ravel(), length.ravel()
    offsets = np.concatenate([[0], np.cumsum(length)])
    out = pa.allocate_buffer(int(offsets[-1]))
    data = np.frombuffer(out, np.uint8)
    np.take(source, np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], length), out=data)

    rows = offsets[5 * turns]
    formatted = pa.LargeStringArray.from_buffers(len(rows) - 1, pa.py_buffer(rows.astype(np.int64)), out)
    characters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    conversation = np.repeat(np.arange(len(turns) - 1), np.diff(turns))[loss]
    base = characters[rows[conversation]]
    at = 5 * np.flatnonzero(loss) + 3
    return formatted, characters[offsets[at]] - base, characters[offsets[at + 1]] - base, conversation


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``text`` and ``loss`` (spans of characters) of every conversation.

    ``turns``: ``conv_id``, ``turn``, ``role``, ``text``. Turns are ordered by
    ``turn``, then role and text; repeated rows are repeated turns. A NULL text or
    role is empty, and turns without a ``conv_id`` form one conversation. A
    conversation is one training text, so it is put together in one task.
    """
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
        .alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["turns"]
            offsets = column.offsets.to_numpy()
            items = column.flatten()
            offsets = offsets - offsets[0]
            roles, texts = items.field("role"), items.field("text")
            sizes = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)])[offsets]
            cuts = np.flatnonzero(np.diff(sizes[:-1] // BATCH_BYTES, prepend=-1))
            for a, b in zip(cuts, [*cuts[1:], len(batch)]):
                first, last = offsets[a], offsets[b]
                text, start, end, row = assemble(roles[first:last], texts[first:last], offsets[a:b + 1] - first)
                spans = pa.StructArray.from_arrays([pa.array(start), pa.array(end)], ["start", "end"])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(row, np.arange(b - a + 1)).astype(np.int32)), spans)
                yield pa.RecordBatch.from_arrays([batch["conv_id"][a:b], text.cast(pa.string()), lists],
                                                 ["conv_id", "text", "loss"])

    return whole.select("conv_id", "turns").mapInArrow(run, FORMATTED)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation, as they were."""
    turns = []
    for part in text.split(HEAD.decode())[1:]:
        role, _, content = part.partition("\n")
        turns.append((read_role(role), unescape(content.removesuffix(TAIL.decode()))))
    return turns


def summarize(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what ``format_conversations`` wrote, read back from its texts and masks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, loss in zip(*(batch[c].to_pylist() for c in ("conv_id", "text", "loss"))):
                turns = read_turns(text)
                learnt = "".join(unescape(text[span["start"]:span["end"]]) for span in loss)
                rows.append({
                    "conv_id": conv_id, "n_turns": len(turns),
                    "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                    "loss_chars": len(learnt), "loss_sha256": hashlib.sha256(learnt.encode()).hexdigest(),
                    "formatted_chars": len(text)})
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
