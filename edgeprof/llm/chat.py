"""Conversations as training text with a loss mask.

A turn is written as ``<|turn|>role``, a line break, the text and ``</s>`` with a line
break. Control strings inside roles and texts get a backslash after their first
character (one more if they have some), so no text can end its turn or start another,
and reading the result back gives the very same turns.

Texts are never joined one by one. The lengths of all segments of a batch give their
places, and one gather copies headers and contents into the final buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeprof.llm.common import map_batches

TURN, END = "<|turn|>", "</s>\n"
# Control strings of this template and of others whose tokenizers may read the result:
# the first character, backslashes added before, and the rest.
CONTROL = r"([<\[])(\\*)(\|turn\|>|/s>|/?INST\])"
ESCAPED = re.compile(r"([<\[])\\(\\*)(\|turn\|>|/s>|/?INST\])")
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(CONTROL), F.lit(r"$1\\$2$3"))


def escape_role(role: Column) -> Column:
    """A role must also stay on its line."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    turns = []
    for turn in formatted.split(TURN)[1:]:
        role, _, text = turn.removesuffix(END).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


def whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, sorted by conversation, cut only between conversations."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0).to_pylist()
        last = ids.index(ids[-1])
        if last or held and held[-1].column(0)[-1].as_py() != ids[0]:
            yield pa.concat_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.concat_batches(held)


def assemble(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Whole conversations (``conv_id``, ``role``, ``text``, ``learned``) as one row each."""
    fixed = [TURN.encode(), b"\n", END.encode()]
    columns = [batch.column(k).cast(pa.large_binary()) for k in (1, 2)]
    starts, lengths, pools = [], [], [np.frombuffer(b"".join(fixed), np.uint8)]
    for column in columns:
        at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        starts.append(at[:-1] - at[0] + sum(map(len, pools)))
        lengths.append(np.diff(at))
        pools.append(np.frombuffer(column.buffers()[2] or b"", np.uint8)[at[0]:at[-1]])
    n, places = batch.num_rows, np.cumsum([0, *map(len, fixed)])
    source = np.stack([np.full(n, places[0]), starts[0], np.full(n, places[1]), starts[1],
                       np.full(n, places[2])], axis=1).ravel()
    length = np.stack([np.full(n, len(fixed[0])), lengths[0], np.full(n, len(fixed[1])), lengths[1],
                       np.full(n, len(fixed[2]))], axis=1).ravel()
    place = np.concatenate([[0], np.cumsum(length)])  # of every segment in the result
    buffer = pa.allocate_buffer(int(place[-1]))
    scatter = np.repeat(source - place[:-1], length) + np.arange(place[-1])
    np.take(np.concatenate(pools), scatter, out=np.frombuffer(buffer, np.uint8))

    ids = np.array(batch.column(0).to_pylist(), object)
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    ends = np.concatenate([first, [n]])
    text_at = place[5 * ends].astype(np.int32)
    texts = pa.StringArray.from_buffers(len(first), pa.py_buffer(text_at), buffer)
    learned = np.asarray(batch.column(3).to_numpy(zero_copy_only=False), bool)
    begin = place[:-1].reshape(n, 5)[:, 3] - np.repeat(text_at[:-1], np.diff(ends))
    mask_at = pa.array(np.concatenate([[0], np.cumsum(learned)])[ends], pa.int32())
    lists = [pa.ListArray.from_arrays(mask_at, pa.array(x[learned], pa.int64()))
             for x in (begin, begin + lengths[1])]
    return pa.RecordBatch.from_arrays(
        [batch.column(0).take(pa.array(first)), pa.array(np.diff(ends), pa.int64()), texts, *lists],
        names=["conv_id", "n_turns", "formatted", "loss_starts", "loss_ends"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns``, ``formatted`` and the loss mask.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The mask covers the texts of
    assistant turns: bytes of the UTF-8 text from ``loss_starts`` to ``loss_ends``. Null
    roles and texts are empty. Turns without a number come first, equal numbers are
    ordered by role and text, and repeated rows stay. Rows without a conversation form
    one of their own.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(assemble, whole_conversations(batches))

    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select(F.col("conv_id").cast("long").alias("conv_id"), escape_role(F.col("role")).alias("role"),
                    escape(F.col("text")).alias("text"), (F.col("role") == LEARNED_ROLE).alias("learned")))
    return map_batches(rows, build, "conv_id long, n_turns long, formatted string, "
                                    "loss_starts array<long>, loss_ends array<long>")
