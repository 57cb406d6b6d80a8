"""Packing tokenized documents into training sequences of one length.

A document that is longer than a sequence is first cut into full ones. What is left
of all documents is packed by best fit decreasing: from the longest piece to the
shortest, each goes to the open sequence that it fills best. Pieces are dealt into
groups of bounded size, and each group is packed on its own; only lengths take part,
never the tokens.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken._tiktoken import CoreBPE
from tokenizers import Tokenizer

from edgeprof.llm.common import map_batches, stored, utf8
from edgeprof.session import ship_package

GROUP = 50_000  # pieces packed together


END = b"\xff"  # stands for the end of a word; no UTF-8 text holds this byte


def byte_pairs(definition: str) -> CoreBPE | None:
    """The merges of a tokenizer definition for use on the bytes of single words.

    None unless it is a byte-level model that marks word ends and numbers its tokens in
    the order of its merges; only then does the lowest id tell which pair comes next.
    """
    model = json.loads(definition)["model"]
    suffix, vocabulary = model.get("end_of_word_suffix"), model.get("vocab")
    merged = [vocabulary["".join(x.split(" ") if isinstance(x, str) else x)] for x in model.get("merges", [])]
    if not suffix or not merged or any(a >= b for a, b in pairwise(merged)):
        return None
    # Byte-level models write printable bytes as themselves and the others from U+0100 on.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    byte = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(hidden)}
    ids = {}
    for token, number in sorted(vocabulary.items(), key=lambda x: x[1]):
        bare = token.removesuffix(suffix) or token
        if not all(x in byte for x in bare):
            return None
        ids[bytes(byte[x] for x in bare) + END * (bare != token)] = number
    return CoreBPE(ids, {}, r"\S+")


class WordIds(dict):
    """Token ids of words as little-endian 32-bit integers, kept for words seen before.

    For tokenizers that drop white space, never join what stands around it, and cut
    between a letter and a mark. So ``end.`` is looked up as ``end`` and ``.``. Latin
    letters stay as they are but for their case, so they go straight to the merges.
    """

    MOST = 1_000_000
    LONGEST = 200  # bytes of a word that is merged here, in time that grows with their square
    MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # ASCII marks but for the apostrophe

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        self.tokenizer = Tokenizer.from_str(definition)
        named = [re.escape(x.content.encode()) for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.named = re.compile(b"|".join(named) or b"(?!)")
        self.pairs = byte_pairs(definition)
        normalizer = self.tokenizer.normalizer
        self.lower = normalizer is not None and normalizer.normalize_str("A") == "a"

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.MOST:
            self.clear()
        bare = word.rstrip(self.MARKS)
        if self.pairs and 0 < len(bare) <= self.LONGEST and not self.named.search(word):
            text = bare.decode()
            letters = text.lower() if self.lower else text
            if letters.isalpha() and (text.isascii() or max(text) < "\u0250"):
                ids = self.pairs.encode_single_piece(letters.encode() + END)
                found = struct.pack(f"<{len(ids)}I", *ids)
                if len(bare) < len(word):
                    found += self[word[len(bare):]]
                self[word] = found
                return found
        ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        self[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found


@cache
def word_ids(definition: str) -> WordIds:
    """The words that this Python worker knows, shared by all of its tasks."""
    return WordIds(definition)


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, length: int,
             with_ids: bool = True) -> DataFrame:
    """Every document's tokens with ``end_id`` behind them, in pieces of up to ``length``.

    Columns: ``doc_id``, ``start`` (tokens before the piece), ``length``, ``doc_tokens``,
    ``ids_crc32`` and, unless turned off, ``ids`` (little-endian 32-bit integers). A null
    text counts as empty and has the end token alone. ``tokenizer`` is the path of a definition that the
    caller can read; it travels to the workers with the job.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(definition.value)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = b"".join(map(words.__getitem__, text.split())) + end
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at:at + 4 * length]
                    rows.append((doc, at // 4, len(piece) // 4, len(ids) // 4, zlib.crc32(piece),
                                 *[piece] * with_ids))
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    names = ["doc_id", "start", "length", "doc_tokens", "ids_crc32"] + ["ids"] * with_ids
    types = [pa.int64()] * 5 + [pa.binary()] * with_ids
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    return map_batches(given, cut, "doc_id long, start long, length long, doc_tokens long, ids_crc32 long"
                       + ", ids binary" * with_ids)


class OpenSequences:
    """Open sequences by the room they have left, in a segment tree over the room.

    A node counts the open sequences below it, so the tightest that still takes a piece
    is found in as many steps as the tree is deep.
    """

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(self.leaves)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node //= 2

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Removes the sequence with the smallest room of at least ``least``."""
        node = least + self.leaves
        if not self.count[node]:
            while node > 1 and (node % 2 or not self.count[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.open[room].pop()


def best_fit(lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence (from 0) and offset in it of every piece, none longer than ``length``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms, made = OpenSequences(length), 0
    for piece in np.argsort(-lengths, kind="stable"):
        need = int(lengths[piece])
        room, into = rooms.take(need) or (length, made)
        made += into == made
        sequence[piece], offset[piece] = into, length - room
        if room > need:
            rooms.add(room - need, into)
    return sequence, offset


def pack(pieces: DataFrame, length: int) -> DataFrame:
    """``pieces`` (any columns with ``length``) with ``sequence_id`` and ``offset``.

    ``pieces`` must give the same rows whenever it is read.
    """
    groups = pieces.count() // GROUP + 1

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order, ignore_index=True)
        sequence, offset = best_fit(rows["length"].to_numpy(), length)
        return rows.assign(sequence_id=sequence * groups + rows["pack_group"], offset=offset).drop(
            columns="pack_group")

    order = [name for name in ("doc_id", "start", "length") if name in pieces.columns]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    ship_package(pieces.sparkSession)
    return (pieces.withColumn("pack_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
            .groupBy("pack_group").applyInPandas(fill, f"{schema}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 4096,
                   end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in a training sequence.

    Columns as in ``tokenize`` (``ids`` only if asked for), then ``sequence_id`` and
    ``offset``. Sequences have no gaps before their last token. ``tokenizer`` defaults to
    the word tokenizer in the folder that ``TOKENIZER_DIR`` names. Rows that repeat an id
    are packed like any other.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(tokenize(docs, path, end_id, length, with_ids), "pieces"), length)
