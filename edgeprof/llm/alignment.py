"""How the tokens of two tokenizers line up over the same texts.

The tokens of both are intervals on one axis of bytes. Sorted by start, a new group
begins wherever a start reaches the largest end so far, so groups are the shortest
stretches that both tokenizers cut alike. Within a group, every token is paired with
those of the other tokenizer that it overlaps.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from edgeprof.llm.common import map_batches, stored

SLICE = 1 << 18           # characters of a text that are encoded at a time
BLOCK = 1 << 18           # bytes of texts that are aligned at a time
MAX_BROADCAST_PAIRS = 2_000_000
LONG_BLANK = 10_000       # white space in a row that the fast encoder of A can't split
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Groups(NamedTuple):
    """Groups of tokens of A and B over the same bytes, and their overlapping pairs."""

    of_a: np.ndarray     # group of each A token, from 0
    of_b: np.ndarray
    pair_a: np.ndarray   # index of the A token of each overlapping pair
    pair_b: np.ndarray
    together: np.ndarray  # whether both tokens of the pair end at the same byte


def align(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Groups:
    """Aligns two rows of tokens, given as sizes in bytes above 0 with equal sums."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a_starts, b_starts = a_ends - a_sizes, b_ends - b_sizes
    starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.concatenate([[False], starts[order][1:] >= reached[:-1]]))
    first = np.searchsorted(b_ends, a_starts, "right")
    overlaps = np.searchsorted(b_starts, a_ends, "left") - first
    pair_a = np.repeat(np.arange(len(a_sizes)), overlaps)
    pair_b = np.arange(len(pair_a)) + np.repeat(first - np.cumsum(overlaps) + overlaps, overlaps)
    return Groups(group[:len(a_sizes)], group[len(a_sizes):], pair_a, pair_b, a_ends[pair_a] == b_ends[pair_b])


class Encoders:
    """A byte-level tokenizer (A) and one of word pieces with byte fallback (B).

    ``a_definition`` is the JSON text of a byte-level BPE model whose ids follow the order
    of its merges; ``b_model`` is a serialized model. Special tokens are plain text.
    """

    def __init__(self, a_definition: str, b_model: bytes):
        # Byte-level models write printable bytes as themselves and the others from U+0100 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = sorted(set(range(256)) - set(shown))
        byte = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(hidden)}
        definition = json.loads(a_definition)
        special = {x["content"] for x in definition.get("added_tokens", [])}
        ranks = {bytes(byte[x] for x in token): number for token, number in definition["model"]["vocab"].items()
                 if token not in special}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_definition = a_definition
        self.long_blank = re.compile(r"\s{%d}" % LONG_BLANK)
        self.b = SentencePieceProcessor(model_proto=b_model)
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.IsByte(k) else piece.replace("▁", " ").encode()
            for k, piece in enumerate(map(self.b.IdToPiece, range(self.b.GetPieceSize())))]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(x) for x in ranks]
        self.b_sizes = np.array([len(x) for x in self.b_bytes], np.int64)
        # Every id as text with what may stand behind it: the next id, the other tokenizer, the next group.
        ids = range(max(len(self.a_sizes), len(self.b_sizes)))
        self.behind = len(ids)
        self.written = np.array([f"{k}{mark}".encode() for mark in ",|;" for k in ids], object)

    @cached_property
    def slow_a(self) -> Tokenizer:
        """A as its own library reads it: slower, but fit for any text."""
        tokenizer = Tokenizer.from_str(self.a_definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of a blank and ``text`` by A and by B; None if either does not stand for these bytes."""
        whole = " " + text
        if len(text) >= LONG_BLANK and self.long_blank.search(text):
            a = self.slow_a.encode(whole, add_special_tokens=False).ids
        else:
            a = self.a.encode_ordinary(whole)
        b, data = self.b.Encode(text), whole.encode()
        if self.a.decode_bytes(a) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
            return None
        return np.array(a, np.int64), np.array(b, np.int64)

    def write(self, a: np.ndarray, b: np.ndarray, groups: Groups) -> np.ndarray:
        """All ids in order of group, those of A first, each with its mark behind it."""
        count = int(groups.of_a[-1]) + 1
        a_last, b_last = (np.cumsum(np.bincount(x, minlength=count)) for x in (groups.of_a, groups.of_b))
        codes = np.empty(len(a) + len(b), np.int64)
        a_marked, b_marked = a.copy(), b.copy()
        a_marked[a_last - 1] += self.behind
        b_marked[b_last - 1] += 2 * self.behind
        codes[np.arange(len(a)) + np.concatenate([[0], b_last])[groups.of_a]] = a_marked
        codes[np.arange(len(b)) + a_last[groups.of_b]] = b_marked
        return self.written[codes]


def slices(text: str) -> Iterator[str]:
    """A long text in parts without the blank between them.

    Cuts are made only where a single blank stands between two other characters that are
    not white space. No token of either tokenizer reaches over the front of such a blank.
    """
    at = 0
    while len(text) - at > SLICE:
        cut = text.find(" ", at + SLICE)
        while 0 <= cut < len(text) - 1 and (text[cut - 1].isspace() or text[cut + 1].isspace()):
            cut = text.find(" ", cut + 1)
        if not 0 <= cut < len(text) - 1:
            break
        yield text[at:cut]
        at = cut + 1
    yield text[at:] if at else text


class Aligned:
    """What is kept of one document while its slices are aligned."""

    def __init__(self) -> None:
        self.n_a = self.n_b = self.n_groups = 0
        self.digest = None
        self.links: list[np.ndarray] = []

    def add(self, a: int, b: int, groups: int, written: bytes, links: np.ndarray) -> None:
        if self.digest is None:
            self.digest = hashlib.sha256()
        else:
            self.digest.update(b";")
        self.digest.update(written[:-1])
        self.n_a, self.n_b, self.n_groups = self.n_a + a, self.n_b + b, self.n_groups + groups
        self.links.append(links)


def align_block(encoders: Encoders, parts: list[tuple[Aligned, np.ndarray, np.ndarray]]) -> None:
    """Aligns the ids of several texts at once; each text begins and ends a group."""
    a, b = (np.concatenate([part[k] for part in parts]) for k in (1, 2))
    groups = align(encoders.a_sizes[a], encoders.b_sizes[b])
    written = encoders.write(a, b, groups)
    links = a[groups.pair_a[groups.together]] << 32 | b[groups.pair_b[groups.together]]
    a_at = b_at = group_at = 0
    for document, a_part, b_part in parts:
        a_to, b_to = a_at + len(a_part), b_at + len(b_part)
        group_to = int(groups.of_a[a_to - 1]) + 1  # one link ends each group
        document.add(len(a_part), len(b_part), group_to - group_at,
                     b"".join(written[a_at + b_at:a_to + b_to]), links[group_at:group_to])
        a_at, b_at, group_at = a_to, b_to, group_to


@cache
def encoders_of(a_definition: str, b_model: bytes) -> Encoders:
    """The encoders of this Python worker, shared by all of its tasks."""
    return Encoders(a_definition, b_model)


def align_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Every document's groups and links between the tokens of A and B.

    Columns: ``row`` (unique), ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256``
    (of all groups written as ``a1,a2|b1;a3|b2,b3``) and ``links``: for each pair of tokens
    that end together, the id of A times 2 to the 32nd plus the id of B, in text order.
    Null and empty texts, and texts that a tokenizer changes, have no tokens and an empty
    digest. Repeated rows give repeated rows. The paths are read by the caller.
    """
    context = docs.sparkSession.sparkContext
    with open(a_path, encoding="utf-8") as a_file, open(b_path, "rb") as b_file:
        models = context.broadcast((a_file.read(), b_file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = encoders_of(*models.value)
        row = TaskContext.get().partitionId() << 40
        ids, found, parts = [], [], []
        waiting = taken = 0  # characters not aligned yet, and of the rows not passed on yet

        def finished() -> pa.RecordBatch:
            if parts:
                align_block(encoders, parts)
            columns = [
                pa.array(range(row, row + len(ids)), pa.int64()), pa.array(ids, pa.int64()),
                *(pa.array([getattr(x, c) for x in found], pa.int64()) for c in ("n_a", "n_b", "n_groups")),
                pa.array([x.digest.hexdigest() if x.digest else "" for x in found], pa.string()),
                pa.array([np.concatenate(x.links) if x.links else [] for x in found], pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                document, own = Aligned(), 0
                for part in slices(text) if text else ():
                    encoded = encoders.encode(part)
                    if encoded is None:  # the text as a whole has no tokens then
                        document = Aligned()
                        del parts[len(parts) - own:]
                        break
                    parts.append((document, *encoded))
                    own, waiting = own + 1, waiting + len(part)
                    if waiting > BLOCK:
                        align_block(encoders, parts)
                        parts, own, waiting = [], 0, 0
                ids.append(doc_id.as_py())
                found.append(document)
                taken += len(text)
                if taken > BLOCK or len(ids) == 1000:
                    yield finished()
                    row += len(ids)
                    ids, found, parts, waiting, taken = [], [], [], 0, 0
        if ids:
            yield finished()

    names = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"]
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(given, run, "row long, doc_id long, n_a long, n_b long, n_groups long, "
                                   "groups_sha256 string, links array<long>")


def count_links(aligned: DataFrame) -> DataFrame:
    """``pair``, its ``count`` over all ``links``, and whether no other pair of its B id has more (``best``)."""
    counts = stored(aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
                    .withColumn("b", F.expr("pair & 4294967295")), "link-counts")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return stored(counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best")),
                  "link-counts")


def alignment_quality(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per document, how well its links agree with those of the whole corpus.

    ``align_documents`` without ``row`` and ``links``, but with ``n_links``, ``n_best`` (links
    that are the most frequent of their B id, ties included) and ``count_sum`` (how often the
    pairs of all its links are linked in the corpus).
    """
    aligned = stored(align_documents(docs, a_path, b_path), "aligned")
    counts = count_links(aligned)
    if counts.count() <= MAX_BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    agreed = (aligned.select("row", F.explode("links").alias("pair")).join(counts, "pair")
              .groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum")))
    none = F.lit(0).cast("long")
    return aligned.select("*", F.size("links").cast("long").alias("n_links")).join(agreed, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
