"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Signals of the line and of both neighbours, each as one of
eight levels, speak for one or the other, and lines next to each other tend to agree.
The chance of each line being good, given all lines of its document, comes from a
forward and a backward pass; weighted by length, these chances make up the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeprof.llm.common import map_batches, stored, utf8

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
BEYOND_ASCII = bytes(range(0x80, 0x100))

# What is known of a line, each as a share from 0 to 1.
SIGNALS = ("punctuation", "symbols", "capitals", "digits", "beyond_ascii", "repeated_words",
           "marks_alone", "word_length", "words", "seen_before", "text_words")
EDGES = np.array([0.01, 0.03, 0.07, 0.15, 0.3, 0.5, 0.75])  # where the next level begins
LEVELS = len(EDGES) + 1
NEIGHBOURS = (0, -1, 1)  # the line itself, the one before and the one after


def text_levels(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Levels of all signals (lines by signals) and the length in bytes of each line with words.

    A text without words counts as one empty line.
    """
    lines = [line for line in text.split(b"\n") if line.strip()] or [b""]
    seen: set[bytes] = set()
    rows, total = [], 0
    for line in lines:
        words = line.split()
        size, count = max(1, len(line)), max(1, len(words))

        def share(chars: bytes) -> float:
            return (len(line) - len(line.translate(None, chars))) / size

        alone = sum(not w.strip(PUNCTUATION) for w in words) if b" | " in line or share(PUNCTUATION) > 0.1 else 0
        rows.append((share(PUNCTUATION), share(SYMBOLS), share(CAPITALS), share(DIGITS), share(BEYOND_ASCII),
                     1 - len(set(words)) / count, alone / count, size / count / 20,
                     len(words) / (len(words) + 20), float(line in seen)))
        seen.add(line)
        total += len(words)
    values = np.array(rows)
    values = np.column_stack([values, np.full(len(rows), total / (total + 100))])
    return np.searchsorted(EDGES, values, "right").astype(np.uint8), np.array([max(1, len(x)) for x in lines], "<u4")


def line_levels(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``levels`` (one byte per line and signal) and ``sizes`` (little-endian 32-bit)."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_levels(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([x[k].tobytes() for x in found], pa.binary()) for k in (0, 1))],
                names=["doc_id", "levels", "sizes"])

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    return map_batches(given, measure, "doc_id long, levels binary, sizes binary")


class Lines(NamedTuple):
    """The lines of many documents, from the document with most lines to the one with fewest."""

    features: np.ndarray  # a row for each signal of the line and its neighbours: places in the weights
    sizes: np.ndarray
    starts: np.ndarray    # first line of each document
    counts: np.ndarray    # lines of each document
    order: np.ndarray     # place of each document in what was given


def gather(levels: list[bytes], sizes: list[bytes]) -> Lines:
    """Lines of documents as ``line_levels`` gives them."""
    counts = np.array([len(x) // 4 for x in sizes], np.int64)
    order = np.argsort(-counts, kind="stable")
    counts = counts[order]
    starts = np.cumsum(counts) - counts
    own = np.frombuffer(b"".join(levels[k] for k in order), np.uint8).reshape(-1, len(SIGNALS)).astype(np.int16)
    places = np.arange(own.shape[1]) * (LEVELS + 1)
    features = []
    for k, step in enumerate(NEIGHBOURS):
        there = np.roll(own, -step, axis=0)
        if step:  # a level of its own where no line stands
            there[starts if step < 0 else starts + counts - 1] = LEVELS
        features.append((there + places + k * own.shape[1] * (LEVELS + 1)).T.astype(np.int16))
    return Lines(np.vstack(features), np.frombuffer(b"".join(sizes[k] for k in order), "<u4"), starts, counts, order)


class Chain(NamedTuple):
    """Weights of the random field; above 0 speaks for good lines."""

    weights: np.ndarray   # of each level of each signal and neighbour
    bias: float
    stay: np.ndarray      # for two bad lines and for two good lines in a row


def pass_on(odds: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """What one line's log-odds of being good say about the line beside it."""
    return np.logaddexp(odds + stay[1], 0) - np.logaddexp(odds, stay[0])


def messages(chain: Chain, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """For each line, the log-odds from its start up to it, and those from behind it."""
    own = sum((chain.weights[row] for row in lines.features), np.full(lines.features.shape[1], chain.bias))
    ahead, behind = own.copy(), np.zeros(len(own))
    longest = int(lines.counts[0]) if len(lines.counts) else 0
    active = np.searchsorted(-lines.counts, -np.arange(longest), "left")  # documents with more than so many lines
    for step in range(1, longest):
        at = lines.starts[:active[step]] + step
        ahead[at] += pass_on(ahead[at - 1], chain.stay)
    for step in range(1, longest):
        count = active[step]
        at = lines.starts[:count] + lines.counts[:count] - 1 - step
        behind[at] = pass_on(own[at + 1] + behind[at + 1], chain.stay)
    return ahead, behind


def chance(odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -odds))


def score(chain: Chain, lines: Lines) -> np.ndarray:
    """The mean chance of a good line of each document, by length, in the order first given."""
    ahead, behind = messages(chain, lines)
    good = chance(ahead + behind) * lines.sizes
    scores = np.empty(len(lines.counts))
    if len(scores):
        scores[lines.order] = np.add.reduceat(good, lines.starts) / np.add.reduceat(
            lines.sizes.astype(float), lines.starts)
    return np.clip(scores, 0, 1)


def fit(lines: Lines, good: np.ndarray, steps: int = 200, rate: float = 0.1, decay: float = 1.0) -> Chain:
    """The chain that makes the labels likeliest, all lines of a document having its label.

    Gradient ascent with a step size of its own for every weight; ``decay`` pulls weights
    towards 0 as much as that many lines would.
    """
    places = len(NEIGHBOURS) * len(SIGNALS) * (LEVELS + 1)
    values = np.zeros(places + 3)
    mean, square = np.zeros(places + 3), np.zeros(places + 3)
    label = np.repeat(good[lines.order].astype(float), lines.counts)
    last = np.zeros(len(label), bool)
    last[lines.starts + lines.counts - 1] = True
    front = np.flatnonzero(~last)  # lines with another one behind them
    for step in range(1, steps + 1):
        chain = Chain(values[:places], values[places], values[places + 1:])
        ahead, behind = messages(chain, lines)
        off = label - chance(ahead + behind)
        before, after = ahead[front], (ahead + behind)[front + 1] - pass_on(ahead[front], chain.stay)
        both = np.stack([np.full(len(front), chain.stay[0]), before, after, before + after + chain.stay[1]])
        both = np.exp(both - np.logaddexp.reduce(both, axis=0))
        gradient = np.concatenate([
            sum(np.bincount(row, off, places) for row in lines.features), [off.sum()],
            [(1 - label[front] - both[0]).sum(), (label[front] - both[3]).sum()]])
        gradient = (gradient - decay * values) / max(1, len(label))
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        values = values + rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Chain(values[:places], float(values[places]), values[places + 1:])


def held_out() -> F.Column:
    """One document in five, by the checksum of its id, never teaches the classifier."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def classify(docs: DataFrame, labels: DataFrame, cutoff: float = 0.3, max_documents: int = 5_000,
             max_lines: int = 1_000) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``cutoff`` on) of every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor; nulls are left out, and a
    document labelled twice counts as poor if any label says so). The classifier learns
    from a sample of at most ``max_documents`` labelled documents of at most ``max_lines``
    lines that are not held out; every document is scored whole. Null and empty texts
    count as one empty line. Without labels every score is 0.5.
    """
    measured = stored(line_levels(docs), "line-levels")
    marks = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
             .groupBy("doc_id").agg((F.min("quality") > 0).alias("good")))
    sample = (measured.where(~held_out() & (F.octet_length("sizes") <= 4 * max_lines)).join(marks, "doc_id")
              .orderBy(F.xxhash64("doc_id"), "levels").limit(max_documents)
              .select("levels", "sizes", "good").toPandas())
    lines = gather(*([bytes(x) for x in sample[c]] for c in ("levels", "sizes")))
    chain = measured.sparkSession.sparkContext.broadcast(fit(lines, sample["good"].to_numpy(bool)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score(chain.value, gather(batch.column(1).to_pylist(), batch.column(2).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return map_batches(measured, judge, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= cutoff).cast("int").alias("predicted"))
