"""Quality rules whose cutoffs come with a guarantee.

Every document gets counts (words, symbols, repeated lines and phrases). Two
fixed rules reject documents that are too short or mostly repetition. One further
rule rejects when a score, a weighted mean of signals such as the share of capital
letters, reaches a cutoff. Weights and cutoff are chosen on labelled documents,
separately for every stratum (language), so that with confidence ``1 - error`` at most
``max_loss`` of a stratum's good documents are rejected:

* Weights come from the poor documents and a small part of the good ones. The other
  good ones test the cutoff, so the score does not depend on them.
* A cutoff passes when an exact binomial test rules out that it loses more than
  ``max_loss``.
* Cutoffs are tested from the mildest to the strictest, and testing stops at the first
  that fails, so the tests of one stratum share one error level.
* The levels of all strata add up to ``error`` (Bonferroni).

Among the cutoffs that passed, the one is used that rejects most poor documents
over good ones. A stratum with too few labels gets no cutoff and keeps its
documents; with four strata, about 250 good ones are enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeprof.llm.common import map_batches, stored, utf8
from edgeprof.session import ship_package

WHITE_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes that continue a code point

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_punctuation", "n_capitals", "n_digits")

# Signals in thousandths, from 0 to 1000; a higher value speaks against a document.
SIGNALS = {
    "punctuation": "n_punctuation / word_chars",
    "capitals": "n_capitals / word_chars",
    "digits": "n_digits / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
}
LEVELS = 1000
WEIGHING = 8      # one in so many good documents helps to choose the weights
LEAST_SPREAD = 10  # thousandths by which any signal may vary among good documents
MAX_BROADCAST_STRATA = 10_000


def repeated_words(words: list[bytes]) -> int:
    """Number of words that lie in a three-word window found twice or more."""
    n = len(words)
    if n < 4:
        return 0
    codes = {w: i for i, w in enumerate(dict.fromkeys(words))}
    code = np.fromiter(map(codes.__getitem__, words), np.int64, n)
    pairs = code[:-2] * len(codes) + code[1:-1]
    if len(codes) > 2_000_000:  # the three codes together would pass 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs * len(codes) + code[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(n - 2, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift:n - 2 + shift] |= twice
    return int(covered.sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one whole text in UTF-8."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    inner = text.translate(None, WHITE_SPACE)

    def among(chars: bytes) -> int:
        return len(inner) - len(inner.translate(None, chars))

    return (len(words), len(inner) - among(CONTINUATION), among(SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(words),
            len(lines), among(PUNCTUATION), among(CAPITALS), among(DIGITS))


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``doc_id``, ``stratum`` and ``COUNTS`` of every document.

    Null and empty texts count 0 everywhere. Repeated rows give repeated rows.
    Other columns of ``docs`` are not read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_counts(t) for t in batch.column(2).to_pylist()], np.int64)
            columns = rows.reshape(-1, len(COUNTS)).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c) for c in columns)],
                names=["doc_id", "stratum", *COUNTS])

    schema = "doc_id long, stratum string, " + ", ".join(f"{c} long" for c in COUNTS)
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.col(stratum).cast("string").alias("stratum"), utf8("text").alias("text"))
    return map_batches(given, count, schema)


def base_failed() -> F.Column:
    """Too short, or more than half of the words in repeated phrases."""
    return F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p) with k below the mean, summed exactly.

    Terms shrink from k downwards, so the sum stops when they no longer count.
    """
    if k >= n * p:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while k >= 0 and term > total * 1e-12:
        total += term
        term *= k / (n - k + 1) * (1 - p) / p
        k -= 1
    return total


def pick_cutoff(good: np.ndarray, poor: np.ndarray, max_loss: float, error: float) -> int | None:
    """The cutoff of one stratum; None if no cutoff is safe or useful.

    ``good`` and ``poor`` count the labelled documents per level of the score.
    """
    n, lost, caught, best, chosen = int(good.sum()), 0, 0, 0, None
    for level in range(len(good) - 1, 0, -1):
        if not good[level] and not poor[level]:
            continue
        lost, caught = lost + int(good[level]), caught + int(poor[level])
        if not n or binomial_tail(lost, n, max_loss) > error:
            break
        if caught - lost > best:
            best, chosen = caught - lost, level
    return chosen


def fit_cutoffs(measured: DataFrame, labels: DataFrame, max_loss: float = 0.02,
                error: float = 0.05) -> tuple[DataFrame, int]:
    """Weights (columns named like ``SIGNALS``) and ``cutoff`` per stratum, and the number of strata.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor). Rows with a null in
    either are left out; a document labelled twice counts once, as poor if any
    label says so. All labelled documents that pass the fixed rules are used.
    """
    marks = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    labelled = stored(
        measured.where(~base_failed()).join(marks, "doc_id")
        .select("stratum", (F.col("quality") > 0).alias("good"),
                (F.pmod(F.xxhash64("doc_id"), F.lit(WEIGHING)) == 0).alias("weighs"),
                *[signal(name).alias(name) for name in SIGNALS]), "quality-labels")

    def weight(name: str) -> Column:
        """How far poor documents lie above good ones, by the spread of the good ones."""
        good = F.when(F.col("good") & F.col("weighs"), F.col(name))
        above = F.avg(F.when(~F.col("good"), F.col(name))) - F.avg(good)
        return F.when(above > 0, above / (F.var_pop(good) + LEAST_SPREAD ** 2)).otherwise(0.0)

    whole = sum((F.col(name) for name in SIGNALS), F.lit(0.0))
    weights = stored(labelled.groupBy("stratum").agg(*[weight(name).alias(name) for name in SIGNALS])
                     .select("stratum", *[F.when(whole > 0, F.col(name) / whole).otherwise(0.0).alias(name)
                                          for name in SIGNALS]), "quality-weights")
    strata = weights.count()
    of = weights.select(F.col("stratum").alias("of"), F.struct(*SIGNALS).alias("weights"))
    histogram = (
        labelled.where("NOT (good AND weighs)")
        .join(F.broadcast(of) if strata <= MAX_BROADCAST_STRATA else of, F.col("stratum").eqNullSafe(F.col("of")))
        .select("stratum", "good", score({name: F.col(name) for name in SIGNALS}).alias("level"))
        .groupBy("stratum", "level")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("poor")))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        good, poor = (np.bincount(rows["level"], rows[c], LEVELS + 1) for c in ("good", "poor"))
        return pd.DataFrame({"of": [rows["stratum"].iloc[0]], "cutoff": pd.array(
            [pick_cutoff(good, poor, max_loss, error / strata)], "Int64")})

    ship_package(measured.sparkSession)
    cutoffs = histogram.groupBy("stratum").applyInPandas(choose, "of string, cutoff long")
    return (weights.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left")
            .select("stratum", *SIGNALS, "cutoff"), strata)


def score(signals: dict[str, Column]) -> Column:
    """The mean of the signals by the struct ``weights``, as a whole number of thousandths."""
    return F.floor(sum((F.col(f"weights.{name}") * of for name, of in signals.items()), F.lit(0.0))).cast("int")


def signal(name: str) -> F.Column:
    """A signal of ``SIGNALS`` as a whole number of thousandths; 0 for a text without words."""
    share, _, whole = SIGNALS[name].partition(" / ")
    return F.expr(f"CAST(CASE WHEN {whole} > 0 THEN least({LEVELS}, {LEVELS} * {share} DIV {whole}) "
                  "ELSE 0 END AS INT)")


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_loss: float = 0.02,
          error: float = 0.05) -> DataFrame:
    """``measure`` with ``base_failed`` and the verdict ``kept`` for every document.

    ``kept`` is never null. Without labels only the fixed rules decide.
    """
    measured = stored(measure(docs, stratum), "quality-counts")
    cutoffs, strata = fit_cutoffs(measured, labels, max_loss, error)
    cutoffs = cutoffs.select(F.col("stratum").alias("of"), F.struct(*SIGNALS).alias("weights"), "cutoff")
    if strata <= MAX_BROADCAST_STRATA:
        cutoffs = F.broadcast(cutoffs)
    reached = F.coalesce(score({name: signal(name) for name in SIGNALS}) >= F.col("cutoff"), F.lit(False))
    return (measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "stratum", *COUNTS, base_failed().alias("base_failed"),
                    (~(base_failed() | reached)).alias("kept")))
