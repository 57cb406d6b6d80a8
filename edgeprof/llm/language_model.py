"""Scores documents by a word-pair language model of the whole corpus.

The model is stupid backoff: a word after another scores the share of the pair among
all pairs that begin alike; if no other document has the pair, it scores 0.4 times the
word's own share. A document's score is the sum of the logarithms.

Every word counts for itself. The most frequent words have short codes and their counts
are in every task, so a pair of them is one 32-bit number; other words go by 64-bit
hashes, and their counts stay in a table. Pairs are dealt by hash into parts; each part
has the count table of its pairs, to which the pairs of all documents are joined, and
gives every document's share of the sum. Where that needs the count of a rarer word, the
word is joined to the table of words afterwards. The few pairs that make up a noticeable
part of the corpus are counted first and scored where they are found, so no part of the
data waits for them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeprof.llm.common import map_batches, stored, utf8

WORDS = 65_535       # most frequent words, with codes from 1
COMMON = 4096        # a pair is common from one in so many pairs of the corpus
PAIRS_IN_PART = 1 << 22
BACKOFF = np.log10(0.4)


def split(text: bytes) -> list[bytes]:
    """Words with A-Z in lower case."""
    return text.lower().split()


def hashed(word: bytes) -> int:
    """The number of a word without a code, above all codes."""
    return xxhash.xxh3_64_intdigest(word) | 1 << 63


def word_counts(texts: DataFrame) -> tuple[dict[bytes, int], np.ndarray, int, DataFrame]:
    """Codes of the most frequent words, the count of each code (0 for code 0), the
    number of all words, and the table of all words by hash (``word``, ``n``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: Counter = Counter()
            for text in batch.column(1).to_pylist():
                total.update(split(text))
            numbers = np.fromiter(map(hashed, total), np.uint64, len(total)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.binary()), pa.array(numbers), pa.array(list(total.values()), pa.int64())],
                names=["text", "word", "n"])

    counts = stored(map_batches(texts, count, "text binary, word long, n long")
                    .groupBy("text", "word").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    # Only words above the count that at most so many words exceed come to the driver.
    held = sorted(counts.groupBy("n").agg(F.count("*").alias("words")).collect(), reverse=True)
    least = next((r.n for r, upto in zip(held, accumulate(r.words for r in held)) if upto > WORDS), 0)
    top = sorted(counts.where(F.col("n") > least).collect(), key=lambda r: (-r.n, r.text))
    return ({bytes(r.text): k for k, r in enumerate(top, 1)}, np.array([0, *(r.n for r in top)]), total,
            counts.select("word", "n"))


def coded_pairs(texts: list[bytes], codes: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of words with codes per text: the pair, the text's place and the count, by pair."""
    words = [np.fromiter((codes.get(w, 0) for w in split(text)), np.uint64) for text in texts]
    both = [(w[:-1] > 0) & (w[1:] > 0) for w in words]
    pairs = np.concatenate([np.empty(0, np.uint64),
                            *((w[:-1] << np.uint64(16) | w[1:])[b] for w, b in zip(words, both))])
    place = np.repeat(np.arange(len(texts), dtype=np.uint64), [int(b.sum()) for b in both])
    found, count = np.unique(pairs << np.uint64(32) | place, return_counts=True)
    return (found >> np.uint64(32)).astype(np.uint32), (found & np.uint64(0xFFFFFFFF)).astype(np.uint32), count


def mixed(pairs: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair of word numbers."""
    out = (pairs[:, 0] * np.uint64(0x9E3779B97F4A7C15)) ^ pairs[:, 1]
    out = (out ^ out >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ out >> np.uint64(32)


def rarer_pairs(texts: list[bytes], codes: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``coded_pairs`` for pairs with a word that has no code, as two numbers each.

    A first word without a code makes a pair with 0.
    """
    held, place = [np.empty((0, 2), np.uint64)], []
    for text in texts:
        words = np.array([0, *(codes.get(w) or hashed(w) for w in split(text))], np.uint64)
        pairs = np.stack([words[:-1], words[1:]], axis=1)
        held.append(pairs[(pairs > WORDS).any(axis=1)])
        place.append(len(held[-1]))
    pairs, place = np.concatenate(held), np.repeat(np.arange(len(texts)), place)
    key = mixed(pairs)
    order = np.lexsort((place, key))
    key, place = key[order], place[order]
    new = np.flatnonzero(np.concatenate([np.ones(min(1, len(key)), bool),
                                         (key[1:] != key[:-1]) | (place[1:] != place[:-1])]))
    return pairs[order[new]], place[new], np.diff(np.append(new, len(key)))


def pair_scores(pairs: np.ndarray, own: np.ndarray, total: np.ndarray, words: np.ndarray,
                size: int) -> np.ndarray:
    """Logarithms of the backoff scores. ``own`` counts a pair in the document, ``total``
    in the corpus, ``words`` each word with a code and ``size`` all words."""
    first, second = pairs >> 16, pairs & 0xFFFF
    return np.where(total > own, np.log10(total / np.maximum(words[first], 1)),
                    BACKOFF + np.log10(np.maximum(words[second], 1) / max(1, size)))


def common_pairs(texts: DataFrame, codes, words: np.ndarray, size: int) -> dict[int, int]:
    """Counts of the pairs that make up one in ``COMMON`` of the corpus or more.

    Only words as frequent as that can form them, which leaves few pairs to count, and
    there can't be more than ``COMMON``.
    """
    least = max(2, size // COMMON)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = words >= least
        for batch in batches:
            pairs, _, n = coded_pairs(batch.column(1).to_pylist(), codes.value)
            near = often[pairs >> 16] & often[pairs & 0xFFFF]
            pairs, place = np.unique(pairs[near], return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs.astype(np.int64)),
                 pa.array(np.bincount(place, n[near], len(pairs)).astype(np.int64))], names=["pair", "n"])

    rows = (map_batches(texts, count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least).collect())
    return {r.pair: r.n for r in rows}


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``score`` (sum of log10) and ``word_score`` (per word).

    Every row gets its own score, rows that repeat an id too. Texts without words, null
    included, score 0 and have a null ``word_score``.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), utf8("text").alias("text"),
                        F.col("doc_id").cast("long").alias("doc_id"))
    context = docs.sparkSession.sparkContext
    vocabulary, words, size, counts = word_counts(texts)
    codes = context.broadcast(vocabulary)
    common = common_pairs(texts, codes, words, size)
    known = np.array(sorted(common), np.uint32)
    known_counts = np.array([common[k] for k in known.tolist()], np.int64)
    parts = size // PAIRS_IN_PART + 1
    part_of = lambda pairs: (pairs * np.uint32(2654435761) >> np.uint32(8)) % np.uint32(parts)

    def directly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What a document's first word, if it has a code, and its common pairs score."""
        for batch in batches:
            texts = batch.column(1).to_pylist()
            pairs, place, own = coded_pairs(texts, codes.value)
            near = np.isin(pairs, known)
            pairs, place, own = pairs[near], place[near], own[near]
            total = known_counts[np.searchsorted(known, pairs)]
            score = np.bincount(place, own * pair_scores(pairs, own, total, words, size), len(texts)).astype(float)
            first = [codes.value.get(w[0], 0) if w else -1 for w in (t.lower().split(None, 1) for t in texts)]
            first = np.array(first, np.int64)
            score += np.where(first < 1, 0, np.log10(np.maximum(words[first], 1) / max(1, size)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([len(t.split()) for t in texts], pa.int64()),
                 pa.array(score, pa.float64())], names=["row", "doc_id", "n_words", "score"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The other pairs of a batch, one row for each part of the pairs; pairs with rarer
        words have parts of their own, after the others."""
        for batch in batches:
            texts, rows, out = batch.column(1).to_pylist(), np.asarray(batch.column(0)), []
            pairs, place, own = coded_pairs(texts, codes.value)
            rare = ~np.isin(pairs, known)
            pairs, place, own = pairs[rare], place[rare], own[rare]
            more = rarer_pairs(texts, codes.value)
            for base, part, (pairs, place, own) in (
                    (0, part_of(pairs), (pairs, place, own)),
                    (parts, (mixed(more[0]) % np.uint64(parts)).astype(np.int64), more)):
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                for k in np.flatnonzero(np.diff(cuts)):
                    mine = order[cuts[k]:cuts[k + 1]]
                    who, at = np.unique(place[mine], return_inverse=True)
                    out.append((base + int(k), rows[who].tobytes(), pairs[mine].tobytes(),
                                at.astype("u2").tobytes(), own[mine].astype("u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 5,
                                                [pa.int64()] + [pa.binary()] * 4)],
                names=["part", "rows", "pairs", "place", "own"])

    def join(held: pd.DataFrame) -> pd.DataFrame:
        """Counts the pairs of one part and scores them for each document.

        A row with a ``word`` still lacks ``times`` the logarithm of that word's count.
        """
        rows, place, base = [], [], 0
        for ids, at in zip(held["rows"], held["place"]):
            rows.append(np.frombuffer(ids, np.int64))
            place.append(np.frombuffer(at, "u2").astype(np.int64) + base)
            base += len(rows[-1])
        rows, place = np.concatenate(rows), np.concatenate(place)
        own = np.concatenate([np.frombuffer(x, "u4") for x in held["own"]]).astype(np.int64)
        coded = held["part"].iloc[0] < parts
        pairs = np.concatenate([np.frombuffer(x, np.uint32 if coded else np.uint64) for x in held["pairs"]])
        pairs = pairs if coded else pairs.reshape(-1, 2)
        table, at = np.unique(pairs if coded else mixed(pairs), return_inverse=True)
        total = np.bincount(at, own, len(table))[at]
        if coded:
            score = np.bincount(place, own * pair_scores(pairs, own, total, words, size), base)
            return pd.DataFrame({"row": rows, "score": score, "word": pd.array([None] * base, "Int64"), "times": 0})
        start = pairs[:, 0] == 0
        seen = (total > own) & ~start
        score = np.where(seen, np.log10(total), np.where(start, 0, BACKOFF) - np.log10(size))
        word, times = np.where(seen, pairs[:, 0], pairs[:, 1]), np.where(seen, -own, own)
        short = word <= WORDS
        score[short] += np.where(seen, -1, 1)[short] * np.log10(words[word[short].astype(np.int64)])
        lacks = ~short
        return pd.DataFrame({
            "row": np.concatenate([rows, rows[place[lacks]]]),
            "score": np.concatenate([np.bincount(place, own * score, base), np.zeros(lacks.sum())]),
            "word": pd.arrays.IntegerArray(
                np.concatenate([np.zeros(base, np.int64), word[lacks].view(np.int64)]),
                np.arange(base + lacks.sum()) < base),
            "times": np.concatenate([np.zeros(base, np.int64), times[lacks]])})

    dealt = map_batches(texts, deal, "part long, rows binary, pairs binary, place binary, own binary")
    rest = stored(dealt.groupBy("part").applyInPandas(join, "row long, score double, word long, times long"),
                  "pair-scores")
    lacking = (rest.where("word IS NOT NULL").join(counts, "word")
               .select("row", (F.col("times") * F.log10("n")).alias("score")))
    rest = rest.where("word IS NULL").select("row", "score").union(lacking)
    direct = map_batches(texts, directly, "row long, doc_id long, n_words long, score double")
    whole = direct.unionByName(rest, allowMissingColumns=True).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.sum("score").alias("score"))
    return whole.select("doc_id", "n_words", "score",
                        F.when(F.col("n_words") > 0, F.col("score") / F.col("n_words")).alias("word_score"))
