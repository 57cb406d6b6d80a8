"""Spelling variants: words of a corpus that differ by one letter, grouped under a form.

Candidates come from asymmetric chunks. The shorter word of a pair is cut into two
halves; one inserted, deleted or replaced letter leaves one half as it is, so the
longer word holds that half among its own pieces, moved by one place at most. As the
changed half keeps one of its own halves too, the join is on both: about three quarters
of a word. Every candidate pair is then verified inside the join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeprof.llm.common import map_batches, stored

SLICE = 1 << 20   # characters split into words at a time
COMBINE = 1 << 24  # characters whose words are counted together before they are passed on

# Every character as one byte: letters stay, A-Z become small, all others turn into blanks.
LETTERS = bytes(c + 32 if 0x41 <= c <= 0x5A else c if 0x61 <= c <= 0x7A or c >= 0xC0 else 0x20
                for c in range(256))


def slices(text: str) -> Iterator[bytes]:
    """The text's letters in UTF-8 with blanks between words, in slices that cut no word."""
    letters = text.encode("latin-1", "replace").translate(LETTERS)
    at = 0
    while at < len(letters):
        end = letters.find(b" ", at + SLICE)
        end = len(letters) if end < 0 else end
        yield letters[at:end].decode("latin-1").encode()
        at = end


def count_text(counts: Counter, doc_id: int | None, text: str, slip_every: int) -> None:
    """Adds the words of one text to ``counts``, each with its simulated slip, if it has one.

    The checksum of ``<doc_id>:<word>`` decides whether a word loses a letter in this
    document, and which one. With ``slip_every`` 0 no word does.
    """
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for letters in slices(text):
        words = letters.split()
        counts.update(words)
        if not slip_every:
            continue
        sums = np.fromiter(map(zlib.crc32, words, repeat(start)), np.int64, len(words))
        for at in np.flatnonzero(sums % slip_every == 0):
            word = words[at].decode()
            gone = int(sums[at]) % len(word)
            counts[words[at]] -= 1
            counts[(word[:gone] + word[gone + 1:]).encode()] += 1


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3,
                slip_every: int = 0) -> DataFrame:
    """``word`` and ``n``, its occurrences, for words that are long and frequent enough.

    A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are
    lower-cased. Null and empty texts have no words, and repeated rows count each time.
    With ``slip_every`` about one in so many words of a document loses a letter first,
    which gives a corpus with known misspellings.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, read = Counter(), 0

        def counted() -> pa.RecordBatch:
            kept = [(w.decode(), n) for w, n in counts.items() if n]
            kept = [(w, n) for w, n in kept if len(w) >= least_length]
            return pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())],
                names=["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                count_text(counts, doc_id.as_py(), text, slip_every)
                read += len(text)
                if read > COMBINE:
                    yield counted()
                    counts, read = Counter(), 0
        yield counted()

    given = docs.where("text <> ''").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    return (map_batches(given, count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def chunk_keys(words: DataFrame, longer: int) -> DataFrame:
    """``word``, ``n`` and four ``key`` rows for partners that are ``longer`` letters shorter.

    With ``longer`` 0 these are the chunks that a word offers. With 1 they are the pieces
    of a word at the places where chunks of a word one letter shorter may lie.
    """
    # A partner of m letters has halves of h and m - h letters. Those are cut again after q and p letters.
    cut = words.selectExpr("word", "n", f"char_length(word) - {longer} AS m").selectExpr(
        "*", "m DIV 2 AS h", "m DIV 4 AS q", "(m - m DIV 2) DIV 2 AS p")

    def piece(start: str, length: str) -> str:
        return f"substring(word, CAST({start} AS INT), CAST({length} AS INT))"

    behind = f"h + 1 + {longer}"  # where the second half starts if the first one was changed
    first, second = piece("1", "h"), piece(behind, "m - h")
    keys = [(first, piece("h + 1", "p")), (first, piece(f"h + p + 1 + {longer}", "m - h - p")),
            (second, piece("1", "q")), (second, piece(f"q + 1 + {longer}", "h - q"))]
    hashes = ", ".join(f"xxhash64({k}, m, {half}, {rest})" for k, (half, rest) in enumerate(keys))
    return cut.selectExpr("word", "n", f"explode(array({hashes})) AS key")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` that differ by one letter, in both directions.

    Columns: ``word``, ``n``, ``near`` and ``near_n``.
    """
    chunks = chunk_keys(words, 0)
    others = [chunks.select("key", F.col("word").alias("near"), F.col("n").alias("near_n")),
              chunk_keys(words, 1).select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))]
    same, longer = (chunks.join(other, "key").where(where).select("word", "n", "near", "near_n")
                    for other, where in zip(others, (
                        "word < near AND levenshtein(word, near, 1) = 1", "levenshtein(word, near, 1) = 1")))
    pairs = same.union(longer).distinct()
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it by following ``form``.

    Every step leads to a word at least twice as frequent, so chains are short. Each
    round doubles how far a word has come.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = reached.join(onward, "root", "left")
        step = stored(moved.select("word", F.coalesce("further", "root").alias("root"),
                                   F.col("further").isNotNull().alias("moved")), "spelling-roots")
        reached = step.select("word", "root")
        if not step.where("moved").head(1):
            return reached


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3,
                      slip_every: int = 0, times: int = 2) -> DataFrame:
    """One row per word of the corpus with the more frequent word it may be a variant of.

    Columns: ``word``; ``form``, its most frequent near word (the first in code-point
    order on ties) if that is at least ``times`` as frequent, else null; ``root``, the end
    of the chain of forms, or the word itself; ``n``; ``n_near``, its number of near
    words; ``form_n``. An empty corpus gives no rows. Other parameters as in ``count_words``.
    """
    words = stored(count_words(docs, least_length, least_count, slip_every), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    formed = stored(
        words.join(near, "word", "left")
        .withColumn("chosen", F.expr(f"-best.less >= {times} * n"))
        .select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                F.when(F.col("chosen"), F.col("best.near")).alias("form"),
                F.when(F.col("chosen"), -F.col("best.less")).alias("form_n")), "spelling-forms")
    roots = last_forms(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
