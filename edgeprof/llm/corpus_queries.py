"""Queries over the ``documents`` table of a data folder, one function each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeprof.llm.alignment import alignment_quality
from edgeprof.llm.common import read
from edgeprof.llm.line_quality import classify
from edgeprof.llm.mixing import mix_sources
from edgeprof.llm.near_duplicates import near_duplicates
from edgeprof.llm.packing import pack_documents
from edgeprof.llm.quality import judge
from edgeprof.llm.secrets import scan_documents
from edgeprof.llm.spelling import spelling_variants
from edgeprof.streaming.batches import lasting_folder


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with source weights 3, 1, 2 in turn takes of each document."""
    mixed = mix_sources(read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in each document.

    The ledger of a folder is kept under the checkpoint folder, so that later runs search only
    new texts, and old ones by new rules."""
    found = scan_documents(read(spark, folder, "documents"), lasting_folder(spark, "secret-ledger", folder))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    spans = F.coalesce("findings", F.expr("filter(findings, x -> false)"), F.array().cast(found.schema["findings"].dataType))
    base = F.filter(spans, lambda x: x["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates(read(spark, folder, "documents"), shingle=3, percent=85)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return pack_documents(read(spark, folder, "documents"), length=4096, end_id=2).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules and the verdict on each document."""
    return judge(read(spark, folder, "documents"), read(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def spelling_forms(spark: SparkSession, folder: str) -> DataFrame:
    """The likely spelling of each word, after about one word in 97 has lost a letter.

    The lost letters stand for misspellings, whose right forms are known.
    """
    return spelling_variants(read(spark, folder, "documents"), slip_every=97)


def tokenizer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece tokenizer line up in each document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return alignment_quality(read(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                             os.path.join(tokenizers, "piece_bpe_32k.model"))


def line_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document by its lines, learned from four fifths of the labels."""
    return classify(read(spark, folder, "documents"), read(spark, folder, "labels"))
