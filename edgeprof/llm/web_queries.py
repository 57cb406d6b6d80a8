"""Queries over web pages, embeddings and a language model of the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeprof.llm.common import read
from edgeprof.llm.html_text import extract_texts
from edgeprof.llm.language_model import score_documents
from edgeprof.llm.urls import PathRule, judge_urls, mine_rules
from edgeprof.llm.vector_search import top_products

ADDRESS_RULES = (
    PathRule("allow", "com", "/"),
    PathRule("block", "example.com", "/en/"),
    PathRule("allow", "www.example.com", "/en/"),
    PathRule("block", "net", "/es/"),
    PathRule("block", "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on each page's address, by given rules or by mined ones.

    A page with the id of a document that is labelled poor or toxic counts as one to block.
    """
    pages = read(spark, folder, "pages")
    labels = read(spark, folder, "labels").select(
        F.col("doc_id").alias("page_id"), F.expr("quality = 0 OR toxic = 1").alias("blocked"))
    return judge_urls(pages, ADDRESS_RULES, mine_rules(pages, labels))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best rows for every 50th vector, by the inner product of 1/256 steps."""
    vectors = read(spark, folder, "embeddings").where(
        "embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf'))")
    vectors = vectors.select("vec_id", F.expr(
        "transform(embedding, x -> CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT))").alias("vector"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length."""
    return extract_texts(read(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a word-pair model of all documents."""
    return score_documents(read(spark, folder, "documents"))
