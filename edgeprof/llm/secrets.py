"""Secrets in texts, found once per distinct content.

A text is a blob under its SHA-256 digest. A ledger, a Parquet table, records for every
blob which versions of which rules have searched it, and what they found. A scan applies
to each blob only the rules that the ledger lacks for it, appends what they find, and
joins the findings back to all documents that hold the blob. Everything here is SQL
expressions; no text passes through Python.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeprof.session import run_folder


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches are leftmost and do not overlap; those whose
    ``group`` has fewer than ``least`` characters are dropped afterwards."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    # Up to the END line; without one, header lines and what follows them up to a hyphen.
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
         r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
         r"|\s*+(?:[A-Za-z][A-Za-z-]*+:[^\n]*+\n)*+[^-]*+)", 0, 0),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 0),
)

FINDINGS = "array<struct<start:int,rank:int,kind:string,end:int>>"
LEDGER = f"blob binary, rules array<string>, findings {FINDINGS}"


def version_of(rule: Rule, rank: int) -> str:
    """A short name for a rule as it is. Any change of it gives another, and so does another
    place in the list; new rules belong at its end."""
    whole = repr((rank, rule.pattern, rule.group, rule.least))
    return f"{rule.kind}:{hashlib.sha256(whole.encode()).hexdigest()[:16]}"


def spans(text: Column, rule: Rule, rank: int) -> Column:
    """Where a rule matches, in code points with an exclusive end.

    Splitting at the pattern gives the texts between the matches, so a match starts
    after all earlier pieces and matches.
    """
    whole = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.char_length)
    part = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.char_length)
    between = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    empty = F.expr(f"named_struct('at', 0, 'found', CAST(array() AS {FINDINGS}))")

    def step(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + piece["between"]
        end = start + piece["whole"]
        found = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"),
                                 F.lit(rule.kind).alias("kind"), end.alias("end")))
        kept = F.when(piece["part"] >= rule.least, F.concat(so_far["found"], found))
        return F.struct(end.alias("at"), kept.otherwise(so_far["found"]).alias("found"))

    pieces = F.arrays_zip(F.slice(between, F.lit(1), F.size(whole)).alias("between"),
                          whole.alias("whole"), part.alias("part"))
    found = F.aggregate(pieces, empty, step, lambda end: end["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.expr(f"CAST(array() AS {FINDINGS})"))


def find_secrets(text: Column, rules: tuple[Rule, ...], done: Column) -> Column:
    """What the rules find in a text, without those whose bit is set in ``done``."""
    none = F.expr(f"CAST(array() AS {FINDINGS})")
    return F.concat(*(F.when(F.getbit(done, F.lit(k)) == 0, spans(text, rule, k)).otherwise(none)
                      for k, rule in enumerate(rules)))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; empty where none was written yet."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def blob_of(text: str = "text") -> Column:
    """The content address of a text; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_blobs(docs: DataFrame, ledger: str | None = None,
               rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob`` and ``findings`` once for every distinct text that was ever scanned.

    Findings are ordered by start, then by the order of the rules. ``ledger`` names the table
    to read and extend; without it the scan starts a new one. Copies are dropped before the
    shuffle where they meet in a task. Two scans that extend one ledger at the same time may
    search a text twice, which changes no result.
    """
    spark = docs.sparkSession
    path = ledger or run_folder(spark, "secret-ledger")
    versions = [version_of(rule, k) for k, rule in enumerate(rules)]

    def searched_by(k: int) -> Column:
        return F.array_contains("rules", versions[k])

    ranks = range(len(rules))
    bits = reduce(add, (F.when(searched_by(k), F.lit(1 << k)).otherwise(F.lit(0)) for k in ranks)).cast("long")
    seen = read_ledger(spark, path).groupBy("blob").agg(F.bit_or(bits).alias("done"))
    texts = docs.select(blob_of().alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    due = (texts.groupBy("blob").agg(F.any_value("text").alias("text")).join(seen, "blob", "left")
           .withColumn("done", F.coalesce("done", F.lit(0).cast("long"))).where(F.col("done") < (1 << len(rules)) - 1))
    applied = F.array_compact(F.array(*(F.when(F.getbit("done", F.lit(k)) == 0, versions[k]) for k in ranks)))
    (due.select("blob", applied.alias("rules"), find_secrets(F.col("text"), rules, F.col("done")).alias("findings"))
     .write.mode("append").parquet(path))

    def is_current(finding: Column) -> Column:
        return reduce(or_, (searched_by(k) & (finding["kind"] == rule.kind) for k, rule in enumerate(rules)))

    return (read_ledger(spark, path).select("blob", F.filter("findings", is_current).alias("findings")).groupBy("blob")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("findings")))).alias("findings")))


def scan_documents(docs: DataFrame, ledger: str | None = None,
                   rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``findings`` (null if there are none) for every row of ``docs``.

    Null texts count as empty. Rows that repeat a text share its findings. Other
    columns are not read.
    """
    found = scan_blobs(docs, ledger, rules).where("size(findings) > 0")
    return docs.select("doc_id", blob_of().alias("blob")).join(found, "blob", "left").drop("blob")


def redact_documents(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES,
                     instead: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; ``n_chars`` follows if present.

    No row is dropped, and rows without a finding stay as they are. Overlapping
    findings become one replacement.
    """
    def cut(so_far: Column, finding: Column) -> Column:
        gap = F.substring("row.text", so_far["at"] + 1, finding["start"] - so_far["at"])
        grown = F.when(finding["start"] >= so_far["at"], F.concat(so_far["text"], gap, F.lit(instead)))
        return F.struct(F.greatest(so_far["at"], finding["end"]).alias("at"),
                        grown.otherwise(so_far["text"]).alias("text"))

    found = scan_blobs(docs, ledger, rules).where("size(findings) > 0")
    rows = (docs.select(F.struct("*").alias("row"), blob_of().alias("blob")).join(found, "blob", "left"))
    clean = F.when(F.col("findings").isNull(), F.col("row.text")).otherwise(F.aggregate(
        "findings", F.expr("named_struct('at', 0, 'text', '')"), cut,
        lambda end: F.concat(end["text"], F.substring("row.text", end["at"] + 1, F.lit(2**31 - 1)))))
    texts = rows.select("row", "findings", clean.alias("clean"))
    values = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        values["n_chars"] = (F.when(F.col("findings").isNull(), F.col("row.n_chars"))
                             .otherwise(F.char_length("clean")).cast("long"))
    return texts.select(*[values.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
