"""Mixing the sources of a corpus to target weights.

Every source gets a budget of words. As many whole passes over the source as fit
come first; the rest of the budget goes to a weighted sample without replacement:
each document draws an exponential waiting time, shorter for better documents, and
the shortest are taken until the budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeprof.llm.common import stored, word_count

BINS = 4096  # bins of waiting times per source, so that no source is sorted as a whole
KEY = "struct(wait, id, size)"  # the order in which documents are taken
SAMPLED = "coalesce(bin < cut_bin OR bin = cut_bin AND key <= last, false)"
MAX_BROADCAST_SOURCES = 100_000


def source_budgets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with a ``target`` each.

    Together the targets are ``share`` times the corpus, in proportion to the weights,
    but none is above ``most`` times its source. What a source can't take goes to the
    others by weight. ``sources`` has one row per source, so it is ordered in one task.

    A source is full if the budget per weight that is left, once all sources that fill
    up sooner are full, still exceeds its room per weight.
    """
    room, weight = F.lit(most) * F.col("source_size"), F.col("weight")
    everything = Window.partitionBy()
    sooner = Window.orderBy(room / weight, "source").rowsBetween(Window.unboundedPreceding, -1)
    left = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum(room).over(sooner), F.lit(0.0)))
    weights = F.sum(weight).over(everything) - F.coalesce(F.sum(weight).over(sooner), F.lit(0.0))
    rate = F.max(F.when(F.col("rate") <= room / weight, F.col("rate"))).over(everything)
    return (sources.withColumn("rate", left / weights)
            .withColumn("rate", rate)
            .withColumn("target", F.coalesce(F.least(room, F.col("rate") * weight), room))
            .drop("rate"))


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sources`` with a ``weight``: the given ones in turn, by source name in code
    point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))


def draw(docs: DataFrame, quality: Column, seed: int) -> DataFrame:
    """``docs`` as ``row`` with the ``size`` in words and the waiting time of each.

    ``id`` is the document's own or, without one, a checksum of its text."""
    even = F.xxhash64(F.lit(seed), "id", "size") % (1 << 52) / F.lit(float(1 << 53)) + 0.5
    return (docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.xxhash64("text")).alias("id"), word_count(F.col("text")).alias("size"),
                        F.coalesce(quality.cast("double"), F.lit(1.0)).alias("quality"))
            .withColumn("wait", -F.log(even) / F.greatest("quality", F.lit(1e-9)))
            # Waiting times have no upper end; this maps them to bins of like size.
            .select("row", "id", F.col("row.source").alias("source"), "size", "wait",
                    F.floor(BINS * (1 - F.exp(-F.col("wait")))).cast("int").alias("bin")))


def fit_mix(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source: its budget and where its sample ends.

    The sample takes the bins before ``cut_bin``, there the rows up to ``last``, and the
    row ``filler``: the one left that brings the source closest to its target.
    """
    bins = stored(sized.groupBy("source", "bin").agg(F.sum("size").alias("bin_size")), "size-bins")
    sources = bins.groupBy("source").agg(F.sum("bin_size").alias("source_size"))
    budgets = source_budgets(cycled_weights(sources, weights), share, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = stored(budgets.select(F.col("source").alias("of"), "source_size", "target",
                                    passes.cast("long").alias("passes"))
                     .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "budgets")

    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    cut = (bins.withColumn("before", F.coalesce(F.sum("bin_size").over(before), F.lit(0)))
           .join(budgets, F.col("source").eqNullSafe(F.col("of")))
           .where("before <= rest AND before + bin_size > rest")
           .select("of", F.col("bin").alias("cut_bin"), "before", "rest"))
    # Only the bin in which a source's budget ends is put in order.
    order = Window.partitionBy("of").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = sized.select("source", "bin", "size", F.expr(KEY).alias("key"))
    ends = (keyed.join(cut, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("cut_bin")))
            .withColumn("upto", F.col("before") + F.sum("size").over(order))
            .groupBy("of", "cut_bin", "rest", "before")
            .agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("key"))).alias("last"),
                 F.max(F.when(F.col("upto") <= F.col("rest"), F.col("upto"))).alias("upto"))
            .select("of", "cut_bin", "last", (F.col("rest") - F.coalesce("upto", "before")).alias("gap")))
    ends = stored(ends, "sample-ends")
    off = F.abs(F.col("size") - F.col("gap"))
    filler = (keyed.join(ends, F.col("source").eqNullSafe(F.col("of")))
              .where(~F.expr(SAMPLED) & (off < F.col("gap")))
              .groupBy("of").agg(F.min_by("key", F.struct(off, "key")).alias("filler")))
    ends = (ends.join(filler.withColumnRenamed("of", "filled"), F.col("of").eqNullSafe(F.col("filled")), "left")
            .select(F.col("of").alias("ended"), "cut_bin", "last", "filler"))
    return stored(budgets.join(ends, F.col("of").eqNullSafe(F.col("ended")), "left").drop("ended"), "mix")


def with_copies(sized: DataFrame, mix: DataFrame) -> DataFrame:
    """``sized`` with the columns of its source in ``mix`` and ``copies``, how often the
    mix takes the row."""
    small = mix.count() <= MAX_BROADCAST_SOURCES
    extra = F.expr(SAMPLED) | F.expr("coalesce(key = filler, false)")
    return (sized.withColumn("key", F.expr(KEY))
            .join(F.broadcast(mix) if small else mix, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", F.col("passes") + (extra & (F.col("rest") > 0)).cast("long")))


def plain_quality() -> Column:
    """A quality weight from the text: words per word and symbol, 1 without symbols."""
    words = word_count(F.col("text")) + 1
    return words / (words + F.regexp_count("text", F.lit(r"[#*$%&|<>!]")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: int = 2, quality: Column | None = None, seed: int = 7) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes a document, at most ``most`` times.
    ``quality`` is a positive weight made of columns of ``docs`` (null: 1). The sample
    follows from ids, sizes, quality and ``seed`` alone, so reruns agree. Null texts have
    size 0, and rows without a source form one of their own. Rows with the same id, or with
    the same text and no id, are taken or left together.
    """
    sized = stored(draw(docs, plain_quality() if quality is None else quality, seed)
                   .select(F.col("row.doc_id").alias("doc_id"), "id", "source", "size", "wait", "bin"), "sizes")
    return (with_copies(sized, fit_mix(sized, weights, share, most))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                  most: int = 2, quality: Column | None = None, seed: int = 7) -> DataFrame:
    """The rows of ``docs`` as often as ``mix_sources`` takes them, all columns kept.

    Texts are not shuffled: every row is checked against its source's budget in place.
    """
    drawn = draw(docs, plain_quality() if quality is None else quality, seed)
    mix = fit_mix(stored(drawn.drop("row"), "sizes"), weights, share, most)
    return (with_copies(drawn, mix).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
