"""Times at which nodes of the fleet did not answer the monitoring queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeprof.operators.stats import group_positions


def fleet_outages(samples: DataFrame) -> DataFrame:
    """One row per run of successive polls that a node missed after its first sample.

    ``samples`` has ``query``, ``node`` and ``ts``. The polls of a query are the distinct
    times of all its samples, so nobody misses a poll that failed for the whole fleet.
    ``back_at`` is null for a node that is still silent. Repeated samples and samples
    without a node are no answers of any node.
    """
    polls = group_positions(samples.select("query", "ts").distinct(), ["query"], ["ts"], out="poll")
    last = polls.groupBy("query").agg(F.max("poll").alias("last"))
    series = Window.partitionBy("query", "node").orderBy("poll")
    gaps = (samples.filter("node IS NOT NULL").select("query", "node", "ts").distinct().join(polls, ["query", "ts"])
            .select("query", "node", "poll", F.lead("poll").over(series).alias("next"), F.lead("ts").over(series).alias("back_at"))
            .join(last, "query")
            .select("query", "node", (F.col("poll") + 1).alias("poll"), "back_at",
                    (F.coalesce("next", F.col("last") + 1) - F.col("poll") - 1).alias("missed_polls"))
            .filter("missed_polls > 0"))
    return gaps.join(polls, ["query", "poll"]).select(
        "query", "node", F.col("ts").alias("missing_from"), "back_at", "missed_polls")
