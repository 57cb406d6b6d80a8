"""Samples that a stream with a watermark would drop, counted as answers come in.

A sample is late if it is more than ten minutes older than the newest sample of all
answers received earlier. The newest timestamp so far is handed from batch to batch, so
the counts do not depend on where batches end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeprof.functions.durations import utc_hour
from edgeprof.operators.stats import prior_max
from edgeprof.sources.metrics import node_of_sample, response_samples
from edgeprof.streaming.batches import carried, instant, read_table_stream, write_batch_once

RESPONSE_TABLE_SCHEMA = ("response_id bigint, received_at timestamp, query string, status_code int, "
                         "body string")
PROGRESS_SCHEMA = "received_at long, earlier long, latest long"  # microseconds
LATENESS = "10 minutes"


def count_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Counts one batch of answers; all of them were received after those of earlier batches,
    or at the same moment as the last of them."""
    spark = batch.sparkSession
    before = carried(spark, out + "/progress", batch_id, PROGRESS_SCHEMA)
    samples = response_samples(batch, "received_at").filter("ts IS NOT NULL")
    moments = samples.groupBy("received_at").agg(F.max("ts").alias("newest"))
    seen = prior_max(moments, [], ["received_at"], "newest", "seen")
    if before:
        last = instant(before.received_at)
        if seen.filter(F.col("received_at") < last).head(1):
            raise ValueError(f"batch {batch_id} holds answers received before those of earlier batches")
        seen = seen.withColumn("seen", F.greatest("seen", F.when(F.col("received_at") == last, instant(before.earlier))
                                                  .otherwise(instant(before.latest))))
    late = F.coalesce(F.col("ts") < F.col("seen") - F.expr(f"INTERVAL {LATENESS}"), F.lit(False))
    counts = (samples.join(seen.select("received_at", "seen"), "received_at")
              .groupBy("query", node_of_sample().alias("node"), utc_hour("ts").alias("hour"))
              .agg(F.count(F.lit(1)).alias("batch_samples"), F.count_if(late).alias("late_samples")))
    write_batch_once(counts, out + "/counts", batch_id)
    reached = seen.select(*[F.unix_micros(moment).alias(name) for moment, name in (
        ("received_at", "received_at"), ("seen", "earlier"), (F.greatest("seen", "newest"), "latest"))])
    if before:
        reached = reached.unionByName(spark.createDataFrame([before], PROGRESS_SCHEMA))
    # Where two rows have one moment, the newer timestamp counts.
    write_batch_once(reached.groupBy("received_at").agg(F.max("earlier").alias("earlier"), F.max("latest").alias("latest"))
                     .orderBy(F.desc("received_at")).limit(1), out + "/progress", batch_id)


def stream_late_samples(spark: SparkSession, source_folder: str, out: str,
                        max_files: int | None = None) -> DataFrame:
    """Per query, node and hour: all samples, those that come too late for a stream, and the rest.

    Runs to the end of the available files and goes on where an earlier run with the same
    ``out`` stopped. Files must come in the order in which their answers were received;
    within a batch (all new files, or ``max_files``) any order will do."""
    responses = read_table_stream(spark, source_folder, "metric_responses", RESPONSE_TABLE_SCHEMA, max_files)
    (responses.writeStream.foreachBatch(lambda batch, batch_id: count_batch(batch, batch_id, out))
     .option("checkpointLocation", out + "/_checkpoint").trigger(availableNow=True).start().awaitTermination())
    return (spark.read.parquet(out + "/counts").groupBy("query", "node", "hour")
            .agg(F.sum("batch_samples").alias("batch_samples"), F.sum("late_samples").alias("late_samples"))
            .withColumn("stream_samples", F.col("batch_samples") - F.col("late_samples")))
