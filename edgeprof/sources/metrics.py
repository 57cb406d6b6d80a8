"""Stored monitoring responses as sample rows.

A response is a JSON document ``{"status": ..., "data": {"result": [{"metric":
{labels}, "value": [time, "value"]}, ...]}}``. Failed or empty responses give
no rows. The same expressions work on a static or a streaming DataFrame of
response text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeprof.functions.numbers import finite_double

RESPONSE_SCHEMA = ("status string, data struct<result: array<struct<metric: map<string,string>, "
                   "value: array<string>>>>")


def flatten_responses(responses: DataFrame, text: str = "value") -> DataFrame:
    """``(metric, labels, ts, value)`` from a column of response documents.

    The metric name is the ``__name__`` label when present, else null; the
    time is seconds since the epoch; values that are not finite numbers drop."""
    doc = F.from_json(F.col(text), RESPONSE_SCHEMA)
    ok = responses.select(doc.alias("d")).filter(F.coalesce(F.col("d.status") == "success", F.lit(False)))
    rows = ok.select(F.explode("d.data.result").alias("r"))
    ts = F.timestamp_micros((F.get(F.col("r.value"), 0).try_cast("double") * 1e6).cast("long"))
    return (rows.select(F.col("r.metric").getItem("__name__").alias("metric"),
                        F.map_filter("r.metric", lambda k, v: k != "__name__").alias("labels"),
                        ts.alias("ts"), finite_double(F.get(F.col("r.value"), 1)).alias("value"))
            .filter(F.col("value").isNotNull() & F.col("ts").isNotNull()))


def read_metric_responses(spark: SparkSession, path: str) -> DataFrame:
    """Sample rows of every response document (one per line) under ``path``."""
    return flatten_responses(spark.read.text(path))


def response_samples(responses: DataFrame, *keep: str) -> DataFrame:
    """One row per element of ``data.result`` of every answered monitoring query.

    ``responses`` has ``response_id``, ``query``, ``status_code`` and ``body``; columns named
    in ``keep`` pass through. Answers with another status than 200, without a complete JSON
    body or without a list there give no rows. ``position`` counts from 0 and ``labels`` is
    the element's label map. ``ts`` (to the millisecond) and ``value`` come from its pair of
    Unix seconds and text; both are null without such a pair, and the value is also null if
    it is no finite number.
    """
    # Anything behind the document makes a body as incomplete as anything missing from it.
    whole = F.when(F.col("status_code") == 200, F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))))
    elements = (responses.select("response_id", "query", *keep,
                                 F.try_variant_get(whole, "$[0].data.result", "array<variant>").alias("elements"))
                .select("response_id", "query", *keep, F.posexplode("elements").alias("position", "element")))

    def part(path: str, kind: str) -> Column:
        return F.try_variant_get("element", path, kind)

    pair = F.coalesce(F.size(part("$.value", "array<variant>")) == 2, F.lit(False))
    seconds = F.when(pair, part("$.value[0]", "double"))
    known = seconds.isNotNull() & (F.abs(seconds) < 1e11)  # a time that a timestamp can hold
    labels = F.coalesce(part("$.metric", "map<string,string>"), F.create_map().cast("map<string,string>"))
    return elements.select(
        "response_id", "position", "query", labels.alias("labels"), *keep,
        F.when(known, F.timestamp_millis(F.round(seconds * 1000).cast("long"))).alias("ts"),
        F.when(known, finite_double(part("$.value[1]", "string"))).alias("value"))


def node_of_sample() -> Column:
    """The label that names a sample's node: inventory answers have one of their own for it."""
    name = F.when(F.col("query") == "device_type_query", F.lit("char_node_name")).otherwise(F.lit("instance"))
    return F.try_element_at("labels", name)
