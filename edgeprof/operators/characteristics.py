"""Static characteristics of model graphs, for a whole corpus at once.

A model graph is three tables keyed by ``model_id``: ``nodes`` (operators in
file order with their input and output tensor names), ``weights`` (named
initializers with their shapes) and ``graph_io`` (ordered graph inputs and
outputs). Every characteristic is a join or an aggregate grouped by model,
so the corpus is processed with partial aggregation and no model is ever
collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POOL_OPS = ("MaxPool", "AveragePool", "GlobalAveragePool")
RECURRENT_OPS = ("LSTM", "RNN", "GRU")

# Network family labels, in the order their rules are tried.
CNN = "Convolutional Neural Network (CNN)"
RNN = "Recurrent Neural Network (RNN)"
MLP = "Fully Connected Neural Network (MLP)"
TRANSFORMER = "Transformer"
UNKNOWN = "Unknown Network Type"


def distinct_nodes(nodes: DataFrame) -> DataFrame:
    """Nodes once per ``(model_id, node_idx)``; copies are identical."""
    return nodes.dropDuplicates(["model_id", "node_idx"])


def distinct_weights(weights: DataFrame) -> DataFrame:
    return weights.dropDuplicates(["model_id", "name"])


def distinct_io(graph_io: DataFrame) -> DataFrame:
    return graph_io.dropDuplicates(["model_id", "direction", "ordinal"])


def tensor_producers(nodes: DataFrame) -> DataFrame:
    """``(model_id, tensor, node_idx, op_type)`` for every non-empty output."""
    return (nodes.select("model_id", "node_idx", "op_type",
                         F.explode("outputs").alias("tensor"))
            .filter(F.col("tensor") != ""))


def attach_producer(nodes: DataFrame) -> DataFrame:
    """Adds ``producer_op``: the op type of the last node (greatest
    ``node_idx``) that outputs the node's first input; null when there is no
    first input, it is empty text, or nobody produces it."""
    last_producer = (tensor_producers(nodes).groupBy("model_id", "tensor")
                     .agg(F.max_by("op_type", "node_idx").alias("producer_op")))
    first_in = F.get(F.col("inputs"), 0)
    keyed = nodes.withColumn("_in0", F.when(first_in != "", first_in))
    return (keyed.join(last_producer, (keyed.model_id == last_producer.model_id)
                       & (keyed._in0 == last_producer.tensor), "left")
            .select(keyed["*"], last_producer.producer_op).drop("_in0"))


def attach_weights(nodes: DataFrame, weights: DataFrame) -> DataFrame:
    """Adds ``w_dims``: the shape of the weight named by the node's second
    input, null when there is no second input or it names no weight."""
    w = distinct_weights(weights).select(F.col("model_id").alias("_wm"),
                                         F.col("name").alias("_wn"),
                                         F.col("dims").alias("w_dims"))
    keyed = nodes.withColumn("_in1", F.get(F.col("inputs"), 1))
    return (keyed.join(w, (keyed.model_id == w._wm) & (keyed._in1 == w._wn), "left")
            .drop("_wm", "_wn", "_in1"))


def _product(dims) -> F.Column:
    return F.aggregate(dims, F.lit(1).cast("decimal(38,0)"),
                       lambda acc, x: (acc * x.cast("decimal(38,0)")).cast("decimal(38,0)"))


def parameter_counts(weights: DataFrame) -> DataFrame:
    """``(model_id, total_parameters)``: sum over all weights of the product
    of dims, exact as ``decimal(38,0)``; a scalar counts 1."""
    return (distinct_weights(weights).groupBy("model_id")
            .agg(F.sum(_product(F.col("dims"))).cast("decimal(38,0)").alias("total_parameters")))


def parameter_shapes(weights: DataFrame) -> DataFrame:
    """Map of weight name to shape per model; for a repeated name the
    greatest dims win."""
    per_name = weights.groupBy("model_id", "name").agg(F.max("dims").alias("dims"))
    return (per_name.groupBy("model_id")
            .agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("name", "dims"))))
                 .alias("shapes")))


def layer_flags(nodes: DataFrame, weights: DataFrame) -> DataFrame:
    """Per node: whether it is a counted convolution (``Conv`` with a weight
    of rank >= 1 as second input), its filter count, whether it is a pooling
    layer and whether it is a fully connected layer."""
    n = attach_weights(attach_producer(distinct_nodes(nodes)), weights)
    is_conv = (F.col("op_type") == "Conv") & F.coalesce(F.size("w_dims") >= 1, F.lit(False))
    fc = ((F.col("op_type") == "Gemm")
          | ((F.col("op_type") == "MatMul")
             & (F.coalesce(F.col("producer_op") == "Flatten", F.lit(False))
                | F.col("w_dims").isNotNull()))
          | (is_conv & F.coalesce(F.col("producer_op") == "GlobalAveragePool", F.lit(False))))
    return n.select(
        "model_id", "node_idx", "op_type",
        is_conv.alias("is_conv"),
        F.when(is_conv, F.get(F.col("w_dims"), 0)).alias("filters"),
        F.col("op_type").isin(*POOL_OPS).alias("is_pool"),
        fc.alias("is_fc"))


def network_type_expr() -> F.Column:
    """First rule that holds, over a model's ``op_type`` values (aggregate)."""
    op = F.col("op_type")
    return (F.when(F.coalesce(F.bool_or(op == "Conv"), F.lit(False)), F.lit(CNN))
            .when(F.coalesce(F.bool_or(op.isin(*RECURRENT_OPS)), F.lit(False)), F.lit(RNN))
            .when(F.coalesce(F.bool_and(op == "Gemm"), F.lit(True)), F.lit(MLP))
            .when(F.coalesce(F.bool_or(op.contains("Attention")), F.lit(False)), F.lit(TRANSFORMER))
            .otherwise(F.lit(UNKNOWN)))


def pool_layer_counts(models: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pooling layers of every model in ``models``, 0 for those without nodes."""
    pools = distinct_nodes(nodes.filter(F.col("op_type").isin(*POOL_OPS)).select("model_id", "node_idx"))
    counts = pools.groupBy("model_id").agg(F.count(F.lit(1)).alias("pool_layers"))
    return (models.select("model_id").join(counts, "model_id", "left")
            .select("model_id", F.coalesce("pool_layers", F.lit(0)).cast("long").alias("pool_layers")))


def network_types(models: DataFrame, nodes: DataFrame) -> DataFrame:
    """Network family of every model in ``models``, also for those without nodes."""
    kinds = nodes.groupBy("model_id").agg(network_type_expr().alias("network_type"))
    return (models.select("model_id").join(kinds, "model_id", "left")
            .select("model_id", F.coalesce("network_type", F.lit(MLP)).alias("network_type")))


def layer_summary(nodes: DataFrame, weights: DataFrame) -> DataFrame:
    """Per model with nodes: conv, pool and fc layer counts, filters and type."""
    flags = layer_flags(nodes, weights)
    return flags.groupBy("model_id").agg(
        F.count_if("is_conv").cast("long").alias("conv_layers"),
        F.coalesce(F.sum("filters"), F.lit(0)).cast("long").alias("filter_details"),
        F.count_if("is_pool").cast("long").alias("pool_layers"),
        F.count_if("is_fc").cast("long").alias("fully_conn_layers"),
        network_type_expr().alias("network_type"))


def characterize(models: DataFrame, nodes: DataFrame, weights: DataFrame) -> DataFrame:
    """The catalogue row of every model in ``models`` (``model_id``,
    ``input_bytes``, ``output_bytes``), also for models without nodes."""
    layers = layer_summary(nodes, weights)
    params = parameter_counts(weights)
    base = models.select("model_id", F.col("input_bytes").alias("model_input_size"),
                         F.col("output_bytes").alias("model_output_size"))
    out = base.join(layers, "model_id", "left").join(params, "model_id", "left")
    return out.select(
        "model_id",
        F.coalesce("conv_layers", F.lit(0)).cast("long").alias("conv_layers"),
        F.coalesce("pool_layers", F.lit(0)).cast("long").alias("pool_layers"),
        F.coalesce("fully_conn_layers", F.lit(0)).cast("long").alias("fully_conn_layers"),
        F.coalesce("filter_details", F.lit(0)).cast("long").alias("filter_details"),
        F.coalesce("total_parameters", F.lit(0).cast("decimal(38,0)")).alias("total_parameters"),
        F.coalesce("network_type", F.lit(MLP)).alias("network_type"),
        "model_input_size", "model_output_size")


def characterize_parts(models: DataFrame, parts: DataFrame, part_nodes: DataFrame, nodes: DataFrame,
                       part_weights: DataFrame, weights: DataFrame) -> DataFrame:
    """The catalogue row of every part, as if it were a model of its own.

    ``parts`` has ``model_id`` and ``part_no``, ``part_nodes`` also ``node_idx``, and
    ``part_weights`` the names of a part's own weights as an array. Producers outside of a part
    don't count. Only the first part's input size and the last part's output size are known,
    from ``models``; the others are null."""
    part = F.struct("model_id", "part_no").alias("model_id")
    own_nodes = part_nodes.join(nodes, ["model_id", "node_idx"]).select(part, "node_idx", "op_type", "inputs", "outputs")
    own_weights = (part_weights.select("model_id", "part_no", F.explode("part_weights").alias("name"))
                   .join(weights, ["model_id", "name"]).select(part, "name", "dims"))
    last = parts.groupBy("model_id").agg(F.max("part_no").alias("last"))
    sized = (parts.join(last, "model_id").join(models.select("model_id", "input_bytes", "output_bytes"), "model_id", "left")
             .select(part, F.when(F.col("part_no") == 1, F.col("input_bytes")).alias("input_bytes"),
                     F.when(F.col("part_no") == F.col("last"), F.col("output_bytes")).alias("output_bytes")))
    rows = characterize(sized, own_nodes, own_weights)
    return rows.select("model_id.*", *[c for c in rows.columns if c != "model_id"])
