"""Jobs over the model-graph corpus: characteristics and splitting.

``split_models`` composes the graph operators: unnamed nodes get names,
edges and boundary vertices are built by joins, bridges and depths are found
per model, cuts are chosen by the greedy scan, parts are bounded and their
nodes assigned, and every model ends with a ``done`` or ``error`` status.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeprof.operators import characteristics as C
from edgeprof.operators import graphs as G
from edgeprof.operators.graph_equality import group_equal_models
from edgeprof.session import checkpoint_dir, run_folder, ship_package
from edgeprof.sources.tables import read_table, table_state


@dataclass
class Graphs:
    """The graph tables of a corpus, deduplicated on their keys."""
    nodes: DataFrame
    weights: DataFrame
    graph_io: DataFrame
    models: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, sf_dir: str) -> "Graphs":
        return cls(nodes=C.distinct_nodes(read_table(spark, sf_dir, "graph_nodes")),
                   weights=C.distinct_weights(read_table(spark, sf_dir, "graph_weights")),
                   graph_io=C.distinct_io(read_table(spark, sf_dir, "graph_io")),
                   models=read_table(spark, sf_dir, "model_files"))


# ---------------------------------------------------------------- characteristics

def attach_producer_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Op type of the node producing each node's first input."""
    g = Graphs.load(spark, sf_dir)
    return C.attach_producer(g.nodes).select("model_id", "node_idx", "producer_op")


NODES_SQL = "(SELECT DISTINCT * FROM graph_nodes)"
WEIGHTS_SQL = "(SELECT DISTINCT * FROM graph_weights)"
IO_SQL = "(SELECT DISTINCT * FROM graph_io)"

PRODUCERS_SQL = f"""
(SELECT model_id, t AS tensor, node_idx, op_type
 FROM {NODES_SQL}, UNNEST(outputs) AS u(t) WHERE t <> '')"""

ATTACH_PRODUCER_SQL = f"""
WITH p AS (SELECT model_id, tensor, arg_max(op_type, node_idx) AS producer_op
           FROM {PRODUCERS_SQL} GROUP BY model_id, tensor)
SELECT n.model_id, n.node_idx, p.producer_op
FROM {NODES_SQL} n LEFT JOIN p ON n.model_id = p.model_id AND n.inputs[1] = p.tensor
                                AND n.inputs[1] <> ''"""


def attach_weights_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shape of each node's second input when that input is a weight."""
    g = Graphs.load(spark, sf_dir)
    return C.attach_weights(g.nodes, g.weights).select("model_id", "node_idx", "w_dims")


ATTACH_WEIGHTS_SQL = f"""
SELECT n.model_id, n.node_idx, w.dims AS w_dims
FROM {NODES_SQL} n LEFT JOIN {WEIGHTS_SQL} w ON n.model_id = w.model_id AND n.inputs[2] = w.name"""


def count_parameters_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact parameter total of every uploaded model, all weights counted."""
    g = Graphs.load(spark, sf_dir)
    return (g.models.select("model_id").join(C.parameter_counts(g.weights), "model_id", "left")
            .select("model_id", F.coalesce("total_parameters", F.lit(0).cast("decimal(38,0)"))
                    .alias("total_parameters")))


COUNT_PARAMETERS_SQL = f"""
WITH w AS (SELECT model_id, SUM(CAST(list_reduce(list_prepend(1::HUGEINT, list_transform(dims, lambda x: x::HUGEINT)), lambda a, b: a * b) AS HUGEINT)) AS p
           FROM {WEIGHTS_SQL} GROUP BY model_id)
SELECT m.model_id, CAST(COALESCE(w.p, 0) AS DECIMAL(38,0)) AS total_parameters
FROM model_files m LEFT JOIN w ON m.model_id = w.model_id"""


def parameter_shapes_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map of weight name to shape for every model with weights."""
    return C.parameter_shapes(read_table(spark, sf_dir, "graph_weights"))


def conv_summary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counted convolution layers and their filters, per uploaded model."""
    g = Graphs.load(spark, sf_dir)
    cat = C.characterize(g.models, g.nodes, g.weights)
    return cat.select("model_id", "conv_layers", "filter_details")


LAYER_FLAGS_SQL = f"""
(WITH p AS (SELECT model_id, tensor, arg_max(op_type, node_idx) AS producer_op
            FROM {PRODUCERS_SQL} GROUP BY model_id, tensor),
 f AS (SELECT n.model_id, n.node_idx, n.op_type, p.producer_op, w.dims AS w_dims
       FROM {NODES_SQL} n
       LEFT JOIN p ON n.model_id = p.model_id AND n.inputs[1] = p.tensor AND n.inputs[1] <> ''
       LEFT JOIN {WEIGHTS_SQL} w ON n.model_id = w.model_id AND n.inputs[2] = w.name)
 SELECT *, (op_type = 'Conv' AND COALESCE(len(w_dims) >= 1, false)) AS is_conv FROM f)"""

LAYER_SUMMARY_SQL = f"""
(SELECT model_id,
        COUNT(*) FILTER (WHERE is_conv) AS conv_layers,
        COALESCE(SUM(CASE WHEN is_conv THEN w_dims[1] END), 0) AS filter_details,
        COUNT(*) FILTER (WHERE op_type IN ('MaxPool', 'AveragePool', 'GlobalAveragePool')) AS pool_layers,
        COUNT(*) FILTER (WHERE op_type = 'Gemm'
                           OR (op_type = 'MatMul' AND (COALESCE(producer_op = 'Flatten', false) OR w_dims IS NOT NULL))
                           OR (is_conv AND COALESCE(producer_op = 'GlobalAveragePool', false))) AS fully_conn_layers,
        CASE WHEN bool_or(op_type = 'Conv') THEN '{C.CNN}'
             WHEN bool_or(op_type IN ('LSTM', 'RNN', 'GRU')) THEN '{C.RNN}'
             WHEN bool_and(op_type = 'Gemm') THEN '{C.MLP}'
             WHEN bool_or(op_type LIKE '%Attention%') THEN '{C.TRANSFORMER}'
             ELSE '{C.UNKNOWN}' END AS network_type
 FROM {LAYER_FLAGS_SQL} GROUP BY model_id)"""

CONV_SUMMARY_SQL = f"""
SELECT m.model_id, CAST(COALESCE(s.conv_layers, 0) AS BIGINT) AS conv_layers,
       CAST(COALESCE(s.filter_details, 0) AS BIGINT) AS filter_details
FROM model_files m LEFT JOIN {LAYER_SUMMARY_SQL} s ON m.model_id = s.model_id"""


def count_pool_layers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pooling layers per uploaded model."""
    return C.pool_layer_counts(read_table(spark, sf_dir, "model_files"), read_table(spark, sf_dir, "graph_nodes"))


COUNT_POOL_LAYERS_SQL = f"""
SELECT m.model_id, CAST(COALESCE(s.pool_layers, 0) AS BIGINT) AS pool_layers
FROM model_files m LEFT JOIN {LAYER_SUMMARY_SQL} s ON m.model_id = s.model_id"""


def count_fc_layers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fully connected layers per uploaded model."""
    g = Graphs.load(spark, sf_dir)
    return C.characterize(g.models, g.nodes, g.weights).select("model_id", "fully_conn_layers")


COUNT_FC_LAYERS_SQL = f"""
SELECT m.model_id, CAST(COALESCE(s.fully_conn_layers, 0) AS BIGINT) AS fully_conn_layers
FROM model_files m LEFT JOIN {LAYER_SUMMARY_SQL} s ON m.model_id = s.model_id"""


def network_type_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Network family of every uploaded model."""
    return C.network_types(read_table(spark, sf_dir, "model_files"), read_table(spark, sf_dir, "graph_nodes"))


NETWORK_TYPE_SQL = f"""
SELECT m.model_id, COALESCE(s.network_type, '{C.MLP}') AS network_type
FROM model_files m LEFT JOIN {LAYER_SUMMARY_SQL} s ON m.model_id = s.model_id"""


def characterize_models_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalogue row of every uploaded model, written as a Parquet table."""
    g = Graphs.load(spark, sf_dir)
    out = run_folder(spark, "characterize_models") + "/catalog"
    C.characterize(g.models, g.nodes, g.weights).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


CHARACTERIZE_MODELS_SQL = f"""
WITH w AS (SELECT model_id, SUM(CAST(list_reduce(list_prepend(1::HUGEINT, list_transform(dims, lambda x: x::HUGEINT)), lambda a, b: a * b) AS HUGEINT)) AS p
           FROM {WEIGHTS_SQL} GROUP BY model_id)
SELECT m.model_id, CAST(COALESCE(s.conv_layers, 0) AS BIGINT) AS conv_layers,
       CAST(COALESCE(s.pool_layers, 0) AS BIGINT) AS pool_layers,
       CAST(COALESCE(s.fully_conn_layers, 0) AS BIGINT) AS fully_conn_layers,
       CAST(COALESCE(s.filter_details, 0) AS BIGINT) AS filter_details,
       CAST(COALESCE(w.p, 0) AS DECIMAL(38,0)) AS total_parameters,
       COALESCE(s.network_type, '{C.MLP}') AS network_type,
       m.input_bytes AS model_input_size, m.output_bytes AS model_output_size
FROM model_files m LEFT JOIN {LAYER_SUMMARY_SQL} s ON m.model_id = s.model_id
LEFT JOIN w ON m.model_id = w.model_id"""


# ---------------------------------------------------------------- graph structure

def fill_node_names_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unnamed nodes named ``dummy_k`` in node order, per model."""
    g = Graphs.load(spark, sf_dir)
    return G.fill_node_names(g.nodes).select("model_id", "node_idx", "name_filled")


FILL_NODE_NAMES_SQL = f"""
SELECT model_id, node_idx,
       CASE WHEN name = '' THEN 'dummy_' || CAST(COALESCE(COUNT(*) FILTER (WHERE name = '') OVER (
            PARTITION BY model_id ORDER BY node_idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS VARCHAR)
            ELSE name END AS name_filled
FROM {NODES_SQL}"""


def graph_edges_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct producer-to-consumer node edges of every graph."""
    return G.graph_edges(Graphs.load(spark, sf_dir).nodes)


GRAPH_EDGES_SQL = f"""
SELECT DISTINCT p.model_id, p.node_idx AS src, c.node_idx AS dst
FROM (SELECT model_id, node_idx, t FROM {NODES_SQL}, UNNEST(outputs) AS u(t) WHERE t <> '') p
JOIN (SELECT model_id, node_idx, t FROM {NODES_SQL}, UNNEST(inputs) AS u(t) WHERE t <> '') c
  ON p.model_id = c.model_id AND p.t = c.t"""


def boundary_vertices_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Boundary vertices for inputs, weights and outputs, with their edges."""
    g = Graphs.load(spark, sf_dir)
    return G.boundary_vertices(g.graph_io, g.nodes, g.weights)


BOUNDARY_VERTICES_SQL = f"""
WITH ins AS (SELECT DISTINCT i.model_id, i.name AS tensor, i.direction,
                    CASE WHEN w.name IS NOT NULL THEN 'Initializer' ELSE 'Input' END AS kind
             FROM {IO_SQL} i LEFT JOIN {WEIGHTS_SQL} w ON i.model_id = w.model_id AND i.name = w.name
             WHERE i.direction = 'input'),
outs AS (SELECT DISTINCT model_id, name AS tensor, direction, 'Output' AS kind FROM {IO_SQL}
         WHERE direction = 'output'),
cons AS (SELECT DISTINCT model_id, node_idx, t FROM {NODES_SQL}, UNNEST(inputs) AS u(t) WHERE t <> ''),
prods AS (SELECT DISTINCT model_id, node_idx, t FROM {NODES_SQL}, UNNEST(outputs) AS u(t) WHERE t <> '')
SELECT ins.model_id, kind, tensor, cons.node_idx, direction FROM ins
  LEFT JOIN cons ON ins.model_id = cons.model_id AND ins.tensor = cons.t
UNION ALL
SELECT outs.model_id, kind, tensor, prods.node_idx, direction FROM outs
  LEFT JOIN prods ON outs.model_id = prods.model_id AND outs.tensor = prods.t"""


def declare_initializers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Graph inputs extended by the weights not yet declared as inputs."""
    g = Graphs.load(spark, sf_dir)
    return G.declare_initializers(g.graph_io, g.weights)


DECLARE_INITIALIZERS_SQL = f"""
WITH ins AS (SELECT model_id, name, ordinal AS o, 0 AS g FROM {IO_SQL} WHERE direction = 'input'),
extra AS (SELECT w.model_id, w.name, NULL AS o, 1 AS g FROM {WEIGHTS_SQL} w
          WHERE NOT EXISTS (SELECT 1 FROM ins WHERE ins.model_id = w.model_id AND ins.name = w.name)),
a AS (SELECT * FROM ins UNION ALL SELECT * FROM extra)
SELECT a.model_id, CAST(ROW_NUMBER() OVER (PARTITION BY a.model_id ORDER BY g, o, a.name) - 1 AS INTEGER)
         AS ordinal, a.name, w.name IS NOT NULL AS is_weight, w.data_type, w.dims
FROM a LEFT JOIN {WEIGHTS_SQL} w ON a.model_id = w.model_id AND a.name = w.name"""


def validate_graphs_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Structural defects of every model graph."""
    g = Graphs.load(spark, sf_dir)
    return G.validate_graphs(g.nodes, g.weights, g.graph_io)


# ---------------------------------------------------------------- splitting

@dataclass
class Split:
    """Intermediate and final tables of one corpus split."""
    edges: DataFrame
    bridges: DataFrame
    op_bridges: DataFrame
    roots: DataFrame
    depths: DataFrame
    reachable: DataFrame
    cuts: DataFrame
    parts: DataFrame
    part_nodes: DataFrame
    violations: DataFrame
    status: DataFrame


CutChooser = Callable[["Graphs", DataFrame, DataFrame, DataFrame], DataFrame]


def bridge_cuts(g: Graphs, reachable: DataFrame, depths: DataFrame, edges: DataFrame) -> DataFrame:
    """The default cut chooser: reachable operator bridges spaced by depth."""
    return G.space_cuts(reachable, G.min_distances(g.models))


def split_corpus(g: Graphs, chooser: CutChooser = bridge_cuts,
                 drop_last_cut: bool = True) -> Split:
    """Every step of the split for a whole corpus.

    Lineage is cut with reliable checkpoints (in the session's checkpoint
    folder) after the edge table, the per-model searches, the cuts and the
    parts, so later stages plan against small materialized tables and a lost
    executor never replays the whole chain."""
    nodes = G.fill_node_names(g.nodes).checkpoint()
    edges = G.vertex_edges(nodes, g.weights, g.graph_io).checkpoint()
    bridges = G.find_bridges(edges).checkpoint()
    op_bridges = G.operator_bridges(bridges)
    roots = G.graph_roots(g.graph_io, g.weights).checkpoint()
    depths = G.node_depths(edges, roots).checkpoint()
    reachable = G.reachable_bridges(op_bridges, depths)
    cuts = chooser(g, reachable, depths, edges).checkpoint()
    parts = G.part_boundaries(cuts, nodes, g.graph_io, roots, drop_last_cut).checkpoint()
    part_nodes = G.assign_parts(parts, nodes, g.weights).checkpoint()
    violations = G.validate_graphs(nodes, g.weights, g.graph_io).checkpoint()
    status = split_status(g.models, nodes, violations, cuts, parts, part_nodes)
    return Split(edges, bridges, op_bridges, roots, depths, reachable, cuts, parts,
                 part_nodes, violations, status)


def split_status(models: DataFrame, nodes: DataFrame, violations: DataFrame, cuts: DataFrame,
                 parts: DataFrame, part_nodes: DataFrame) -> DataFrame:
    """One row per part of a successful model (``done``) and one row per
    failed model (``error`` with a message): invalid graph, no split point,
    or an empty part."""
    ids = models.select("model_id").unionByName(nodes.select("model_id")).distinct()
    bad = violations.groupBy("model_id").agg(
        F.concat(F.lit("invalid graph: "), F.array_join(F.sort_array(F.collect_set("kind")), ", "))
        .alias("e_invalid"))
    ncuts = cuts.groupBy("model_id").agg(F.count(F.lit(1)).alias("_n"))
    sizes = part_nodes.groupBy("model_id", "part_no").agg(F.count(F.lit(1)).alias("_k"))
    empty = (parts.join(sizes, ["model_id", "part_no"], "left")
             .filter(F.col("_k").isNull()).groupBy("model_id")
             .agg(F.concat(F.lit("empty part "), F.min("part_no").cast("string")).alias("e_empty")))
    has_nodes = nodes.select("model_id").distinct().withColumn("_has", F.lit(True))
    verdict = (ids.join(bad, "model_id", "left").join(ncuts, "model_id", "left")
               .join(empty, "model_id", "left").join(has_nodes, "model_id", "left")
               .select("model_id", F.coalesce(
                   F.when(F.col("_has").isNull(), F.lit("no graph")), F.col("e_invalid"),
                   F.when(F.col("_n").isNull(), F.lit("no split points")),
                   F.col("e_empty")).alias("error")))
    done = (verdict.filter(F.col("error").isNull()).join(parts, "model_id")
            .select("model_id", F.lit("done").alias("status"), F.col("error").cast("string"),
                    "part_no", "inputs", "outputs"))
    failed = verdict.filter(F.col("error").isNotNull()).select(
        "model_id", F.lit("error").alias("status"), "error",
        F.lit(None).cast("int").alias("part_no"), F.lit(None).cast("array<string>").alias("inputs"),
        F.lit(None).cast("array<string>").alias("outputs"))
    return done.unionByName(failed)


_SPLITS: dict[tuple, tuple[Graphs, Split]] = {}


def _split(spark: SparkSession, sf_dir: str) -> tuple[Graphs, Split]:
    """The default split of a folder's corpus, computed once per application
    and state of its tables."""
    key = (spark.sparkContext.applicationId, sf_dir,
           table_state(spark, sf_dir, "graph_nodes", "graph_weights", "graph_io", "model_files"))
    if key not in _SPLITS:
        ship_package(spark)
        checkpoint_dir(spark)
        g = Graphs.load(spark, sf_dir)
        _SPLITS[key] = (g, split_corpus(g))
    return _SPLITS[key]


def find_bridges_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bridges of the undirected dependency graph of every model."""
    return _split(spark, sf_dir)[1].bridges


def operator_bridges_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bridges whose both ends are operator nodes."""
    return _split(spark, sf_dir)[1].op_bridges


def node_depths_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shortest hop count of every reachable node from the data input."""
    return _split(spark, sf_dir)[1].depths


def reachable_bridges_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Operator bridges reachable from the root, with the source depth."""
    return _split(spark, sf_dir)[1].reachable


def model_depth_profile_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nodes and cut candidates per depth level of every model, for choosing
    each model's minimum cut spacing."""
    s = _split(spark, sf_dir)[1]
    return G.depth_profile(s.depths, s.reachable)


def space_cuts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted cut bridges per model by the greedy depth-spacing scan."""
    return _split(spark, sf_dir)[1].cuts


def part_boundaries_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Input and output tensors of every part."""
    return _split(spark, sf_dir)[1].parts


def assign_parts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nodes of every part, found backwards from its outputs."""
    return _split(spark, sf_dir)[1].part_nodes


def split_models_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parts and status of every model; writes the parts, part-node and
    status tables as Parquet and returns the status table."""
    g, s = _split(spark, sf_dir)
    out = run_folder(spark, "split_models")
    s.status.write.mode("errorifexists").parquet(out + "/status")
    status = spark.read.parquet(out + "/status")
    done = status.filter(F.col("status") == "done").select("model_id", "part_no", "inputs", "outputs")
    done.write.mode("errorifexists").parquet(out + "/parts")
    (s.part_nodes.join(done.select("model_id", "part_no"), ["model_id", "part_no"], "left_semi")
     .write.mode("errorifexists").parquet(out + "/part_nodes"))
    return status


@dataclass
class SplitParts:
    """The parts of all models that were split, their nodes, and the tables they come from."""
    graphs: Graphs
    parts: DataFrame
    part_nodes: DataFrame


def split_parts(spark: SparkSession, sf_dir: str) -> SplitParts:
    """The parts of every model of a folder whose split ended as ``done``."""
    g, s = _split(spark, sf_dir)
    done = s.status.filter(F.col("status") == "done").select("model_id", "part_no", "inputs", "outputs")
    return SplitParts(g, done, s.part_nodes.join(done.select("model_id", "part_no"), ["model_id", "part_no"], "left_semi"))


def used_initializers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weights consumed by each part's own nodes, added to its inputs."""
    g, s = _split(spark, sf_dir)
    done = s.status.filter(F.col("status") == "done").select("model_id", "part_no", "inputs",
                                                             "outputs")
    return G.used_initializers(done, s.part_nodes, g.nodes, g.weights)


def missing_part_weights_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weights a part declares but does not hold, with the parent's dims."""
    g, s = _split(spark, sf_dir)
    done = s.status.filter(F.col("status") == "done").select("model_id", "part_no", "inputs",
                                                             "outputs")
    used = G.used_initializers(done, s.part_nodes, g.nodes, g.weights)
    return G.missing_part_weights(done, used, g.weights)


def midpoint_cut(g: Graphs, reachable: DataFrame, depths: DataFrame, edges: DataFrame) -> DataFrame:
    """An example cut chooser: the reachable operator bridge whose source
    depth is closest to half the model's greatest depth (one cut, two parts)."""
    max_depth = depths.groupBy("model_id").agg(F.max("depth").alias("_md"))
    scored = reachable.join(max_depth, "model_id").withColumn(
        "_gap", F.abs(F.col("src_depth") * 2 - F.col("_md")))
    best = scored.groupBy("model_id").agg(
        F.min_by(F.struct("src", "dst", "src_depth"), F.struct("_gap", "src", "dst")).alias("b"))
    return best.select("model_id", F.lit(1).alias("cut_no"), "b.src", "b.dst", "b.src_depth")


def custom_split_strategy_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Splits every model with a user cut chooser (here: one cut nearest the
    middle depth) in place of the bridge spacing rule."""
    ship_package(spark)
    checkpoint_dir(spark)
    g = Graphs.load(spark, sf_dir)
    return split_corpus(g, chooser=midpoint_cut).status


def group_equal_models_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Models whose graphs are equal but for names, so that one profile serves them all."""
    return group_equal_models(*[read_table(spark, sf_dir, name) for name in ("graph_nodes", "graph_weights", "graph_io")])
