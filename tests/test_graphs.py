"""Model characteristics and graph splitting on worked examples, and
bridges checked against a brute-force search."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from edgeprof.operators import characteristics as C
from edgeprof.operators import graphs as G
from edgeprof.plans.graphs import Graphs, split_corpus

NODE_SCHEMA = "model_id long, node_idx int, name string, op_type string, inputs array<string>, outputs array<string>"
WEIGHT_SCHEMA = "model_id long, name string, dims array<long>, data_type int"
IO_SCHEMA = "model_id long, direction string, ordinal int, name string"
MODEL_SCHEMA = "model_id long, input_bytes long, output_bytes long, bridge_dist int"


def test_layer_counts(spark):
    chain = [("Conv", ["x", "w0"]), ("Relu", None), ("MaxPool", None), ("GlobalAveragePool", None),
             ("Conv", ["w4"]), ("Flatten", None), ("MatMul", ["w6"]), ("Gemm", ["w7"])]
    nodes = []
    for i, (op, extra) in enumerate(chain):
        ins = [f"t{i}"] + ([w for w in (extra or []) if w.startswith("w")])
        nodes.append((1, i, f"n{i}", op, ins, [f"t{i + 1}"]))
    weights = [(1, "w0", [8, 3, 3, 3], 1), (1, "w4", [10, 8, 1, 1], 1), (1, "w6", [10, 4], 1),
               (1, "w7", [4, 2], 1), (1, "s", [], 1)]
    n = spark.createDataFrame(nodes, NODE_SCHEMA)
    w = spark.createDataFrame(weights, WEIGHT_SCHEMA)
    m = spark.createDataFrame([(1, 10, 20, None), (2, 1, 2, None)], MODEL_SCHEMA)
    rows = {r["model_id"]: r for r in C.characterize(m, n, w).collect()}
    r = rows[1]
    assert (r.conv_layers, r.pool_layers, r.fully_conn_layers, r.filter_details) == (2, 2, 3, 18)
    assert int(r.total_parameters) == 216 + 80 + 40 + 8 + 1
    assert r.network_type == C.CNN
    empty = rows[2]
    assert (empty.conv_layers, int(empty.total_parameters), empty.network_type) == (0, 0, C.MLP)


def chain_graph(spark, n_nodes, model_id=1, skip=None, bridge_dist=None):
    nodes = [(model_id, i, f"n{i}", "Relu", [f"t{i}"], [f"t{i + 1}"]) for i in range(n_nodes)]
    if skip:
        a, c = skip
        nodes[c] = (model_id, c, f"n{c}", "Add", [f"t{c}", f"t{a + 1}"], [f"t{c + 1}"])
    io = [(model_id, "input", 0, "t0"), (model_id, "output", 0, f"t{n_nodes}")]
    return Graphs(nodes=spark.createDataFrame(nodes, NODE_SCHEMA),
                  weights=spark.createDataFrame([], WEIGHT_SCHEMA),
                  graph_io=spark.createDataFrame(io, IO_SCHEMA),
                  models=spark.createDataFrame([(model_id, 1, 1, bridge_dist)], MODEL_SCHEMA))


@pytest.mark.parametrize("n,parts", [
    (7, None),
    (10, [(0, 7), (8, 9)]),
    (20, [(0, 7), (8, 19)]),
    (30, [(0, 7), (8, 14), (15, 21), (22, 29)]),
])
def test_chain_splits(spark, n, parts):
    s = split_corpus(chain_graph(spark, n))
    status = s.status.collect()
    if parts is None:
        assert [(r.status, r.error) for r in status] == [("error", "no split points")]
        return
    assert {r.status for r in status} == {"done"}
    members = defaultdict(list)
    for r in s.part_nodes.collect():
        members[r.part_no].append(r.node_idx)
    assert [(min(v), max(v)) for _, v in sorted(members.items())] == parts


def test_chain_of_eight_has_empty_part(spark):
    status = split_corpus(chain_graph(spark, 8)).status.collect()
    assert status[0].status == "error" and status[0].error.startswith("empty part")


def test_skip_edge_bridge_and_depth(spark):
    # input -> a -> b -> c -> d -> output with a skip edge a -> c
    g = chain_graph(spark, 4, skip=(0, 2))
    s = split_corpus(g)
    ops = {(r.src, r.dst) for r in s.op_bridges.collect()}
    assert ops == {("2", "3")}
    depths = {r.node_idx: r.depth for r in s.depths.collect()}
    assert depths[2] == 2


def brute_force_bridges(edges):
    pairs = {tuple(sorted(e)) for e in edges if e[0] != e[1]}

    def connected(u, v, skip):
        adj = defaultdict(set)
        for a, b in pairs:
            if (a, b) != skip:
                adj[a].add(b)
                adj[b].add(a)
        seen, stack = {u}, [u]
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        return v in seen

    return {p for p in pairs if not connected(p[0], p[1], p)}


def test_bridges_match_brute_force(spark, sf_small):
    g = Graphs.load(spark, sf_small)
    edges = G.vertex_edges(G.fill_node_names(g.nodes), g.weights, g.graph_io).collect()
    by_model = defaultdict(list)
    for r in edges:
        by_model[r.model_id].append((r.src, r.dst))
    found = defaultdict(set)
    for r in G.find_bridges(G.vertex_edges(g.nodes, g.weights, g.graph_io)).collect():
        found[r.model_id].add(tuple(sorted((r.src, r.dst))))
    for mid, es in by_model.items():
        assert found[mid] == brute_force_bridges(es), mid


def test_space_cuts_greedy(spark):
    b = spark.createDataFrame([(1, 0, 1, 1), (1, 3, 4, 3), (1, 6, 7, 7), (1, 9, 10, 9),
                               (1, 12, 13, 14)], "model_id long, src int, dst int, src_depth int")
    d = spark.createDataFrame([(1, 6)], "model_id long, min_distance int")
    got = [(r.cut_no, r.src, r.src_depth) for r in G.space_cuts(b, d).orderBy("cut_no").collect()]
    assert got == [(1, 6, 7), (2, 12, 14)]


def test_validate_graphs(spark):
    nodes = [(1, 0, "a", "Relu", ["x"], ["t1"]), (1, 1, "b", "Relu", ["t2"], ["t1"]),
             (1, 2, "c", "Relu", ["t1"], ["t2"]), (1, 3, "d", "Relu", ["ghost"], ["t3"])]
    io = [(1, "input", 0, "x"), (1, "output", 0, "t3"), (1, "output", 1, "never")]
    got = {(r.kind, r.tensor) for r in G.validate_graphs(
        spark.createDataFrame(nodes, NODE_SCHEMA), spark.createDataFrame([], WEIGHT_SCHEMA),
        spark.createDataFrame(io, IO_SCHEMA)).collect()}
    assert got == {("duplicate_output", "t1"), ("order", "t2"), ("undefined_input", "ghost"),
                   ("missing_output", "never")}


def test_split_is_partition_independent(spark, sf_small):
    g = Graphs.load(spark, sf_small)
    a = sorted(tuple(r) for r in split_corpus(g).status.collect())
    g2 = Graphs(nodes=g.nodes.repartition(7), weights=g.weights.repartition(3),
                graph_io=g.graph_io.repartition(5), models=g.models)
    b = sorted(tuple(r) for r in split_corpus(g2).status.collect())
    assert a == b


def test_depth_paths_agree(spark, sf_small):
    g = Graphs.load(spark, sf_small)
    edges = G.vertex_edges(G.fill_node_names(g.nodes), g.weights, g.graph_io).checkpoint()
    roots = G.graph_roots(g.graph_io, g.weights)
    grouped = sorted(tuple(r) for r in G.node_depths(edges, roots).collect())
    joined = sorted(tuple(r) for r in G.node_depths(edges, roots, max_grouped_edges=0).collect())
    assert grouped == joined and grouped


def test_bridges_by_joins_match_brute_force(spark):
    # Odd shapes in one model each: a chain closed into a long cycle with a
    # tail, two components, an edge given in both directions plus a repeated
    # edge and a self loop, and a cycle of two triangles sharing a vertex.
    ring = [(str(i), str(i + 1)) for i in range(12)] + [("12", "0"), ("12", "13"), ("13", "14")]
    split = [("a", "b"), ("b", "c"), ("c", "a"), ("x", "y"), ("y", "z")]
    doubled = [("p", "q"), ("q", "p"), ("q", "r"), ("q", "r"), ("r", "r"), ("r", "s")]
    bowtie = [("1", "2"), ("2", "3"), ("3", "1"), ("3", "4"), ("4", "5"), ("5", "3"), ("5", "6")]
    models = {1: ring, 2: split, 3: doubled, 4: bowtie}
    rows = [(m, s, d) for m, es in models.items() for s, d in es]
    edges = spark.createDataFrame(rows, "model_id long, src string, dst string")
    found = defaultdict(set)
    directed = defaultdict(set)
    for r in G.find_bridges(edges, max_grouped_edges=0).collect():
        found[r.model_id].add(tuple(sorted((r.src, r.dst))))
        directed[r.model_id].add((r.src, r.dst))
    for m, es in models.items():
        assert found[m] == brute_force_bridges(es), m
    assert directed[3] == {("p", "q"), ("q", "p"), ("q", "r"), ("r", "s")}
    assert directed[2] == {("x", "y"), ("y", "z")}


def test_bridge_paths_agree(spark, sf_small):
    g = Graphs.load(spark, sf_small)
    edges = G.vertex_edges(G.fill_node_names(g.nodes), g.weights, g.graph_io).checkpoint()
    grouped = sorted(tuple(r) for r in G.find_bridges(edges).collect())
    joined = sorted(tuple(r) for r in G.find_bridges(edges, max_grouped_edges=0).collect())
    assert grouped == joined and grouped


def test_part_paths_agree(spark, sf_small):
    g = Graphs.load(spark, sf_small)
    s = split_corpus(g)
    nodes = G.fill_node_names(g.nodes)
    grouped = sorted(tuple(r) for r in s.part_nodes.collect())
    joined = sorted(tuple(r) for r in G.assign_parts(s.parts, nodes, g.weights,
                                                     max_grouped_nodes=0).collect())
    assert grouped == joined and grouped


def test_parts_by_joins_on_chain_with_skip(spark):
    g = chain_graph(spark, 20, skip=(3, 6))
    s = split_corpus(g)
    grouped = sorted(tuple(r) for r in s.part_nodes.collect())
    joined = sorted(tuple(r) for r in G.assign_parts(s.parts, g.nodes, g.weights,
                                                     max_grouped_nodes=0).collect())
    assert grouped == joined and grouped


def test_depth_profile_on_worked_graphs(spark):
    s = split_corpus(chain_graph(spark, 10))
    got = sorted(tuple(r)[1:] for r in G.depth_profile(s.depths, s.reachable).collect())
    assert got == [(d, 1, 1 if d < 10 else 0, d) for d in range(1, 11)]
    # input -> a -> b -> c -> d -> output with a skip edge a -> c
    s = split_corpus(chain_graph(spark, 4, skip=(0, 2)))
    got = sorted(tuple(r)[1:] for r in G.depth_profile(s.depths, s.reachable).collect())
    assert got == [(1, 1, 0, 1), (2, 2, 1, 3), (3, 1, 0, 4)]


def test_depth_profile_totals(spark, sf_small):
    s = split_corpus(Graphs.load(spark, sf_small))
    prof = G.depth_profile(s.depths, s.reachable)
    totals = {r.model_id: (r.n, r.b, r.last) for r in prof.groupBy("model_id").agg(
        F.sum("nodes").alias("n"), F.sum("bridge_sources").alias("b"),
        F.max("nodes_up_to").alias("last")).collect()}
    nodes = {r.model_id: r["count"] for r in s.depths.groupBy("model_id").count().collect()}
    bridges = {r.model_id: r["count"] for r in s.reachable.groupBy("model_id").count().collect()}
    assert nodes and set(totals) == set(nodes)
    for m, (n, b, last) in totals.items():
        assert n == nodes[m] == last and b == bridges.get(m, 0), m


def test_join_paths_on_empty_input(spark):
    edges = spark.createDataFrame([], "model_id long, src string, dst string")
    roots = spark.createDataFrame([], "model_id long, root_tensor string")
    assert G.find_bridges_by_joins(edges).count() == 0
    assert G.node_depths_by_joins(edges, roots).count() == 0
    # A part whose outputs have no producer reaches no node.
    nodes = spark.createDataFrame([(1, 0, "n", "Relu", ["x"], ["y"])], NODE_SCHEMA)
    parts = spark.createDataFrame([(1, 1, ["x"], ["nothing"])],
                                  "model_id long, part_no int, inputs array<string>, outputs array<string>")
    weights = spark.createDataFrame([], WEIGHT_SCHEMA)
    assert G.assign_parts_by_joins(parts, nodes, weights).count() == 0


def test_round_table_keeps_rounds_apart(spark):
    t = G.RoundTable(spark, "round-table-test")
    first = t.add(spark.createDataFrame([(1, "a"), (1, "b")], "model_id long, v string"))
    empty = t.add(spark.createDataFrame([], "model_id long, v string"))
    third = t.add(spark.createDataFrame([(2, "c")], "model_id long, v string"))
    assert sorted(tuple(r) for r in first.collect()) == [(1, "a"), (1, "b")]
    assert empty.isEmpty() and [tuple(r) for r in third.collect()] == [(2, "c")]
    assert sorted(tuple(r) for r in t.read().collect()) == [(1, "a"), (1, "b"), (2, "c")]
