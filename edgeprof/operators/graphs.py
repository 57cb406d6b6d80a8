"""Graph operators for partitioning model graphs into runnable parts.

Vertices are operator nodes (id: ``node_idx`` as text) and boundary vertices
for graph inputs, weights declared as inputs and graph outputs (id:
``<Kind>:<tensor>``). Edges link a tensor's producer to its consumers.

Edges, boundary vertices, membership tests and the greedy cut scan are
joins, aggregates and higher-order functions. The searches over a whole
graph -- bridge finding, breadth-first depth and backward reachability of a
part's nodes -- have two paths. A model graph of ordinary size is searched
inside one ``applyInPandas`` task (Tarjan's low-link, a queue): a model is
the natural unit of parallelism, and long thin networks would need hundreds
of join rounds otherwise. Models above a size bound are searched by
frontier joins instead, so no graph has to fit in one task.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeprof.operators.characteristics import distinct_io, distinct_nodes, distinct_weights

INPUT, INITIALIZER, OUTPUT = "Input", "Initializer", "Output"
DEFAULT_MIN_DISTANCE = 6


def fill_node_names(nodes: DataFrame) -> DataFrame:
    """Adds ``name_filled``: the name, or ``dummy_k`` for the k-th unnamed
    node of its model (from 0, in ``node_idx`` order)."""
    before = (Window.partitionBy("model_id").orderBy("node_idx")
              .rowsBetween(Window.unboundedPreceding, -1))
    k = F.coalesce(F.count_if(F.col("name") == "").over(before), F.lit(0))
    return nodes.withColumn("name_filled", F.when(F.col("name") == "", F.concat(
        F.lit("dummy_"), k.cast("string"))).otherwise(F.col("name")))


def _consumers(nodes: DataFrame) -> DataFrame:
    return (nodes.select("model_id", F.col("node_idx").alias("dst"),
                         F.explode("inputs").alias("tensor"))
            .filter(F.col("tensor") != ""))


def _producers(nodes: DataFrame) -> DataFrame:
    return (nodes.select("model_id", F.col("node_idx").alias("src"),
                         F.explode("outputs").alias("tensor"))
            .filter(F.col("tensor") != ""))


def graph_edges(nodes: DataFrame) -> DataFrame:
    """Distinct producer-to-consumer edges ``(model_id, src, dst)`` by node_idx.

    An equi-join of exploded outputs and inputs on ``(model_id, tensor)``;
    empty tensor names never match and parallel edges collapse."""
    n = distinct_nodes(nodes)
    return (_producers(n).join(_consumers(n), ["model_id", "tensor"])
            .select("model_id", "src", "dst").distinct())


def boundary_vertices(graph_io: DataFrame, nodes: DataFrame, weights: DataFrame) -> DataFrame:
    """Boundary vertices and their edges.

    One row per ``(model_id, kind, tensor, node_idx)``: graph inputs (kind
    ``Initializer`` when the name is a weight, else ``Input``) with each node
    consuming the tensor, and outputs (kind ``Output``) with each node
    producing it; ``node_idx`` is null for a vertex without edges."""
    io = distinct_io(graph_io)
    n = distinct_nodes(nodes)
    wnames = distinct_weights(weights).select("model_id", F.col("name").alias("tensor"),
                                              F.lit(True).alias("_is_w"))
    ins = (io.filter(F.col("direction") == "input")
           .select("model_id", F.col("name").alias("tensor"), "direction")
           .join(wnames, ["model_id", "tensor"], "left")
           .withColumn("kind", F.when(F.col("_is_w"), F.lit(INITIALIZER)).otherwise(F.lit(INPUT)))
           .drop("_is_w").distinct())
    outs = (io.filter(F.col("direction") == "output")
            .select("model_id", F.col("name").alias("tensor"), "direction")
            .withColumn("kind", F.lit(OUTPUT)).distinct())
    cons = _consumers(n).select("model_id", "tensor", F.col("dst").alias("node_idx")).distinct()
    prods = _producers(n).select("model_id", "tensor", F.col("src").alias("node_idx")).distinct()
    in_edges = ins.join(cons, ["model_id", "tensor"], "left")
    out_edges = outs.join(prods, ["model_id", "tensor"], "left")
    return (in_edges.unionByName(out_edges)
            .select("model_id", "kind", "tensor", "node_idx", "direction"))


def vertex_edges(nodes: DataFrame, weights: DataFrame, graph_io: DataFrame) -> DataFrame:
    """All directed edges with vertex ids as text: ``(model_id, src, dst)``."""
    inner = graph_edges(nodes).select("model_id", F.col("src").cast("string").alias("src"),
                                      F.col("dst").cast("string").alias("dst"))
    b = boundary_vertices(graph_io, nodes, weights).filter(F.col("node_idx").isNotNull())
    vid = F.concat(F.col("kind"), F.lit(":"), F.col("tensor"))
    node = F.col("node_idx").cast("string")
    bedges = b.select("model_id",
                      F.when(F.col("kind") == OUTPUT, node).otherwise(vid).alias("src"),
                      F.when(F.col("kind") == OUTPUT, vid).otherwise(node).alias("dst"))
    return inner.unionByName(bedges).distinct()


def _bridges_of(edges: list[tuple[str, str]]) -> set[tuple[str, str]]:
    """Undirected bridges (as sorted id pairs) by an iterative low-link search."""
    pairs = {tuple(sorted(e)) for e in edges if e[0] != e[1]}
    ids = sorted({v for p in pairs for v in p})
    index = {v: i for i, v in enumerate(ids)}
    adj = [[] for _ in ids]
    plist = sorted(pairs)
    for ei, (u, v) in enumerate(plist):
        adj[index[u]].append((index[v], ei))
        adj[index[v]].append((index[u], ei))
    disc = [-1] * len(ids)
    low = [0] * len(ids)
    clock = 0
    found = set()
    for root in range(len(ids)):
        if disc[root] != -1:
            continue
        disc[root] = low[root] = clock
        clock += 1
        stack = [(root, -1, iter(adj[root]))]
        while stack:
            u, parent_edge, it = stack[-1]
            pushed = False
            for v, ei in it:
                if ei == parent_edge:
                    continue
                if disc[v] == -1:
                    disc[v] = low[v] = clock
                    clock += 1
                    stack.append((v, ei, iter(adj[v])))
                    pushed = True
                    break
                low[u] = min(low[u], disc[v])
            if not pushed:
                stack.pop()
                if stack:
                    p = stack[-1][0]
                    low[p] = min(low[p], low[u])
                    if low[u] > disc[p]:
                        found.add(plist[parent_edge])
    return found


BRIDGE_SCHEMA = "model_id long, src string, dst string"


def _bridge_group(pdf: pd.DataFrame) -> pd.DataFrame:
    edges = list(zip(pdf["src"], pdf["dst"]))
    found = _bridges_of(edges)
    keep = [tuple(sorted(e)) in found and e[0] != e[1] for e in edges]
    return pdf.loc[keep, ["model_id", "src", "dst"]]


def find_bridges_grouped(edges: DataFrame) -> DataFrame:
    """Bridges by a low-link search, one model per ``applyInPandas`` group."""
    return edges.groupBy("model_id").applyInPandas(_bridge_group, BRIDGE_SCHEMA)


class RoundTable:
    """Rows produced round by round by an iterative search.

    Each round is appended to one Parquet table under the checkpoint folder,
    partitioned by ``round``; the rows of a round are read back from their
    partition, and all rounds together are one scan, however many rounds the
    search takes. Nothing is rewritten, so a round costs only its own rows."""

    def __init__(self, spark, name: str):
        from edgeprof.session import run_folder

        self.spark = spark
        self.path = run_folder(spark, name)
        self.rounds = 0
        self.schema = None

    def add(self, df: DataFrame) -> DataFrame:
        """Writes ``df`` as the next round and returns it read back."""
        self.rounds += 1
        tagged = df.withColumn("round", F.lit(self.rounds))
        self.schema = self.schema or tagged.schema
        tagged.write.mode("append").partitionBy("round").parquet(self.path)
        return self._scan().filter(F.col("round") == self.rounds).drop("round")

    def _scan(self) -> DataFrame:
        # The schema is given, so rounds that wrote no rows read as empty.
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read(self) -> DataFrame:
        """All rounds so far (at least one round must have been added)."""
        return self._scan().drop("round")


def _undirected(edges: DataFrame) -> DataFrame:
    """``(model_id, a, b)`` with ``a < b``: each undirected edge once, no loops."""
    return (edges.filter(F.col("src") != F.col("dst"))
            .select("model_id", F.least("src", "dst").alias("a"),
                    F.greatest("src", "dst").alias("b"))
            .distinct())


def spanning_forest(undirected: DataFrame) -> DataFrame:
    """``(model_id, v, parent, level)``: a breadth-first spanning forest.

    One pass per connected component, all models at once: each pass roots a
    tree at the least unreached vertex of every model and grows it by
    frontier joins. A vertex's parent is the least frontier vertex next to
    it. In an undirected breadth-first search a vertex next to level L lies
    on level L - 1, L or L + 1, so each round only needs to exclude the
    previous and current frontiers, and costs the size of its frontier."""
    spark = undirected.sparkSession
    adj = (undirected.select("model_id", F.col("a").alias("p"), F.col("b").alias("v"))
           .unionByName(undirected.select("model_id", F.col("b").alias("p"), F.col("a").alias("v")))
           .checkpoint())
    verts = adj.select("model_id", "v").distinct().checkpoint()
    table = RoundTable(spark, "spanning-forest")
    while True:
        left = verts if table.rounds == 0 else verts.join(
            table.read().select("model_id", "v"), ["model_id", "v"], "left_anti")
        frontier = table.add(left.groupBy("model_id").agg(F.min("v").alias("v")).select(
            "model_id", "v", F.lit(None).cast("string").alias("parent"), F.lit(0).alias("level")))
        if frontier.isEmpty():
            break
        previous = None
        level = 0
        while True:
            level += 1
            cand = frontier.select("model_id", F.col("v").alias("p")).join(adj, ["model_id", "p"])
            for done in (frontier, previous):
                if done is not None:
                    cand = cand.join(done.select("model_id", "v"), ["model_id", "v"], "left_anti")
            nxt = table.add(cand.groupBy("model_id", "v").agg(F.min("p").alias("parent"))
                            .withColumn("level", F.lit(level)))
            if nxt.isEmpty():
                break
            previous, frontier = frontier, nxt
    return table.read()


def find_bridges_by_joins(edges: DataFrame) -> DataFrame:
    """Bridges by joins, for model graphs too big for one task.

    Non-tree edges of a spanning forest are never bridges, and each closes a
    cycle with the tree path between its ends. Both ends of every non-tree
    edge walk up the forest (the deeper one first) until they meet at their
    lowest common ancestor, marking every tree edge they pass; a tree edge
    is a bridge exactly when no walk passes it. Rounds equal the longest
    such half-cycle; each costs the walks still running."""
    spark = edges.sparkSession
    und = _undirected(edges).checkpoint()
    forest = spanning_forest(und).checkpoint()
    tree = forest.filter(F.col("parent").isNotNull())
    tree_pairs = tree.select("model_id", F.least("v", "parent").alias("a"),
                             F.greatest("v", "parent").alias("b"))
    nontree = und.join(tree_pairs, ["model_id", "a", "b"], "left_anti")
    lv = forest.select("model_id", "v", "level")
    up = tree.select("model_id", "v", "parent")
    state = (nontree
             .join(lv.select("model_id", F.col("v").alias("a"), F.col("level").alias("la")),
                   ["model_id", "a"])
             .join(lv.select("model_id", F.col("v").alias("b"), F.col("level").alias("lb")),
                   ["model_id", "b"])
             .select("model_id", F.col("a").alias("x"), F.col("la").alias("lx"),
                     F.col("b").alias("y"), F.col("lb").alias("ly"))).checkpoint()
    passed = RoundTable(spark, "cycle-edges")
    while not state.isEmpty():
        step = (state
                .join(up.select("model_id", F.col("v").alias("x"), F.col("parent").alias("px")),
                      ["model_id", "x"], "left")
                .join(up.select("model_id", F.col("v").alias("y"), F.col("parent").alias("py")),
                      ["model_id", "y"], "left")
                .withColumn("ux", F.col("lx") >= F.col("ly"))
                .withColumn("uy", F.col("ly") >= F.col("lx"))).checkpoint()
        passed.add(step.filter("ux").select("model_id", F.col("x").alias("v"))
                   .unionByName(step.filter("uy").select("model_id", F.col("y").alias("v")))
                   .distinct())
        state = (step.select(
            "model_id",
            F.when(F.col("ux"), F.col("px")).otherwise(F.col("x")).alias("x"),
            F.when(F.col("ux"), F.col("lx") - 1).otherwise(F.col("lx")).alias("lx"),
            F.when(F.col("uy"), F.col("py")).otherwise(F.col("y")).alias("y"),
            F.when(F.col("uy"), F.col("ly") - 1).otherwise(F.col("ly")).alias("ly"))
            .filter(F.col("x") != F.col("y"))).checkpoint()
    bridges = tree if passed.rounds == 0 else tree.join(
        passed.read().distinct(), ["model_id", "v"], "left_anti")
    pairs = bridges.select("model_id", F.least("v", "parent").alias("a"),
                           F.greatest("v", "parent").alias("b"))
    directed = edges.filter(F.col("src") != F.col("dst")).select(
        "model_id", "src", "dst", F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    return directed.join(pairs, ["model_id", "a", "b"]).select("model_id", "src", "dst").distinct()


def _by_size(sizes: DataFrame, limit: int) -> DataFrame:
    """Models whose size column ``_n`` is above ``limit``."""
    return sizes.filter(F.col("_n") > limit).select("model_id")


def find_bridges(edges: DataFrame, max_grouped_edges: int | None = None) -> DataFrame:
    """Directed edges whose undirected pair is a bridge, per model.

    Models up to ``max_grouped_edges`` edges are searched inside one task
    each; larger ones by joins (only when any exists)."""
    limit = GROUPED_SEARCH_MAX_EDGES if max_grouped_edges is None else max_grouped_edges
    big = _by_size(edges.groupBy("model_id").agg(F.count(F.lit(1)).alias("_n")), limit)
    if big.isEmpty():
        return find_bridges_grouped(edges)
    return (find_bridges_grouped(edges.join(big, "model_id", "left_anti"))
            .unionByName(find_bridges_by_joins(edges.join(big, "model_id", "left_semi"))))


def _is_node_id(c: str) -> F.Column:
    return F.col(c).rlike("^[0-9]+$")


def operator_bridges(bridges: DataFrame) -> DataFrame:
    """Bridges whose two ends are operator nodes (not boundary vertices)."""
    return bridges.filter(_is_node_id("src") & _is_node_id("dst"))


def graph_roots(graph_io: DataFrame, weights: DataFrame) -> DataFrame:
    """``(model_id, root_tensor)``: the graph input with the least ordinal
    that is not a weight."""
    w = distinct_weights(weights).select("model_id", F.col("name").alias("_w"))
    ins = distinct_io(graph_io).filter(F.col("direction") == "input")
    data_ins = ins.join(w, (ins.model_id == w.model_id) & (ins.name == w._w), "left_anti")
    return (data_ins.groupBy("model_id")
            .agg(F.min_by("name", "ordinal").alias("root_tensor")))


DEPTH_SCHEMA = "model_id long, node_idx int, depth int"


def _depth_group(pdf: pd.DataFrame) -> pd.DataFrame:
    model_id = int(pdf["model_id"].iloc[0])
    root = pdf["root"].dropna()
    if root.empty:
        return pd.DataFrame({"model_id": [], "node_idx": [], "depth": []})
    start = root.iloc[0]
    adj: dict[str, list[str]] = {}
    for s, d in zip(pdf["src"], pdf["dst"]):
        if s is not None and d is not None:
            adj.setdefault(s, []).append(d)
    depth = {start: 0}
    queue = deque([start])
    while queue:
        u = queue.popleft()
        for v in adj.get(u, ()):
            if v not in depth:
                depth[v] = depth[u] + 1
                queue.append(v)
    rows = [(model_id, int(v), d) for v, d in depth.items() if v.isdigit()]
    return pd.DataFrame(rows, columns=["model_id", "node_idx", "depth"])


# Models with more edges than this are searched with frontier joins instead
# of inside one task.
GROUPED_SEARCH_MAX_EDGES = 2_000_000


def _root_ids(roots: DataFrame) -> DataFrame:
    return roots.select("model_id", F.concat(F.lit(INPUT + ":"), F.col("root_tensor")).alias("root"))


def node_depths_grouped(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Breadth-first depths, one model per ``applyInPandas`` group."""
    keyed = edges.join(_root_ids(roots), "model_id", "left")
    return keyed.groupBy("model_id").applyInPandas(_depth_group, DEPTH_SCHEMA)


def node_depths_by_joins(edges: DataFrame, roots: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Breadth-first depths by frontier joins, for graphs too big for a task.

    Each round joins the frontier to the edges and drops vertices already
    reached (``left_anti``). Directed edges may point back to any earlier
    level, so the whole reached set is excluded; it is a round table, read
    in one scan and never rewritten, and lineage stays one round deep."""
    table = RoundTable(edges.sparkSession, "depths")
    frontier = table.add(_root_ids(roots).select("model_id", F.col("root").alias("v"),
                                                 F.lit(0).alias("depth")))
    e = edges.select("model_id", F.col("src").alias("v"), "dst").checkpoint()
    depth = 0
    while max_rounds is None or depth < max_rounds:
        depth += 1
        nxt = table.add(frontier.join(e, ["model_id", "v"]).select("model_id", F.col("dst").alias("v"))
                        .distinct().join(table.read().select("model_id", "v"), ["model_id", "v"],
                                         "left_anti")
                        .withColumn("depth", F.lit(depth)))
        if nxt.isEmpty():
            break
        frontier = nxt
    reached = table.read()
    return (reached.filter(F.col("v").rlike("^[0-9]+$"))
            .select("model_id", F.col("v").cast("int").alias("node_idx"), "depth"))


def node_depths(edges: DataFrame, roots: DataFrame,
                max_grouped_edges: int = GROUPED_SEARCH_MAX_EDGES) -> DataFrame:
    """Fewest directed hops from the root input vertex to each reachable node.

    Models up to ``max_grouped_edges`` edges are searched inside one task
    each; larger ones by frontier joins (only when any exists)."""
    sizes = edges.groupBy("model_id").agg(F.count(F.lit(1)).alias("_e"))
    big = sizes.filter(F.col("_e") > max_grouped_edges).select("model_id")
    if big.isEmpty():
        return node_depths_grouped(edges, roots)
    small_edges = edges.join(big, "model_id", "left_anti")
    big_edges = edges.join(big, "model_id", "left_semi")
    return (node_depths_grouped(small_edges, roots.join(big, "model_id", "left_anti"))
            .unionByName(node_depths_by_joins(big_edges, roots.join(big, "model_id", "left_semi"))))


def reachable_bridges(op_bridges: DataFrame, depths: DataFrame) -> DataFrame:
    """Operator bridges whose source has a depth, with that depth."""
    b = op_bridges.select("model_id", F.col("src").cast("int").alias("src"),
                          F.col("dst").cast("int").alias("dst"))
    d = depths.select("model_id", F.col("node_idx").alias("src"), F.col("depth").alias("src_depth"))
    return b.join(d, ["model_id", "src"]).select("model_id", "src", "dst", "src_depth")


def depth_profile(depths: DataFrame, reachable: DataFrame) -> DataFrame:
    """Per model and depth level: the nodes at that depth, the reachable
    operator bridges leaving it (the cut candidates there) and the nodes up
    to and including it. This is what a minimum cut spacing is chosen from.
    ``(model_id, depth, nodes, bridge_sources, nodes_up_to)``."""
    per_depth = depths.groupBy("model_id", "depth").agg(F.count(F.lit(1)).alias("nodes"))
    sources = (reachable.groupBy("model_id", F.col("src_depth").alias("depth"))
               .agg(F.count(F.lit(1)).alias("bridge_sources")))
    upto = (Window.partitionBy("model_id").orderBy("depth")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (per_depth.join(sources, ["model_id", "depth"], "left")
            .select("model_id", "depth", "nodes",
                    F.coalesce("bridge_sources", F.lit(0)).alias("bridge_sources"),
                    F.sum("nodes").over(upto).alias("nodes_up_to")))


def min_distances(models: DataFrame) -> DataFrame:
    """``(model_id, min_distance)``: ``bridge_dist``, null or negative meaning 6."""
    d = F.col("bridge_dist")
    return models.select("model_id", F.when(d.isNull() | (d < 0), F.lit(DEFAULT_MIN_DISTANCE))
                         .otherwise(d).cast("int").alias("min_distance"))


def space_cuts(reachable: DataFrame, distances: DataFrame) -> DataFrame:
    """Greedy cut choice per model over bridges in ``(src, dst)`` order.

    From ``last = 0`` accept a bridge when ``src_depth - last >
    min_distance``, then ``last = src_depth``. The scan is one ``aggregate``
    over the model's sorted bridge list (bounded by its bridge count)."""
    b = reachable.join(distances, "model_id", "left").withColumn(
        "min_distance", F.coalesce(F.col("min_distance"), F.lit(DEFAULT_MIN_DISTANCE)))
    grouped = b.groupBy("model_id").agg(
        F.sort_array(F.collect_list(F.struct("src", "dst", "src_depth"))).alias("bs"),
        F.first("min_distance").alias("md"))
    init = F.struct(F.lit(0).alias("last"),
                    F.array().cast("array<struct<src:int,dst:int,src_depth:int>>").alias("acc"))

    def step(state, x):
        take = (x["src_depth"] - state["last"]) > F.col("md")
        return F.struct(F.when(take, x["src_depth"]).otherwise(state["last"]).alias("last"),
                        F.when(take, F.concat(state["acc"], F.array(x)))
                        .otherwise(state["acc"]).alias("acc"))

    chosen = grouped.select("model_id", F.aggregate("bs", init, step)["acc"].alias("cuts"))
    return (chosen.select("model_id", F.posexplode("cuts").alias("pos", "c"))
            .select("model_id", (F.col("pos") + 1).cast("int").alias("cut_no"),
                    F.col("c.src").alias("src"), F.col("c.dst").alias("dst"),
                    F.col("c.src_depth").alias("src_depth")))


def part_boundaries(cuts: DataFrame, nodes: DataFrame, graph_io: DataFrame,
                    roots: DataFrame, drop_last_cut: bool = True) -> DataFrame:
    """Input and output tensor lists of each part.

    With k accepted cuts the first ``k - 1`` are used when k >= 2 (the last
    is ignored, ``drop_last_cut``), else the single one. Part 1 starts at the
    root input; each used cut ends a part at the outputs of its destination
    node, which start the next part; the last part ends at all graph outputs
    in ordinal order."""
    n = distinct_nodes(nodes).select("model_id", F.col("node_idx").alias("dst"), "outputs")
    k = cuts.groupBy("model_id").agg(F.max("cut_no").alias("k"))
    used = cuts.join(k, "model_id")
    if drop_last_cut:
        used = used.filter((F.col("k") < 2) | (F.col("cut_no") < F.col("k")))
    ends = used.join(n, ["model_id", "dst"]).select("model_id", "cut_no", "outputs")
    w = Window.partitionBy("model_id").orderBy("cut_no")
    root = roots.select("model_id", F.array("root_tensor").alias("root_in"))
    cut_parts = (ends.withColumn("prev_out", F.lag("outputs").over(w))
                 .join(root, "model_id", "left")
                 .select("model_id", F.col("cut_no").alias("part_no"),
                         F.coalesce("prev_out", "root_in").alias("inputs"),
                         F.col("outputs")))
    outs = (distinct_io(graph_io).filter(F.col("direction") == "output")
            .groupBy("model_id")
            .agg(F.transform(F.sort_array(F.collect_list(F.struct("ordinal", "name"))),
                             lambda s: s["name"]).alias("graph_outputs")))
    last = (ends.groupBy("model_id").agg(F.max_by("outputs", "cut_no").alias("inputs"),
                                         F.max("cut_no").alias("n"))
            .join(outs, "model_id", "left")
            .select("model_id", (F.col("n") + 1).cast("int").alias("part_no"), "inputs",
                    F.col("graph_outputs").alias("outputs")))
    return cut_parts.unionByName(last)


PART_NODE_SCHEMA = "model_id long, part_no int, node_idx int"


def _assign_group(nodes: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
    if parts.empty or nodes.empty:
        return pd.DataFrame({"model_id": [], "part_no": [], "node_idx": []})
    producers: dict[str, list[int]] = {}
    node_inputs: dict[int, list[str]] = {}
    for idx, ins, outs in zip(nodes["node_idx"], nodes["inputs"], nodes["outputs"]):
        node_inputs[int(idx)] = [t for t in ins if t]
        for t in outs:
            if t:
                producers.setdefault(t, []).append(int(idx))
    rows = []
    model_id = int(parts["model_id"].iloc[0])
    for part_no, ins, outs, wts in zip(parts["part_no"], parts["part_inputs"],
                                       parts["part_outputs"], parts["weights"]):
        stop = set(ins) | set(wts if wts is not None else [])
        seen: set[int] = set()
        queue = deque(t for t in outs if t not in stop)
        visited_t: set[str] = set()
        while queue:
            t = queue.popleft()
            if t in visited_t:
                continue
            visited_t.add(t)
            for p in producers.get(t, ()):
                if p not in seen:
                    seen.add(p)
                    queue.extend(x for x in node_inputs[p] if x not in stop)
        rows.extend((model_id, int(part_no), p) for p in sorted(seen))
    return pd.DataFrame(rows, columns=["model_id", "part_no", "node_idx"])


def assign_parts_grouped(parts: DataFrame, nodes: DataFrame, weights: DataFrame) -> DataFrame:
    """Backward searches of all parts of a model inside one task."""
    wset = (distinct_weights(weights).groupBy("model_id")
            .agg(F.collect_set("name").alias("weights")))
    p = parts.join(wset, "model_id", "left").select(
        "model_id", "part_no", F.col("inputs").alias("part_inputs"),
        F.col("outputs").alias("part_outputs"), "weights")
    n = distinct_nodes(nodes).select("model_id", "node_idx", "inputs", "outputs")
    return (n.groupBy("model_id").cogroup(p.groupBy("model_id"))
            .applyInPandas(_assign_group, PART_NODE_SCHEMA))


def assign_parts_by_joins(parts: DataFrame, nodes: DataFrame, weights: DataFrame) -> DataFrame:
    """Backward searches by frontier joins, for model graphs too big for a task.

    Each round joins the frontier tensors of every part to their producers,
    keeps the nodes the part has not reached yet, and steps to those nodes'
    inputs that are neither part inputs nor weights. Reached nodes are
    appended to a round table, so no round rewrites earlier ones."""
    spark = parts.sparkSession
    n = distinct_nodes(nodes)
    producers = (n.select("model_id", "node_idx", F.explode("outputs").alias("tensor"))
                 .filter(F.col("tensor") != "")).checkpoint()
    node_inputs = (n.select("model_id", "node_idx", F.explode("inputs").alias("tensor"))
                   .filter(F.col("tensor") != "")).checkpoint()
    part_inputs = parts.select("model_id", "part_no", F.explode("inputs").alias("tensor"))
    wnames = distinct_weights(weights).select("model_id", F.col("name").alias("tensor"))

    def open_tensors(df: DataFrame) -> DataFrame:
        return (df.join(part_inputs, ["model_id", "part_no", "tensor"], "left_anti")
                .join(wnames, ["model_id", "tensor"], "left_anti").distinct())

    frontier = open_tensors(parts.select("model_id", "part_no", F.explode("outputs").alias("tensor")))
    reached = RoundTable(spark, "part-nodes")
    while True:
        new = (frontier.join(producers, ["model_id", "tensor"])
               .select("model_id", "part_no", "node_idx").distinct())
        if reached.rounds:
            new = new.join(reached.read(), ["model_id", "part_no", "node_idx"], "left_anti")
        new = reached.add(new)
        if new.isEmpty():
            break
        frontier = open_tensors(new.join(node_inputs, ["model_id", "node_idx"])
                                .select("model_id", "part_no", "tensor"))
    return reached.read().select("model_id", F.col("part_no").cast("int"),
                                 F.col("node_idx").cast("int"))


# Models with more nodes than this have their parts searched by joins.
GROUPED_SEARCH_MAX_NODES = 1_000_000


def assign_parts(parts: DataFrame, nodes: DataFrame, weights: DataFrame,
                 max_grouped_nodes: int | None = None) -> DataFrame:
    """``(model_id, part_no, node_idx)``: nodes reached backwards from a
    part's outputs, stopping at the part's inputs and at weights.

    Models up to ``max_grouped_nodes`` nodes are searched inside one task
    each; larger ones by frontier joins (only when any exists)."""
    limit = GROUPED_SEARCH_MAX_NODES if max_grouped_nodes is None else max_grouped_nodes
    big = _by_size(distinct_nodes(nodes).groupBy("model_id").agg(F.count(F.lit(1)).alias("_n")),
                   limit)
    if big.isEmpty():
        return assign_parts_grouped(parts, nodes, weights)

    def pick(df: DataFrame, how: str) -> DataFrame:
        return df.join(big, "model_id", how)

    return (assign_parts_grouped(pick(parts, "left_anti"), pick(nodes, "left_anti"), weights)
            .unionByName(assign_parts_by_joins(pick(parts, "left_semi"), pick(nodes, "left_semi"),
                                               pick(weights, "left_semi"))))


def validate_graphs(nodes: DataFrame, weights: DataFrame, graph_io: DataFrame) -> DataFrame:
    """Structural defects, one row each: ``(model_id, kind, tensor, node_idx)``.

    * ``undefined_input``: a non-empty node input that no graph input, weight
      or node output defines;
    * ``duplicate_output``: a tensor produced by more than one node (row at
      the later producer);
    * ``order``: a node consuming a tensor that only later nodes produce;
    * ``missing_output``: a graph output neither produced nor a graph input.
    """
    n = distinct_nodes(nodes)
    io = distinct_io(graph_io)
    cons = _consumers(n).select("model_id", "tensor", F.col("dst").alias("node_idx")).distinct()
    prods = _producers(n).select("model_id", "tensor", F.col("src").alias("node_idx"))
    first_prod = prods.groupBy("model_id", "tensor").agg(
        F.min("node_idx").alias("first_p"), F.count(F.lit(1)).alias("n_p"),
        F.max("node_idx").alias("last_p"))
    defined_outside = (io.filter(F.col("direction") == "input")
                       .select("model_id", F.col("name").alias("tensor"))
                       .unionByName(distinct_weights(weights)
                                    .select("model_id", F.col("name").alias("tensor")))
                       .distinct())
    undefined = (cons.join(first_prod, ["model_id", "tensor"], "left_anti")
                 .join(defined_outside, ["model_id", "tensor"], "left_anti")
                 .select("model_id", F.lit("undefined_input").alias("kind"), "tensor", "node_idx"))
    dup = (prods.groupBy("model_id", "tensor").agg(F.count(F.lit(1)).alias("c"),
                                                   F.max("node_idx").alias("node_idx"))
           .filter(F.col("c") > 1)
           .select("model_id", F.lit("duplicate_output").alias("kind"), "tensor", "node_idx"))
    order = (cons.join(first_prod, ["model_id", "tensor"])
             .filter(F.col("first_p") > F.col("node_idx"))
             .join(defined_outside, ["model_id", "tensor"], "left_anti")
             .select("model_id", F.lit("order").alias("kind"), "tensor", "node_idx"))
    produced_or_input = (prods.select("model_id", "tensor")
                         .unionByName(io.filter(F.col("direction") == "input")
                                      .select("model_id", F.col("name").alias("tensor"))))
    missing = (io.filter(F.col("direction") == "output")
               .select("model_id", F.col("name").alias("tensor"))
               .join(produced_or_input, ["model_id", "tensor"], "left_anti")
               .select("model_id", F.lit("missing_output").alias("kind"), "tensor",
                       F.lit(None).cast("int").alias("node_idx")))
    return undefined.unionByName(dup).unionByName(order).unionByName(missing)


def declare_initializers(graph_io: DataFrame, weights: DataFrame) -> DataFrame:
    """The graph inputs in ordinal order followed by the weights that are not
    inputs yet, by name; ordinals renumbered from 0."""
    w = distinct_weights(weights)
    ins = (distinct_io(graph_io).filter(F.col("direction") == "input")
           .select("model_id", "name", F.col("ordinal").alias("_o"), F.lit(0).alias("_g")))
    extra = (w.select("model_id", "name").join(ins.select("model_id", "name"),
                                              ["model_id", "name"], "left_anti")
             .select("model_id", "name", F.lit(None).cast("int").alias("_o"), F.lit(1).alias("_g")))
    allin = ins.unionByName(extra).join(
        w.select("model_id", "name", "data_type", "dims", F.lit(True).alias("is_weight")),
        ["model_id", "name"], "left")
    order = Window.partitionBy("model_id").orderBy("_g", "_o", "name")
    return allin.select(
        "model_id", (F.row_number().over(order) - 1).cast("int").alias("ordinal"), "name",
        F.coalesce("is_weight", F.lit(False)).alias("is_weight"), "data_type", "dims")


def used_initializers(parts: DataFrame, part_nodes: DataFrame, nodes: DataFrame,
                      weights: DataFrame) -> DataFrame:
    """Per part: ``part_weights`` (sorted distinct weight names its nodes
    consume) and ``inputs`` extended by those not already listed."""
    n = distinct_nodes(nodes).select("model_id", "node_idx", F.explode("inputs").alias("name"))
    w = distinct_weights(weights).select("model_id", "name")
    consumed = (part_nodes.join(n, ["model_id", "node_idx"])
                .join(w, ["model_id", "name"], "left_semi")
                .groupBy("model_id", "part_no")
                .agg(F.sort_array(F.collect_set("name")).alias("part_weights")))
    joined = parts.join(consumed, ["model_id", "part_no"], "left").withColumn(
        "part_weights", F.coalesce("part_weights", F.array().cast("array<string>")))
    extra = F.filter("part_weights", lambda x: ~F.array_contains(F.col("inputs"), x))
    return joined.select("model_id", "part_no", "part_weights",
                         F.concat("inputs", extra).alias("inputs"))


def missing_part_weights(parts: DataFrame, used: DataFrame, weights: DataFrame) -> DataFrame:
    """Names a part declares as input that are parent weights but not among
    its own consumed weights, with the parent's dims."""
    declared = parts.select("model_id", "part_no", F.explode("inputs").alias("name"))
    own = used.select("model_id", "part_no", F.explode("part_weights").alias("name"))
    w = distinct_weights(weights).select("model_id", "name", "dims")
    return (declared.join(w, ["model_id", "name"])
            .join(own, ["model_id", "part_no", "name"], "left_anti")
            .select("model_id", "part_no", "name", "dims").distinct())
