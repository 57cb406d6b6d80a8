"""Alignment, numbering and accuracy of the placement backtest."""

from __future__ import annotations

from edgeprof.operators import evaluation as E


def test_align_truncates_to_shortest_device(spark):
    rows = []
    eid = 0
    for ord_, n in [(0, 3), (1, 5), (2, 4)]:
        for k in range(1, n + 1):
            eid += 1
            rows.append((eid, "m", ord_, k, float(k + ord_)))
    idx = spark.createDataFrame(rows, "eval_id long, model_name string, device_ord int, run_idx long, seconds double")
    manifest = spark.createDataFrame([(0,), (1,), (2,)], "device_ord int")
    aligned = E.align_runs(idx, manifest)
    assert sorted({r.run_idx for r in aligned.collect()}) == [1, 2, 3]
    none = E.align_runs(idx, spark.createDataFrame([(0,), (1,), (2,), (3,)], "device_ord int"))
    assert none.count() == 0


def test_number_runs_continue_across_models(spark):
    a = spark.createDataFrame([("b", 1), ("b", 2), ("a", 1), ("a", 2), ("a", 3)],
                              "model_name string, run_idx long")
    got = sorted(tuple(r) for r in E.number_runs(a).collect())
    assert got == [("a", 1, 1), ("a", 2, 2), ("a", 3, 3), ("b", 1, 4), ("b", 2, 5)]


def test_accuracy_of_recorded_backtests(spark):
    # Counts expand the two recorded 100-run backtests.
    rows = ([(True, True)] * 22 + [(True, False)] * 76 + [(False, False)] * 2)
    d = spark.createDataFrame(rows, "prediction_was_correct boolean, random_was_fastest boolean")
    r = E.placement_accuracy(d, 3).first()
    assert (r.runs, r.predictor_hits, r.random_hits, r.predictor_pct, r.random_pct) == (100, 98, 22, 98.0, 22.0)
    assert abs(r.expected_pct - 100 / 3) < 1e-12
    empty = E.placement_accuracy(d.limit(0), 5).first()
    assert empty.runs == 0 and empty.predictor_pct is None and empty.expected_pct == 20.0


def test_group_positions_match_row_number(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from edgeprof.operators.stats import group_positions
    # One hot group holding most rows, and a few small ones.
    df = spark.range(20000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 13).cast("string"))).alias("g"),
        (F.col("id") * 7919 % 20011).alias("o"), F.col("id").alias("u"))
    got = group_positions(df, ["g"], ["o", "u"], partitions=16).select("u", "position")
    want = df.select("u", F.row_number().over(Window.partitionBy("g").orderBy("o", "u")).alias("position"))
    assert got.exceptAll(want).count() == 0 and got.count() == 20000


def test_decisions_from_aligned_runs(spark):
    # Two models, three devices; device 1 is fastest for "a", device 0 for "b";
    # the predictor agrees on "a" and ties on "b" (ties go to the lower ordinal).
    rows = []
    for run in (1, 2):
        rows += [("a", run, 0, 3.0, 0.9), ("a", run, 1, 1.0, 0.1), ("a", run, 2, 2.0, 0.5),
                 ("b", run, 0, 1.0, 0.7), ("b", run, 1, 2.0, 0.2), ("b", run, 2, 3.0, 0.2)]
    aligned = spark.createDataFrame(rows, "model_name string, run_idx long, device_ord int, "
                                          "seconds double, prediction double")
    manifest = spark.createDataFrame([(0, "pi-a"), (1, "pi-b"), (2, "nano")],
                                     "device_ord int, device_label string")
    winners = E.run_winners(aligned)
    numbers = E.number_runs(aligned.select("model_name", "run_idx"))
    d = {(r.model, r.run_number): r for r in E.decisions(winners, numbers, manifest, 3).collect()}
    assert sorted(d) == [("a", 1), ("a", 2), ("b", 3), ("b", 4)]
    assert d[("a", 1)].actual_fastest_device == "pi-b" and d[("a", 1)].prediction_was_correct
    assert d[("b", 3)].actual_fastest_device == "pi-a"
    assert d[("b", 3)].predicted_fastest_device == "pi-b" and not d[("b", 3)].prediction_was_correct
    for r in d.values():
        assert r.random_selection_device in ("pi-a", "pi-b", "nano")
        assert r.random_was_fastest == (r.random_selection_device == r.actual_fastest_device)
    acc = E.placement_accuracy(E.decisions(winners, numbers, manifest, 3), 3).first()
    assert acc.runs == 4 and acc.predictor_hits == 2


def test_placement_regret_known_answer(spark):
    rows = [("m", 1, 0, 5.0, 1.0), ("m", 1, 1, 2.0, 1.0), ("m", 2, 0, 1.0, 9.0), ("m", 2, 1, 4.0, 3.0),
            ("n", 1, 0, 3.0, 2.0), ("n", 1, 1, 3.0, 1.0)]
    scored = spark.createDataFrame([(m, k, o, f"d{o}", s, p) for m, k, o, s, p in rows],
                                   "model_name string, run_idx long, device_ord int, device_label string, "
                                   "seconds double, prediction double")
    got = {r.model_name: tuple(r)[1:] for r in E.placement_regret(scored).collect()}
    assert got == {"m": (2, 3.0, 6.0, 9.0, 6.0, "d0", 6.0), "n": (1, 3.0, 3.0, 3.0, 0.0, "d0", 3.0)}
