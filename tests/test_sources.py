"""File listing and monitoring-response sources."""

from __future__ import annotations

import json
import os
import tempfile

from edgeprof.sources.files import scan_files
from edgeprof.sources.metrics import flatten_responses, response_samples


def test_scan_files(spark):
    root = tempfile.mkdtemp(prefix="scan-")
    os.makedirs(os.path.join(root, "a", "b"))
    # Made-up sample files of a few bytes each.
    for name, size in [("a/x.JPG", 3), ("a/b/y.png", 5), ("a/b/notes.txt", 2), ("z.tiff", 1)]:
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(b"\0" * size)
    got = sorted((os.path.basename(r.path), r.extension, r.size_bytes) for r in scan_files(spark, root).collect())
    assert got == [("x.JPG", "jpg", 3), ("y.png", "png", 5), ("z.tiff", "tiff", 1)]


def test_flatten_responses(spark):
    # Made-up monitoring responses: one good, one failed, one empty, one broken.
    good = {"status": "success", "data": {"result": [
        {"metric": {"__name__": "node_cpu_seconds_total", "instance": "a:9100", "mode": "idle"},
         "value": [1704067200.5, "12.5"]},
        {"metric": {"instance": "b:9100"}, "value": [1704067200, "NaN"]}]}}
    docs = [json.dumps(good), json.dumps({"status": "error", "data": {"result": []}}),
            json.dumps({"status": "success", "data": {"result": []}}), "{broken"]
    rows = flatten_responses(spark.createDataFrame([(d,) for d in docs], "value string")).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.metric == "node_cpu_seconds_total" and r.labels == {"instance": "a:9100", "mode": "idle"}
    assert r.value == 12.5 and r.ts.timestamp() == 1704067200.5


def test_response_samples_keep_every_element(spark):
    # Made-up answers with broken elements; each element keeps its place.
    elements = [{"metric": {"instance": "a", "x": ""}, "value": [1704067200.1234, "1.5e1"]},
                {"value": [1704067200, "+Inf"], "metric": {}}, {"metric": {"instance": "b"}, "value": [1704067200]},
                {"metric": {"instance": "b"}}, {"metric": {"instance": "b"}, "value": ["soon", "1"]}, "text"]
    whole = json.dumps({"data": {"result": elements}})
    bodies = [(1, 200, whole), (2, 200, json.dumps({"data": {"result": elements[:1]}}, indent=3)), (3, 503, whole),
              (4, 200, whole[:-1]), (5, 200, whole + "x"), (6, 200, '{"data": {"result": {}}}'), (7, 200, "[]"),
              (8, 200, '{"data": {"result": []}}'), (9, 200, ""), (1, 200, whole[:-1] + ', "more": 1}')]
    responses = spark.createDataFrame([(k, "q", s, b) for k, s, b in bodies],
                                      "response_id long, query string, status_code int, body string")
    rows = sorted(response_samples(responses).collect(), key=lambda r: (r.response_id, r.position))
    first = ({"instance": "a", "x": ""}, 1704067200.123, 15.0)
    want = [first, ({}, 1704067200.0, None), *[({"instance": "b"}, None, None)] * 3, ({}, None, None)]
    got = [(r.labels, r.ts and r.ts.timestamp(), r.value) for r in rows]
    assert got == [x for x in want for _ in range(2)] + [first]
    assert [r.position for r in rows] == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 0]
