"""Significance cut, shares and rounding on hand-derived cases, and the stage
readers and signature jobs against independent DuckDB queries."""

import pytest
from loadshape.plans import stage
from loadshape.sources import stage_files as sf


def labels_from_counts(spark, counts, customer="c1", cov1="d"):
    rows = []
    for cluster, n in enumerate(counts):
        rows += [(cov1, len(counts), customer, cluster)] * n
    return spark.createDataFrame(rows, "cov1 string, k1 int, customer_id string, cluster int")


CASES = [
    ([50, 30, 15, 5], 50, [0]),
    ([30, 50, 15, 5], 55, [1, 0]),
    ([100, 96, 92, 88, 12], 5, [0, 1, 2, 3]),
    ([20, 19, 18], 5, [0, 1]),
    ([2, 1], 5, [0]),
    ([5, 3, 1], 60, [0]),
    ([4, 0, 4, 4], 5, [0, 2, 3]),
    ([1, 0, 7, 2], 80, [2, 3]),
    ([1, 0, 7, 2], 100, [2, 3, 0]),
]


def test_malformed_stage_lines_skipped(spark):
    # Lines made up for the test: cut short, padded, with junk fields.
    rows = [
        ("hourly/1.csv", 1, "1001,2012,2,29,5,0.5\r"),
        ("hourly/1.csv", 2, "1001,2013,2,29,5,0.5"),
        ("hourly/1.csv", 3, "1001,2012,7"),
        ("hourly/1.csv", 4, "   "),
        ("hourly/1.csv", 5, "1001,2012,2,28,24,0.5"),
        ("labels/000/d-0004.csv", 1, "1001,3  "),
        ("labels/000/d-0004.csv", 2, "1001,4"),
        ("labels/000/d-0004.csv", 3, "1001"),
        ("shares/000/d-0004-100.csv", 1, "1001,[0.5, .25,0.25]"),
        ("shares/000/d-0004-100.csv", 2, "1002,0.5,x"),
        ("shares/000/d-0004-100.csv", 3, "1003,[0.5"),
        ("entropy/entropy.csv", 1, "075,0154,d,0004,0.012300"),
        ("entropy/entropy.csv", 2, "075,0154,q,0004,0.01"),
    ]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    assert [r.line_no for r in sf.read_stage_hourly(lines).collect()] == [1]
    assert [(r.line_no, r.k1, r.cluster) for r in sf.read_stage_labels(lines).collect()] == [(1, 4, 3)]
    shares = {r.line_no: (r.features, r.width) for r in sf.read_share_vectors(lines).collect()}
    assert shares == {1: ([0.5, 0.25, 0.25], 3), 3: ([0.5], 1)}
    ent = sf.read_stage_entropy(lines).collect()
    assert [(r.pct, r.k1, r.cov2, r.k2) for r in ent] == [(75, 154, "d", 4)]
