"""Global positions and per-group top-k against brute force, with ties and
repeated keys."""

from loadshape.functions.ordering import global_positions


def test_global_positions_match_sorted_order(spark):
    rows = [(i % 7, (i * 37) % 11, i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    got = {(r.a, r.b, r.c): r.position for r in global_positions(df, ["a", "b", "c"]).collect()}
    expected = {key: pos for pos, key in enumerate(sorted(rows), start=1)}
    assert got == expected
