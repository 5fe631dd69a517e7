"""Loading the raw export from CSV files that Spark reads in many splits."""

import datetime as dt

from loadshape.plans.profiles import profiles_from_csv


def write_export(folder, lines, files):
    """Made-up readings: ``lines`` of a few customers, dealt to ``files`` in runs."""
    folder.mkdir()
    each = -(-len(lines) // files)
    for i in range(files):
        (folder / f"part_{i:03d}.csv").write_text("\n".join(lines[i * each : (i + 1) * each]) + "\n")


def reading(i):
    time = dt.datetime(2012, 1, 1) + dt.timedelta(minutes=30 * (i // 3))
    return f'{1000 + i % 3},{time},{i},"note, ""quoted""",0.{i % 10},,"",0,0'


def test_files_make_no_difference_and_reruns_replace(spark, tmp_path):
    lines = [reading(i) for i in range(300)] + ["1001", "1002,2012-01-01 10:00:00,1,0,n/a", "1009,2012-01-01 10:00:00"]
    results = []
    for files in (1, 4, 4):
        export = tmp_path / f"export{len(results)}"
        write_export(export, lines, files)
        results.append(sorted(map(tuple, profiles_from_csv(spark, str(export), str(tmp_path / "store")).collect())))
    assert results[0] == results[1] == results[2] and len(results[0]) == 10
    stored = spark.read.parquet(str(tmp_path / "store" / "lines"))
    rejects = {(r.shard[-12:], r.line_no, r.reason) for r in stored.where("kind = 'reject'").collect()}
    assert rejects == {("part_003.csv", 73, "no_time"), ("part_003.csv", 74, "bad_kwh")}
    assert stored.count() == len(lines)
