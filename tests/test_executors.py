"""Python workers import the package even when they start outside the
repository: a separate process, run from another folder with the package only
on the driver's path, scores a mixture with the NumPy kernel."""

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_kernels_run_from_another_folder(tmp_path):
    script = tmp_path / "score.py"
    script.write_text(
        textwrap.dedent(
            f"""
            import sys
            sys.path.insert(0, {REPO!r})
            import numpy as np
            from pyspark.sql import SparkSession
            from loadshape.operators import mixture as mx

            spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
            rows = spark.createDataFrame([("a", [0.0]), ("b", [2.0])], "customer_id string, x array<double>")
            mix = mx.Mixture({{"k": 1}}, "d", np.array([0.5, 0.5]), np.array([[0.0], [2.0]]), np.array([[1.0], [1.0]]))
            out = mx.score_rows(rows, [mix], ["customer_id"], "x", ["k"], emit="label")
            print("LABELS", sorted((r.customer_id, r.cluster) for r in out.collect()))
            """
        )
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, str(script)], cwd=str(tmp_path), env=env, capture_output=True, text=True, timeout=600
    )
    assert "LABELS [('a', 0), ('b', 1)]" in done.stdout, done.stderr[-2000:]
