"""Secret scans and fill-in-the-middle cuts against plain versions. All credentials below are made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from math import log2

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadshape.llm.fill_in_middle import RankIndex, fill_in_middle, restored_text
from loadshape.llm.secret_scan import Scanner, random_stretches, secret_spans, without_secrets

SCHEMA = "doc_id long, text string, spans string, output string, n long"


def table(spark, rows):
    """Rows of (doc_id, text) with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, text, "s", "o", 7) for i, text in rows], SCHEMA)


def entropy(text):
    return -sum(c / len(text) * log2(c / len(text)) for c in Counter(text).values())


def random_key(draw, alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", size=40):
    return "".join(draw.choice(alphabet) for _ in range(size))


def test_sliding_entropy_equals_recomputed_windows():
    draw = random.Random(3)
    for _ in range(60):
        run = "".join(draw.choice("abcdefghijklmnop"[: draw.choice([2, 6, 16])]) * draw.choice([1, 1, 9]) for _ in range(draw.randint(5, 60)))
        covered = {i + j for i in range(len(run) - 11) if entropy(run[i : i + 12]) >= 2.701 for j in range(12)}
        stretches = list(random_stretches(run, 12, 2.701))
        assert {i for a, b in stretches for i in range(a, b)} == covered
        assert all(b < c for (_, b), (c, _) in zip(stretches, stretches[1:], strict=False))


def test_patterns_and_allowed_strings():
    draw = random.Random(4)
    scan = lambda text: [(kind, text[a:b]) for kind, a, b in Scanner().spans(text)]
    key = random_key(draw)
    assert scan(f"é Api_Key': \"{'x' * 12}\" token=short1") == [("assign", f"Api_Key': \"{'x' * 12}")]
    assert scan("AKIA" + "B7" * 7 + " AKIA" + "B7" * 6) == [("access", "AKIA" + "B7" * 7)]
    assert scan("0123456789abcdef 0123456789abcde") == [("hex", "0123456789abcdef")]
    assert scan(f"é {key}!") == [("random_text", key)]
    assert scan("9F86D081884C7D659A2FEAA0C55AD015") == [("random_hex", "9F86D081884C7D659A2FEAA0C55AD015")]
    assert not scan(f"sha256-{key} data:image/png;base64,{key}{key} 3F2504E0-4F89-41D3-9A0C-0305E82C3301")
    assert not scan("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
    assert not scan("/usr/local/share/documentation/JavaServerFaces/Donaudampfschifffahrtsgesellschaftskapitaen")
    assert sum(scan(random_key(draw)) != [] for _ in range(200)) >= 190


def test_spans_and_clean_texts_of_a_table(spark):
    secret = "token = " + "Zz9" * 5
    rows = [(1, None), (2, ""), (3, f"a {secret} b {secret}"), (3, f"a {secret} b {secret}"), (None, "password:" + "0123456789abcdef" * 2)]
    rows += [(4, "word " * 60_000 + secret), (5, "ſecret: " + "q" * 20)]
    found = sorted(((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in secret_spans(table(spark, rows)).collect()), key=str)
    assert found == [
        (0, [("assign", 0, 41), ("hex", 9, 41)]), (1, []), (2, []),
        (3, [("assign", 2, 25), ("assign", 28, 51)]), (3, [("assign", 2, 25), ("assign", 28, 51)]),
        (4, [("assign", 300_000, 300_023)]), (5, []),
    ]
    clean = without_secrets(table(spark, rows), "#")
    assert clean.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert sorted(clean.where("doc_id is null or doc_id < 4").select("text").collect(), key=str) == [("#",), ("",), ("a # b #",), ("a # b #",), (None,)]
    assert secret_spans(table(spark, [])).count() == without_secrets(table(spark, [])).count() == 0


@pytest.mark.parametrize("steps", [[1], [0, 1, 200], [0] * 50 + [5000], [3]])
def test_rank_index_is_exact(steps):
    draw = np.random.default_rng(1)
    for size in (1, 2, 5, 4096, 4097, 20_000):
        values = np.cumsum(draw.choice(steps, size)).astype(np.int64)
        index = RankIndex(values)
        assert (index[np.arange(size)] == values).all()
        assert np.abs(values - index.predicted(np.arange(size))).max() <= 127


def plain_version(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_a_plain_version_and_are_restored(spark):
    draw = random.Random(6)
    parts = ["ab", "Word", " ", "\n", "é", "中", "😀", "<P", "S>", "<", ">", "<M>x", "7", "."]
    rows = [(i, "".join(draw.choices(parts, [9] * 11 + [1, 9, 9], k=draw.randint(0, 30)))) for i in range(600)]
    rows += [(7, None), (None, "no id"), (None, None), (601, "word, " * 90_000), (602, "x" * 70_000), (603, "x" * 70_000), (7, "twice"), (7, "twice")]
    found = fill_in_middle(table(spark, rows)).withColumn("restored", restored_text(F.col("form"), F.col("output"))).collect()
    assert Counter(tuple(r)[:6] for r in found) == Counter(plain_version(*row) for row in rows)
    assert Counter((r.doc_id, r.restored) for r in found) == Counter((i, text or "") for i, text in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(table(spark, [])).count() == 0
