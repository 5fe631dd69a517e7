"""Exact, near and passage deduplication against brute force on small tables."""

import hashlib
import random
import re
from collections import Counter

import pytest

from loadshape.llm import exact_dedup, near_dedup
from loadshape.llm.components import connected_components
from loadshape.llm.exact_dedup import ExtendibleIndex, build_index, equal_texts, without_copies
from loadshape.llm.near_dedup import near_copies, without_near_copies
from loadshape.llm.repeated_passages import without_repeated_passages

SCHEMA = "doc_id long, text string, source string, copies long, node string"


def table(spark, rows):
    """Rows of (doc_id, text) with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, text, None, 9, "x") for i, text in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up texts: nulls, empty ones, copies, near copies, repeated ids and rows, one long text."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 7))) for _ in range(400)]
    base = [draw.choice(words) for _ in range(220)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, "É"), (7, "é"), (8, "a" * 700), (9, "ab" * 300)]
    for i in range(10, 40):
        copy = list(base)
        for _ in range(i % 15):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        rows.append((i, " ".join(copy)))
    rows += [(40, " ".join(base)), (40, " ".join(base)), (41, " ".join(base).upper()), (None, "one"), (None, None)]
    return [*rows, (42, " ".join(draw.choice(words) for _ in range(9000)))]


def test_equal_texts(spark, odd_rows):
    plain = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    groups = {}
    for i, text in odd_rows:
        groups.setdefault(plain(text), []).append(i)
    wanted = Counter(
        (i, max((x for x in groups[plain(t)] if x is not None), default=None), len(groups[plain(t)]), hashlib.sha256(plain(t).encode()).hexdigest())
        for i, t in odd_rows
    )
    found = equal_texts(table(spark, odd_rows)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == wanted
    assert sum(r.kept for r in found) == len(groups)
    kept = without_copies(table(spark, odd_rows))
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert sorted(plain(r.text) for r in kept.collect()) == sorted(groups)


def test_equal_texts_reads_every_text_twice(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    texts = spark.range(500).selectExpr("id as doc_id", "concat('Text ', id % 300) as text").mapInArrow(counted, "doc_id long, text string")
    assert equal_texts(texts).where("kept").count() == 300
    assert read.value == 1000


def test_index_splits_and_chains():
    index = ExtendibleIndex(capacity=2)
    for i in range(40):
        index.add(i % 20 * 8, b"text %d" % (i // 20), "", i, 1)
    index.add(8, b"text 0", "", 99, 3)
    entries = [e for _, bucket in index.buckets() for chain in bucket.chains.values() for e in chain]
    assert len(entries) == 40 and index.depth > 3
    assert all(len(bucket.chains) <= 2 for _, bucket in index.buckets())
    assert [e for e in entries if e[2] == 99] == [[b"text 0", "", 99, 4]]


def test_owners_hold_ranges_of_the_hash(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "OWNER_BYTES", 5000)
    rows = build_index(table(spark, [(i, f"text {i}") for i in range(3000)])).collect()
    codes, depths = {}, {}
    for r in rows:
        code = int.from_bytes(bytes.fromhex(r.text_sha256)[:8], "little", signed=True)
        codes.setdefault(r.owner, []).append(code)
        assert code % (1 << r.depth) == r.bucket and depths.setdefault((r.owner, r.bucket), r.depth) == r.depth
    ranges = [(min(codes[owner]), max(codes[owner])) for owner in sorted(codes)]
    assert len(rows) == 3000 and len(ranges) > 3 and max(depths.values()) > 0
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:], strict=False))


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 101), (103, 101), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(51)}, 100: 100, 101: 100, 103: 100}


@pytest.mark.parametrize(("each", "block"), [(2, near_dedup.BLOCK_SHINGLES), (5, near_dedup.BLOCK_SHINGLES), (5, 2000), (5, 500)])
def test_near_copies(spark, odd_rows, each, block, monkeypatch):
    """With small blocks, groups are compared band by band and bands in parts; no link may be lost."""
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    rows = [(i, text) for i, text in odd_rows if i is not None]
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(each, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j], key=lambda g: rows[g][0])
    wanted = Counter((rows[i][0], len(sets[i]), rows[group[i]][0]) for i in range(len(rows)))
    found = near_copies(table(spark, rows), words_each=each).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == wanted
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    kept = without_near_copies(table(spark, odd_rows), words_each=each).collect()
    assert {r.doc_id for r in kept} == {component for _, _, component in wanted} | {None}


def test_one_near_copy_stays_without_ids_or_with_equal_ids(spark):
    """Made-up texts: each letter stands for one text, and its copies differ in the last word."""
    text = lambda letter, last: " ".join(f"{letter}{i}" for i in range(60)) + f" {last}"
    rows = [(None, text("a", i)) for i in range(3)] + [(None, text("b", i)) for i in range(2)]
    rows += [(7, text("c", i)) for i in range(3)] + [(8, text("c", 9)), (7, text("d", 0)), (None, ""), (None, " "), (7, "")]
    for order in (rows, rows[::-1]):
        kept = [(r.doc_id, r.text[:1]) for r in without_near_copies(table(spark, order)).collect()]
        assert sorted(kept, key=str) == sorted([(None, "a"), (None, "b"), (7, "c"), (7, "d"), (None, ""), (None, " "), (7, "")], key=str)


def test_repeated_passages(spark, odd_rows):
    rows = [(n, text) for n, (_, text) in enumerate(odd_rows)]
    texts = [(text or "").encode() for _, text in rows]
    times = Counter(text[i : i + 200] for text in texts for i in range(len(text) - 199))
    wanted = {}
    for n, text in enumerate(texts):
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if times[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\x01" * 200
        left = bytes(c for c, x in zip(text, gone, strict=True) if not x)
        wanted[n] = (len(text), sum(gone), len(re.findall(rb"\x01+", gone)), hashlib.sha256(left).hexdigest(), left)
    found = without_repeated_passages(table(spark, rows), with_text=True).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept_bytes)) for r in found} == wanted
    assert any(0 < x[1] < x[0] for x in wanted.values())


def test_repeated_passages_cut_from_one_reading(spark):
    """Unique rows and those that come twice are cut from the same reading of the texts."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    shared = "".join(random.Random(5).choices("abcdefgh ", k=300))  # made up for the test
    rows = [(i, f"{i} {shared} {i}") for i in [*range(60), *range(40)]]
    texts = spark.createDataFrame(rows, "doc_id long, text string").mapInArrow(counted, "doc_id long, text string")
    assert all(r.n_removed >= 300 for r in without_repeated_passages(texts).collect())
    assert read.value == 5 * len(rows)


@pytest.mark.parametrize("operator", [equal_texts, without_copies, near_copies, without_near_copies, without_repeated_passages])
def test_empty_table(spark, operator):
    assert operator(table(spark, [])).count() == 0
