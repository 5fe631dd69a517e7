"""Sharding, mixing, packing, token counts, line rules and classifiers."""

import json
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import corpus_pipeline
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadshape.llm import queries, token_counts as counting
from loadshape.llm.line_rules import line_verdicts, text_counts, without_common_lines
from loadshape.llm.mixing import mix_sources, mixed_documents
from loadshape.llm.packing import pack_pieces, token_pieces
from loadshape.llm.quality_model import scored_quality
from loadshape.llm.sharding import shuffle_into_shards
from loadshape.llm.token_counts import WordTrie, piece_scores, token_counts
from loadshape.llm.tokens import Encoder
from loadshape.llm.toxicity import Automaton, Term, scored_toxicity, text_score

DOCUMENTS = "doc_id long, text string, source string, weight long, total long"


def documents(spark, rows):
    """Rows of (doc_id, text, source) with further columns whose names operators use themselves."""
    return spark.createDataFrame([(*row, 1, 2) for row in rows], DOCUMENTS)


def odd_texts(count=3000):
    """Made-up strings that mix scripts, white space, contractions and special tokens."""
    draw = random.Random(1)
    parts = ["'", "'s", "re", "ll", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", " ", "a", "B", "é", "1", "²", "中", "😀", "!", "#", "<|endoftext|>"]
    return ["".join(draw.choice(parts) for _ in range(draw.randint(0, 14))) for _ in range(count)] + [None, "word " * 4000]


def test_shards_are_even_gapless_and_repeatable(spark):
    rows = spark.createDataFrame([(i % 90 or None, 5) for i in range(100)] + [(7, 5)] * 31, "doc_id long, copies long")
    found = shuffle_into_shards(rows, 4).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [32, 33, 33, 33]
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sorted(r.row_number for r in found) == list(range(131))
    assert sorted(map(tuple, shuffle_into_shards(rows.repartition(3), 4).collect()), key=str) == sorted(map(tuple, found), key=str)
    assert shuffle_into_shards(rows.limit(0), 4).count() == 0


def test_mix_meets_every_target(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(0, 30), draw.choice(["a", "b", "b", "b", "c", None])) for i in range(300)]
    rows += [(1, None, "a"), (None, "x y", "d"), (None, "x y", "d"), (500, "", "empty")]
    found = mix_sources(documents(spark, rows)).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 3 * r["size"] for r in found)
    taken, targets, sizes = Counter(), {}, Counter()
    for r in found:
        taken[r.source] += r.taken
        sizes[r.source] += r["size"]
        targets[r.source] = r.target
    assert all(taken[s] == round(targets[s]) for s in targets)
    weights = dict(zip(["a", "b", "c", "d", "empty", None], [5, 2, 1, 5, 2, 1], strict=True))
    open_sources, left, wanted = set(weights), sum(sizes.values()), {}
    while full := {s for s in open_sources if left * weights[s] / sum(weights[x] for x in open_sources) > 3 * sizes[s]}:
        wanted |= {s: 3 * sizes[s] for s in full}
        left, open_sources = left - sum(3 * sizes[s] for s in full), open_sources - full
    wanted |= {s: left * weights[s] / sum(weights[x] for x in open_sources) for s in open_sources}
    assert targets == pytest.approx(wanted)
    mixed = Counter(r.doc_id for r in mixed_documents(documents(spark, rows)).collect())
    assert all(abs(mixed[r.doc_id] * r["size"] - r.taken) <= r["size"] for r in found if r.doc_id not in (None, 1))
    assert mix_sources(documents(spark, [])).count() == mixed_documents(documents(spark, [])).count() == 0


@pytest.mark.parametrize("more", [[], ["aB!", "aB!é1", "a ", "!  \n", "<|end"]])
def test_ids_equal_the_tokenizers_library(more):
    """Also where texts spell out added tokens, or parts of one stand in neighbouring texts; ``more`` are made up."""
    file = json.loads(queries.tokenizer_file("byte_bpe_50k.json"))
    file["added_tokens"] += [file["added_tokens"][0] | {"id": 50257 + i, "content": token} for i, token in enumerate(more)]
    file, texts = json.dumps(file), [*odd_texts(), "<|endof", "text|>", "it's <|endoftext|> 's<|endoftext|><|endoftext|>"]
    tokenizer = Tokenizer.from_str(file)
    found = [ids[a:b].tolist() for ids, bounds in Encoder(file).encode(pa.array(texts)) for a, b in zip(bounds, bounds[1:], strict=False)]
    assert found == [x.ids for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_packing_round_trip(spark):
    texts = odd_texts(300)
    rows = documents(spark, [(i, text, None) for i, text in enumerate(texts)])
    pieces = token_pieces(rows, queries.tokenizer_file("byte_bpe_50k.json").decode(), 2, 64, with_ids=True)
    found = pack_pieces(pieces, 64, most_open=8).collect()
    sequences, ids = defaultdict(list), defaultdict(list)
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == len(sequences[r.sequence_id]) and r.length == len(r.ids)
        sequences[r.sequence_id] += r.ids
    for r in sorted(found, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and (r.piece == 0 or r.length == 64)
        ids[r.doc_id] += r.ids
    tokenizer = Tokenizer.from_str(queries.tokenizer_file("byte_bpe_50k.json").decode())
    assert all(ids[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for i, text in enumerate(texts))
    assert max(map(len, sequences.values())) <= 64
    assert len(sequences) <= 1.05 * sum(map(len, sequences.values())) / 64 + 8
    assert pack_pieces(pieces.limit(0), 64).count() == 0


def test_token_counts_are_those_of_the_best_segmentation(spark):
    model = queries.tokenizer_file("piece_bpe_32k.model")
    scores = piece_scores(model)
    unknown = WordTrie(scores).unknown

    def count(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(best[end - 1][0] + unknown * size, best[end - 1][1] + size)]
            options += [(best[i][0] + scores[word[i:end]], best[i][1] + 1) for i in range(end) if word[i:end] in scores]
            best.append(max(options, key=lambda x: x[0]))
        return best[-1][1]

    texts = [t for t in odd_texts(300) if t is None or len(t) < 100] + ["the theory of therapies"]
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    found = token_counts(documents(spark, [(i, text, None) for i, text in enumerate(texts)]), model).collect()
    wanted = {i: (len(x), sum(count("▁" + word) for word in x)) for i, x in enumerate(words)}
    assert {r.doc_id: (r.n_words, r.n_tokens) for r in found} == wanted


def test_words_share_the_scores_of_common_prefixes(monkeypatch):
    """The trie grows only by letters that leave it, and a small one that starts afresh counts alike."""
    trie = WordTrie(piece_scores(queries.tokenizer_file("piece_bpe_32k.model")))
    words, nodes = ["therapy", "other", "therapies", "the", "therapy"], []
    counts = [(trie.count(word), nodes.append(len(trie.best)))[0] for word in words]
    assert [b - a for a, b in zip(nodes, nodes[1:], strict=False)] == [5, 3, 0, 0]
    monkeypatch.setattr(counting, "MOST_NODES", 4)
    assert [trie.count(word) for word in words] == counts and len(trie.best) <= 9


def test_line_counts():
    texts = [*odd_texts(2000), "a b\na b\n a b\n\n\na b", "x y z\n" * 9, "one two three four five six seven eight " * 2]

    def count(text):
        text, seen, repeated, covered = text or "", set(), 0, set()
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        for line in text.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                repeated += line in seen
                seen.add(line)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        for i, window in enumerate(windows):
            if times[window] > 1:
                covered.update(range(i, i + 8))
        return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)]

    assert [list(x.values()) for x in text_counts(pa.array(texts)).to_pylist()] == [count(text) for text in texts]


def test_lines_of_a_host_that_most_documents_share(spark):
    draw = random.Random(3)
    words = lambda count: " ".join("".join(draw.choices("abcdefgh", k=8)) for _ in range(count))
    menu, own = [words(4) for _ in range(12)], [words(30) for _ in range(40)]
    header = lambda i: "\n".join(f"{line.upper()}  {i % 10}" for line in menu)
    rows = [(i, f"{header(i)}\n{text}", "host") for i, text in enumerate(own)]
    rows += [(99, header(4) + "\nalone here", "host"), (100, f"{header(1)}\n{own[0]}", None), (101, None, None)]
    found = {r.doc_id: r for r in line_verdicts(documents(spark, rows), most_documents=5).collect()}
    assert all(found[i].kept and found[i].n_common_words == 60 for i in range(40))
    assert found[99].n_common_words == 60 and not found[99].base_failed and not found[99].kept
    assert found[100].n_common_words == 0 and found[100].kept and not found[101].kept
    left = {r.doc_id: r.text for r in without_common_lines(documents(spark, rows), most_documents=5).collect()}
    assert left[3] == own[3] and left[100] == rows[-2][1] and left[101] is None
    assert line_verdicts(documents(spark, [])).count() == 0


def test_lines_of_many_templates_and_of_small_hosts(spark):
    """Made-up pages: a large host with 40 templates, each in 2.5% of its texts, and a host with six texts."""
    draw = random.Random(4)
    words = lambda count: " ".join("".join(draw.choices("abcdefgh", k=8)) for _ in range(count))
    menus, notice = [words(30) for _ in range(40)], words(30)
    rows = [(i, f"{menus[i % 40]}\n{words(5)}", "large") for i in range(2400)]
    rows += [(3000 + i, f"{notice}\n{words(5)}" if i < 4 else words(30), "small") for i in range(6)]
    found = {r.doc_id: r for r in line_verdicts(documents(spark, rows)).collect()}
    assert all(found[i].n_common_words == 30 and not found[i].kept for i in [*range(2400), *range(3000, 3004)])
    assert all(found[i].n_common_words == 0 and found[i].kept for i in (3004, 3005))


def test_terms_match_within_their_edits():
    automaton = Automaton([Term("rubbish", False, 1), Term("fool", True, 0)])
    found = {word: automaton.edits(word) for word in ("rubbish", "rubish", "ru8bish", "rubb1sh!", "rubbishes", "foolish", "fo", "fol", "")}
    assert found == {"rubbish": 0, "rubish": 1, "ru8bish": 1, "rubb1sh!": 0, "rubbishes": -1, "foolish": 0, "fo": -1, "fol": -1, "": -1}
    assert text_score(automaton, "what rubbish you write") > 0.5 > text_score(automaton, 'she called it "rubbish" and left')


def test_quoted_terms_alone_are_no_abuse():
    """Made-up sentences; an unquoted term near a quoted one makes both count."""
    score = lambda text: text_score(Automaton([Term("rubbish", False, 1)]), text)
    quote, filler = 'she called it "rubbish" and', "many other words stand here between both of the quotations"
    assert max(score(quote), score(f"{quote} {quote}"), score(f" {filler} ".join([quote] * 9))) < 0.5
    assert score(f"{quote} {filler} what rubbish") > 0.9 and score(f"{quote} what rubbish") > score("what rubbish") > 0.5


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


def test_automata_agree_with_plain_edit_distances():
    draw = random.Random(7)
    word = lambda least: "".join(draw.choices("abcd", k=draw.randint(least, 7)))
    for _ in range(60):
        terms = [Term(word(3), draw.random() < 0.4, draw.randint(0, 2)) for _ in range(4)]
        automaton = Automaton(terms)
        for text in [word(1) for _ in range(40)]:
            found = [
                edits
                for t in terms
                for edits in [min(edit_distance(t.text, text[:n]) for n in (range(len(text) + 1) if t.stem else [len(text)]))]
                if edits <= t.edits
            ]
            assert automaton.edits(text) == min(found, default=-1), (terms, text)


def test_long_regular_lines_differ(spark):
    """Two different lines of 2,048 letters whose sums of powers agree, one the other with its letters swapped."""
    line = "a"
    while len(line) < 2048:
        line += line.translate(str.maketrans("ab", "ba"))
    other = line.translate(str.maketrans("ab", "ba"))
    found = line_verdicts(documents(spark, [(1, f"{line}\n{other}", None), (2, f"{line}\n{line}", None)])).collect()
    assert {r.doc_id: r.n_dup_lines for r in found} == {1: 0, 2: 1}


def test_classifiers_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").dropDuplicates(["doc_id"])
    for query, label in ((queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")):
        rows = query(spark, sf001).join(labels, "doc_id").where("held_out").collect()
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
        assert sum(r.predicted == r[label] for r in rows) > 0.95 * len(rows)


def test_classifiers_without_labels_or_texts(spark):
    rows = documents(spark, [(1, None, None), (None, "", "a")])
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for score in (scored_toxicity, scored_quality):
        assert all(0 <= r.score <= 1 for r in score(rows, none).collect())
        assert score(rows.limit(0), none).count() == 0


def test_stages_keep_columns_of_any_name(spark, sf0001):
    """The packed tokens of each document are those of its kept text."""
    names = ["_id", "_key", "_copies", "_row", "_text_key", "_times", "score", "predicted"]
    rows = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    docs = rows.select("*", *(F.lit(i + 7.5).alias(name) for i, name in enumerate(names)))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == [*rows.columns, *names]
    kept = docs.collect()
    assert kept and all([r[name] for name in names] == [i + 7.5 for i in range(len(names))] for r in kept)
    tokenizer, packed = Tokenizer.from_str(queries.tokenizer_file("byte_bpe_50k.json").decode()), defaultdict(list)
    pieces = queries.packed_pieces(spark.createDataFrame(kept, docs.schema), with_ids=True).collect()
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        packed[r.doc_id] += r.ids
    copies = Counter(r.doc_id for r in kept)
    once = {r.doc_id: r.text or "" for r in kept if copies[r.doc_id] == 1}
    assert once and all(packed[i] == [*tokenizer.encode(text, add_special_tokens=False).ids, queries.END_OF_TEXT] for i, text in once.items())


def test_pipeline_stages_on_odd_rows(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    assert corpus_pipeline.run(spark, odd).count() > 0
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, rows.limit(0), odd)
        assert result.count() == 0
