"""Spelling variants against a plain comparison of all pairs."""

import random
import re
from collections import Counter
from itertools import combinations

from loadshape.llm.spelling import pivots, prefix, spelling_variants

SCHEMA = "doc_id long, text string, word string, n long, root string"


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1 :] or a[same + 1 :] == b[same + 1 :] and len(a) == len(b))


def plain_variants(texts):
    lowered = (re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts)
    n = {w: c for w, c in Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t)).items() if c >= 5 and len(w) >= 6}
    near = {w: [] for w in n}
    for a, b in combinations(n, 2):
        if one_edit_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {w: f for w in n for f in [min(near[w], key=lambda x: (-n[x], x), default=None)] if f and n[f] >= 5 * n[w]}
    root = lambda w: root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_pivots_are_the_cheapest_disjoint_pair():
    draw = random.Random(8)
    for _ in range(500):
        ranks = [draw.randint(0, 9) for _ in range(draw.randint(4, 12))]
        places, last = prefix(ranks)
        assert last == sorted(ranks)[2] and set(places) == {i for i, r in enumerate(ranks) if r <= last}
        a, b = pivots(ranks, places)
        assert b - a > 1 and ranks[a] + ranks[b] == min(ranks[x] + ranks[y] for x, y in combinations(places, 2) if y - x > 1)


def test_variants_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(9)
    letters = "abcdeéÿ"
    texts = [None, "", " ", "aaaaaaa " * 40 + "aaaaaa " * 6 + "aaaaaaaa " * 6, "b" * 3000 + " " + "b" * 2999]
    texts += [texts[-1]] * 5 + ["STRASSE StraßE strasse ÉCOLES ÉCOLES ÉCOLES écolés × ××××××÷ "] * 6
    for _ in range(150):
        word = "".join(draw.choice(letters) for _ in range(draw.randint(6, 11)))
        count = 700
        while count >= 5:
            texts.append(f"{word}, " * count)
            place, count = draw.randrange(len(word)), count // draw.choice([2, 5, 6])
            word = word[:place] + draw.choice(["", draw.choice(letters), word[place] + draw.choice(letters)]) + word[place + 1 :]
    rows = [(i % 50 or None, text, "w", 1, "r") for i, text in enumerate(texts)]
    found = spelling_variants(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_variants(texts)
    assert sum(r.form is not None and r.form != r.root for r in found) > 20


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    assert spelling_variants(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).count() == 0
