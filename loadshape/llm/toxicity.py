"""Toxic language by a lexicon that forgives misspellings.

A trie holds the terms: whole words and stems, learnt from labelled documents.
Levenshtein automata run over the trie, so one walk along a word finds every
term within its allowed number of edits. Look-alike digits and signs count as
letters, other signs inside a word are skipped. Words around a hit then tell
abuse from quotation."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from sys import intern

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshape.llm.labelled import fit_on_sample
from loadshape.session import ship_package

LOOK_ALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
OPENING, CLOSING = "\"'“„«‘‹", "\"'”“»’›"
WINDOW = 8
STEM_LENGTHS = range(4, 13)


@dataclass(frozen=True)
class Term:
    """``stem``: any word that begins with it matches. ``edits``: misspellings allowed."""

    text: str
    stem: bool
    edits: int


@dataclass
class Node:
    children: dict[str, Node] = field(default_factory=dict)
    word_edits: int = -1
    stem_edits: int = -1
    most_edits: int = -1


class State(dict):
    """A set of (trie node, edits so far) with its successors by character, filled in as texts need them."""

    def __init__(self, automaton: Automaton, places: dict[int, tuple[Node, int]]):
        super().__init__()
        self.automaton, self.places = automaton, places
        ends = [e for n, e in places.values() if e <= n.word_edits or e <= n.stem_edits]
        self.edits = min(ends, default=-1)

    def __missing__(self, char: str) -> State:
        self[char] = following = self.automaton.step(self, char)
        return following


class Automaton:
    """All terms' Levenshtein automata at once, made deterministic on demand."""

    def __init__(self, terms: Iterable[Term]):
        root = Node()
        for term in terms:
            node, path = root, [root]
            for char in term.text:
                node = node.children.setdefault(char, Node())
                path.append(node)
            if term.stem:
                node.stem_edits = max(node.stem_edits, term.edits)
            else:
                node.word_edits = max(node.word_edits, term.edits)
            for node in path:
                node.most_edits = max(node.most_edits, term.edits)
        self.states: dict[frozenset, State] = {}
        self.start = self._state([(root, 0)])
        self.dead = self._state([])

    def _state(self, places: Iterable[tuple[Node, int]]) -> State:
        best: dict[int, tuple[Node, int]] = {}
        waiting = list(places)
        while waiting:
            node, edits = waiting.pop()
            if edits > node.most_edits or (id(node) in best and best[id(node)][1] <= edits):
                continue
            best[id(node)] = (node, edits)
            waiting += [(child, edits + 1) for child in node.children.values()]
        key = frozenset((k, e) for k, (_, e) in best.items())
        if key not in self.states:
            self.states[key] = State(self, best)
        return self.states[key]

    def step(self, state: State, char: str) -> State:
        char = LOOK_ALIKES.get(char, char)
        if not char.isalpha():
            return state
        places = []
        for node, edits in state.places.values():
            if edits <= node.stem_edits:
                places.append((node, edits))
            if char in node.children:
                places.append((node.children[char], edits))
            places.append((node, edits + 1))
            places += [(child, edits + 1) for child in node.children.values()]
        return self._state(places)

    def edits(self, word: str) -> int:
        """The fewest edits between a lower-case word and a term it matches; -1 if none."""
        state, dead = self.start, self.dead
        for char in word:
            state = state[char]
            if state is dead:
                return -1
        return state.edits


def is_quoted(words: list[str], place: int) -> bool:
    """Whether a quotation opens in the window before a word, or at it, and closes in the window after."""
    before, after = words[max(0, place - WINDOW) : place + 1], words[place : place + WINDOW + 1]
    return any(w[0] in OPENING for w in before) and any(w.rstrip(".,;:!?")[-1:] in tuple(CLOSING) for w in after)


def text_score(automaton: Automaton, text: str) -> float:
    """Every hit adds to the score, a misspelt one less. A quoted hit counts like others if
    an unquoted one stands in the window around it. All remaining quoted hits count as one, at
    a fifth of its weight, so quotations alone never reach 0.5."""
    words = text.lower().split()
    found = {word: edits for word in set(words) if (edits := automaton.edits(word)) >= 0}
    if not found:
        return 0.0
    weights = {i: 3.0 if found[word] == 0 else 1.5 for i, word in enumerate(words) if word in found}
    quoted = {i for i in weights if is_quoted(words, i)}
    abuse = weights.keys() - quoted
    reported = {i for i in quoted if abuse.isdisjoint(range(i - WINDOW, i + WINDOW + 1))}
    total = sum(weight for i, weight in weights.items() if i not in reported)
    return 1 - math.exp(-total - 0.2 * max((weights[i] for i in reported), default=0.0))


def _words(text: str) -> frozenset[str]:
    return frozenset(intern("".join(c for c in word if c.isalpha())) for word in set(text.lower().split()))


def _forms(words: frozenset[str]) -> Iterator[tuple[str, bool]]:
    """Every word of a text, and every stem that its words begin with."""
    for word in words:
        if len(word) >= STEM_LENGTHS.start:
            yield word, False
        for n in range(STEM_LENGTHS.start, min(len(word), STEM_LENGTHS.stop)):
            yield word[:n], True


def _frequent_forms(texts: list[frozenset[str]], least: int) -> dict[tuple[str, bool], int]:
    """Forms in at least ``least`` texts. A form is counted only if the stem one
    letter shorter is frequent, so rare forms take no memory."""
    frequent: dict[tuple[str, bool], int] = {}
    for n in STEM_LENGTHS:
        known = n == STEM_LENGTHS.start
        level: Counter = Counter()
        for words in texts:
            stems = {word[:n] for word in words if len(word) > n and (known or (word[: n - 1], True) in frequent)}
            level.update([(stem, True) for stem in stems])
            level.update([(word, False) for word in words if len(word) == n and (known or (word[:-1], True) in frequent)])
        frequent |= {form: count for form, count in level.items() if count >= least}
    return frequent


def _mostly_copies(texts: list[frozenset[str]]) -> bool:
    """Whether most texts share over a third of their words with the next one."""
    pairs = list(zip(texts, texts[1:], strict=False))
    return 2 * sum(3 * len(a & b) > len(a | b) for a, b in pairs) > len(pairs)


def learn_terms(sample: list[tuple[str, int]]) -> list[Term]:
    """The lexicon that labelled texts support.

    A candidate is a word or stem that stands in toxic texts far more often
    than chance allows and hardly in others. Candidates are taken by how many
    toxic texts they explain, each text counting half as much for every term
    it already has, so words that merely share a text with an insult add
    nothing; nor do words of a text that has many near copies. Among forms that
    explain the same texts the longest wins. Terms of five letters or more
    allow an edit, unless clean texts have a word that close."""
    toxic, clean = [_words(t) for t, y in sample if y], [t for t, y in sample if not y]
    if not toxic:
        return []
    share = len(toxic) / len(sample)
    enough = max(3, math.ceil(math.log(1e6) / -math.log(min(share, 0.5))))
    counts = _frequent_forms(toxic, enough)
    others: Counter = Counter()
    for text in clean:
        others.update({form for form in _forms(_words(text)) if form in counts})
    counts = {form: n for form, n in counts.items() if others[form] * share <= 0.02 * n * (1 - share)}
    texts: dict[tuple[str, bool], list[int]] = {form: [] for form in counts}
    for i, words in enumerate(toxic):
        for form in {form for form in _forms(words) if form in counts}:
            texts[form].append(i)
    worth, least = [1.0] * len(toxic), max(1.5, enough / 4)
    chosen: list[tuple[str, bool]] = []
    while texts:
        gains = {form: sum(worth[i] for i in at) for form, at in texts.items()}
        most = max(gains.values())
        if most < least:
            break
        best = max((f for f in gains if gains[f] == most), key=lambda f: (len(f[0]), not f[1], f[0]))
        alike = [f for f in texts if f[0].startswith(best[0]) and len(texts[f]) >= 0.98 * len(texts[best])]
        best = max(alike, key=lambda f: (len(f[0]), not f[1], f[0]))
        if not _mostly_copies([toxic[i] for i in texts[best]]):
            chosen.append(best)
            for i in texts[best]:
                worth[i] /= 2
        texts = {f: at for f, at in texts.items() if gains[f] >= least and not (f[0].startswith(best[0]) or best[0].startswith(f[0]))}
    vocabulary = {word for text in clean for word in text.lower().split()}
    terms = []
    for text, stem in chosen:
        edits = 1 if len(text) >= 5 else 0
        near = Automaton([Term(text, stem, edits)])
        if edits and any(near.edits(word) > 0 for word in vocabulary):
            edits = 0
        terms.append(Term(text, stem, edits))
    return terms


def fit_lexicon(documents: DataFrame, labels: DataFrame, most: int = 2000) -> list[Term]:
    """Learn the terms from up to ``most`` toxic and ``most`` other labelled documents."""
    return fit_on_sample(documents, labels, "toxic", most, learn_terms)


def toxicity_score(text: str, terms: list[Term]) -> Column:
    """Toxicity of a text column, 0 to 1. Null and empty texts score 0."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = Automaton(terms)
        for texts in batches:
            yield pa.array([text_score(automaton, x.as_py() or "") for x in texts], pa.float64())

    return score(F.col(text))


def scored_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from 0.5 on) of every row, the lexicon learnt from ``labels``."""
    ship_package(documents.sparkSession)
    scored = documents.select("doc_id", toxicity_score("text", fit_lexicon(documents, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that score below 0.5, all columns as they were."""
    ship_package(documents.sparkSession)
    return documents.where(toxicity_score("text", fit_lexicon(documents, labels)) < 0.5)
