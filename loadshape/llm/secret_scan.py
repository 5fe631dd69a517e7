"""Find credentials in texts and blank them out.

Three patterns find assigned passwords, access keys and long hexadecimal strings.
Secrets without a telling shape stand out by how evenly they use their characters:
a window slides over every long run of one character class, and the Shannon entropy
of the window follows from the counts of the one character that enters and the one
that leaves. What looks random but is harmless (identifiers, checksums, embedded
images, alphabets) is on an allow-list, which silences the entropy test alone."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.session import ship_package

ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
LEAST_ASSIGNED = 12
PATTERNS = {"access": re.compile(r"AKIA[A-Z0-9]{14,}"), "hex": re.compile(r"[0-9a-f]{16,}")}
BASE_KINDS = ["assign", *PATTERNS]


class CharacterClass(NamedTuple):
    """Runs of ``characters`` are suspect where ``window`` of them in a row have ``least_bits`` of entropy each."""

    kind: str
    characters: str
    window: int
    least_bits: float


#: A random window of 24 hexadecimal digits has about 3.5 bits a character, one of 32 from the base-64 alphabet 4.6; words, paths and numbers stay below the limits.
CLASSES = (CharacterClass("random_hex", "0-9A-Fa-f", 24, 3.3), CharacterClass("random_text", "A-Za-z0-9+/_-", 32, 4.3))
KINDS = [*BASE_KINDS, *(c.kind for c in CLASSES)]

#: Harmless strings of high entropy.
ALLOWED = (
    r"\b[0-9A-Fa-f]{8}-(?:[0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}\b",  # UUIDs
    r"\b(?:md5|sha1|sha224|sha256|sha384|sha512)[-:=]\x20?[A-Za-z0-9+/_=-]+",  # labelled checksums
    r"data:[a-z]+/[a-z0-9.+-]+;base64,[A-Za-z0-9+/=]+",  # embedded files
    r"[A-Za-z0-9+/_-]*(?:abcdefghijklm|ABCDEFGHIJKLM|0123456789[Aa])[A-Za-z0-9+/_-]*",  # alphabets
    r"(?<![A-Za-z0-9+/_-])[A-Za-z]+(?:[/_-][A-Za-z]+)*(?![A-Za-z0-9+/_-])",  # words, and words joined to paths or names
)

Span = tuple[str, int, int]
SPANS = "array<struct<kind: string, start: int, end: int>>"


def random_stretches(run: str, window: int, least_bits: float) -> Iterator[tuple[int, int]]:
    """The stretches of ``run`` covered by windows with at least that entropy.

    With n characters in the window and a count c for each distinct one, the entropy is
    log2(n) - sum(c * log2(c)) / n; a step changes two terms of the sum. The terms are
    whole multiples of 2**-32, so no rounding error builds up along the run."""
    terms = [0, *(round(c * log2(c) * 2**32) for c in range(1, window + 1))]
    most = (log2(window) - least_bits) * window * 2**32
    counts, total, start, end = dict.fromkeys(run, 0), 0, 0, -1
    for i, character in enumerate(run):
        if i >= window:
            gone = run[i - window]
            total += terms[counts[gone] - 1] - terms[counts[gone]]
            counts[gone] -= 1
        total += terms[counts[character] + 1] - terms[counts[character]]
        counts[character] += 1
        if i + 1 >= window and total <= most:
            if end >= 0 and i + 1 - window > end:
                yield start, end
                end = -1
            start, end = (i + 1 - window if end < 0 else start), i + 1
    if end >= 0:
        yield start, end


class Scanner:
    """Finds the secrets of one text at a time."""

    def __init__(self, classes: Iterable[CharacterClass] = CLASSES, allowed: Iterable[str] = ALLOWED):
        self.classes = [(c, re.compile(f"(?<![{c.characters}])[{c.characters}]{{{c.window},}}")) for c in classes]
        self.allowed = [re.compile(pattern) for pattern in allowed]

    def random_spans(self, text: str) -> Iterator[Span]:
        allowed = None
        for c, runs in self.classes:
            for run in runs.finditer(text):
                for start, end in random_stretches(run[0], c.window, c.least_bits):
                    start, end = run.start() + start, run.start() + end
                    if allowed is None:
                        allowed = [m.span() for pattern in self.allowed for m in pattern.finditer(text) if len(m[0]) >= c.window]
                    if not any(a <= start and end <= b for a, b in allowed):
                        yield c.kind, start, end

    def spans(self, text: str | None) -> list[Span]:
        """Kind, start and end of every secret in code points, by start and then in the order of the kinds."""
        text = text or ""
        found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= LEAST_ASSIGNED]
        found += [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in pattern.finditer(text)]
        found += self.random_spans(text)
        order = {kind: i for i, kind in enumerate([*BASE_KINDS, *(c.kind for c, _ in self.classes)])}
        return sorted(found, key=lambda span: (span[1], order[span[0]]))


def blanked(text: str | None, spans: list[Span], mark: str) -> str | None:
    """``text`` with ``mark`` in place of every stretch that spans cover."""
    kept, done = [], 0
    for _, start, end in spans:
        if start >= done:
            kept += [text[done:start], mark]
        done = max(done, end)
    return "".join([*kept, text[done:]]) if spans else text


def secret_spans(documents: DataFrame, classes: Iterable[CharacterClass] = CLASSES, allowed: Iterable[str] = ALLOWED) -> DataFrame:
    """``doc_id`` and ``spans`` of every document row; other columns are not read.

    A null or empty text has no spans. Rows that repeat, or share an id, each get their own."""
    ship_package(documents.sparkSession)
    classes, allowed = tuple(classes), tuple(allowed)

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        scanner = Scanner(classes, allowed)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in scanner.spans(text.as_py())] for text in texts]
        return pa.array(found, pa.list_(kind))

    return documents.select("doc_id", spans("text").alias("spans"))


def without_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with ``mark`` in place of every secret; all other columns stay as they are, and so does a null text."""
    ship_package(documents.sparkSession)

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        scanner = Scanner()
        return pa.array([blanked(text, scanner.spans(text), mark) for text in (t.as_py() for t in texts)], pa.string())

    return documents.select(*(clean("text").alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns))
