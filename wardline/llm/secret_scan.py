"""Secret scans with multipart credential linking.

Strong candidates stand alone: assignments to names like ``password``, access
keys with a known prefix, and long hexadecimal runs. Other parts of a
credential are weak: a user or client identifier, a random-looking token
without a name, and an endpoint all occur in harmless text. They are reported
only where complementary parts occur in one scope. A scope is a paragraph or a
configuration block: text without a blank line. However far apart they stand in
it, parts are joined, and a weak part counts if the parts linked to it, itself
included, name an identifier and a secret, or a secret and an endpoint.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.tables import slices

# Kinds in the order in which spans with the same start are listed.
STRONG = ("assign", "access", "hex")
WEAK = ("identifier", "token", "endpoint")
_ORDER = {kind: place for place, kind in enumerate(STRONG + WEAK)}
# What each kind contributes to a credential.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "identifier": "identifier", "token": "secret", "endpoint": "endpoint"}

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_NAME = re.compile("password|passwd|secret|token|api_?key", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{24,}")
_IDENTIFIER = re.compile(
    r"""(?<![^\W_])(?:user(?:_?name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?([\w.@-]{3,})""", re.IGNORECASE | re.ASCII
)
_TOKEN = re.compile(r"(?<![\w+/-])(?=[\w+/-]*[0-9])(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])[\w+/-]{20,}={0,2}", re.ASCII)
_ENDPOINT = re.compile(r"(?<![\w+])[a-z][a-z0-9+]*://[^\s\"'<>]+", re.ASCII)

Span = tuple[str, int, int]


def strong_spans(text: str) -> list[Span]:
    """Assignments of 6 and more characters, access keys of 20, hexadecimal runs of 24."""
    spans = []
    if _NAME.search(text):
        spans += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return spans + [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]


def weak_spans(text: str) -> list[Span]:
    found = []
    if "=" in text or ":" in text:
        found += [("identifier", m.start(), m.end()) for m in _IDENTIFIER.finditer(text)]
    # A random-looking value that is named as an identifier isn't a secret.
    found += _outside([("token", m.start(), m.end()) for m in _TOKEN.finditer(text)], found)
    if "://" in text:
        found += [("endpoint", m.start(), m.end()) for m in _ENDPOINT.finditer(text)]
    return found


def linked(strong: list[Span], weak: list[Span], scopes: list[int]) -> list[Span]:
    """The weak spans that complementary parts support.

    ``scopes`` has the ends of the scopes in order. All parts are sorted once;
    for each role, a binary search finds the nearest part before and after a
    weak span, so the work doesn't grow with the pairs. If the nearest part is in
    another scope, so are all further ones. Parts that overlap are one part,
    which doesn't complement itself.
    """
    parts = {role: sorted((s, e) for k, s, e in strong + weak if ROLES[k] == role) for role in ("identifier", "secret", "endpoint")}
    # Ends aren't sorted where parts overlap: the furthest end so far stands for all before it.
    ends = {role: _running_ends(own) for role, own in parts.items()}

    def near(role: str, start: int, end: int) -> bool:
        scope = bisect_left(scopes, end)
        after = bisect_left(parts[role], (end, 0))
        if after < len(parts[role]) and bisect_left(scopes, parts[role][after][1]) == scope:
            return True
        # The last part that ends before this one starts; parts in between overlap it.
        before = bisect_left(ends[role], start + 1)
        return before > 0 and bisect_left(scopes, ends[role][before - 1]) == scope

    needed = {"identifier": ("secret",), "secret": ("identifier", "endpoint"), "endpoint": ("secret",)}
    return [(k, s, e) for k, s, e in weak if any(near(role, s, e) for role in needed[ROLES[k]])]


def _outside(spans: list[Span], others: list[Span]) -> list[Span]:
    """The spans that overlap none of ``others``, which are in order of their starts."""
    starts, ends = [s for _, s, _ in others], _running_ends([(s, e) for _, s, e in others])
    return [x for x in spans if not ((at := bisect_left(starts, x[2])) and ends[at - 1] > x[1])]


def _running_ends(parts: list[tuple[int, int]]) -> list[int]:
    ends: list[int] = []
    for _, end in parts:
        ends.append(max(end, ends[-1]) if ends else end)
    return ends


def scan(text: str) -> tuple[list[Span], list[Span]]:
    """Strong and supported weak spans, each by start, then kind. Weak spans within strong ones are left out."""
    strong = sorted(strong_spans(text), key=lambda x: (x[1], _ORDER[x[0]]))
    weak = _outside(weak_spans(text), strong)
    if weak:
        scopes = [m.start() for m in re.finditer(r"\n\s*\n", text)] + [len(text)]
        weak = sorted(linked(strong, weak, scopes), key=lambda x: (x[1], _ORDER[x[0]]))
    return strong, weak


def find_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, strong, weak) of every row: arrays of (kind, start, end), in characters, end exclusive.

    Null counts as empty text.
    """
    span = "array<struct<kind: string, start: int, end: int>>"
    arrow_span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            found = [scan(t) for t in batch.column("_text").to_pylist()]
            sides = [[[dict(zip(("kind", "start", "end"), s)) for s in row[i]] for row in found] for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *[pa.array(s, arrow_span) for s in sides]], names=["key", "strong", "weak"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    return rows.mapInArrow(find, f"key {kind}, strong {span}, weak {span}").withColumnRenamed("key", key)
