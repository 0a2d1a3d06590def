"""Plain versions of the document operators, written for clarity; tests compare with them."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def simhash(text: str | None, shingle: int) -> int:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(keys: list, linked) -> dict:
    """Smallest key reachable from each key over all linked pairs."""
    root = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a in keys:
            for b in keys:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def removed(docs: list[tuple[int, str | None]], window: int) -> list[tuple[int, int, int, str]]:
    """(key, words, removed words, kept text) by comparing all windows with those of smaller keys."""
    holders = defaultdict(set)
    split = [(key, WORD.findall(text or "")) for key, text in docs]
    for key, words in split:
        for i in range(len(words) - window + 1):
            holders[tuple(words[i : i + window])].add(key)
    out = []
    for key, words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if min(holders[tuple(words[i : i + window])]) < key:
                gone.update(range(i, i + window))
        out.append((key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out
