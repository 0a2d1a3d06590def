"""Token ids of texts by a tokenizer that drops white space, encoding each word only once.

Such a tokenizer cuts a text at white space before anything else, so a text's
ids are those of its words, joined. Words and the runs of letters in them repeat
a lot, and are remembered. The ids are always those of the ``tokenizers``
library: its merging model encodes the runs of plain words, and the library
itself every other word, as well as whole texts for other tokenizers.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import tokenizers

from wardline.llm.tables import Recent

KNOWN_WORDS = 300_000
KNOWN_RUNS = 400_000
_LONGEST = 64
# How the supported tokenizers cut a text; other ones encode whole texts.
_CUT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_STEPS = ["NFC", "Replace", "Lowercase"]
# Words of Western European letters and visible ASCII characters. Apostrophes may start a suffix
# and "<" a special token, so words with these are left to the library.
_PLAIN = re.compile(r"[!-&(-;=-~À-ÖØ-öø-ÿ]+")
_RUNS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def _byte_letters() -> dict[int, str]:
    """The visible character that stands for each byte: itself in Latin-1, or one from 256 on for the others."""
    hidden = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
    return {b: chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256)}


class WordIds:
    """Packed ids of texts; ``config`` is the content of a tokenizer file."""

    def __init__(self, config: str):
        self.tokenizer = tokenizers.Tokenizer.from_str(config)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        parts = json.loads(config)
        steps = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])]
        cuts = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.apart = steps == _STEPS and cuts[0].get("pattern") == {"Regex": _CUT} and cuts[0]["behavior"] == "Removed" and cuts[0]["invert"]
        self.letters, self.merge = _byte_letters(), self.tokenizer.model.tokenize
        self.apart &= all(t["content"][0] == "<" for t in parts["added_tokens"])
        self.words, self.runs = Recent(self._word, KNOWN_WORDS), Recent(self._run, KNOWN_RUNS)

    def _pack(self, ids: list[int]) -> bytes:
        return array(self.kind.char, ids).tobytes()

    def _run(self, run: str) -> bytes:
        if not run.isascii():
            run = "".join(map(self.letters.__getitem__, run.encode()))
        return self._pack([t.id for t in self.merge(run)])

    def _word(self, word: bytes) -> bytes:
        # Most words are ASCII letters, with a comma or stop at most.
        if word.isalpha():
            return self.runs[word.lower().decode()]
        if word[-1] in b".," and word[:-1].isalpha():
            return self.runs[word[:-1].lower().decode()] + self.runs[chr(word[-1])]
        text = word.decode()
        if len(word) <= _LONGEST and _PLAIN.fullmatch(text):
            text = text.lower()
            if text.isalpha():
                return self.runs[text]
            return b"".join(map(self.runs.__getitem__, _RUNS.findall(text)))
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text, without begin, end or other added ids."""
        if not self.apart:
            return self._pack(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids)
        words = text.split()
        if len(text) > _LONGEST * (len(words) + 1):  # long words are not worth remembering
            return b"".join([self.words[w] if len(w) <= _LONGEST else self._word(w) for w in words])
        return b"".join(map(self.words.__getitem__, words))
