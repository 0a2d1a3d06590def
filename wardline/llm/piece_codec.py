"""SentencePiece encoding and decoding for merge-type (BPE) models.

The model merges the best-scored adjacent pair again and again. The same
pieces are found without replaying all merges: a sequence of pieces is the
model's encoding exactly if every two neighbours are compatible, that is, if
merging the two pieces' text again gives these two pieces. So a text is walked
from the left, always trying the longest piece first (Aho-Corasick matching finds
it), then shorter ones, and steps back where no piece is compatible with the one
before. A bitfield marks the places from which the rest failed,
so none is tried twice.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb

from wardline.llm.tables import Recent, slices

SPACE = "▁"
# Encoded words and compared pairs remembered per Python worker, up to these numbers.
KNOWN_WORDS = 300_000
KNOWN_PAIRS = 200_000
LONGEST_WORD = 64

_WORD = re.compile(" *[^ ]*")
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCodec:
    """Encodes and decodes with one model, given as the bytes of its file.

    Only BPE models with byte fallback, identity normalisation and a dummy
    space before the text are supported; others raise ValueError.
    """

    def __init__(self, model: bytes):
        proto = model_pb.ModelProto()
        proto.ParseFromString(model)
        norm, trainer = proto.normalizer_spec, proto.trainer_spec
        usual = norm.add_dummy_prefix and norm.escape_whitespaces and not norm.remove_extra_whitespaces
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or norm.precompiled_charsmap or not usual or trainer.treat_whitespace_as_suffix:
            raise ValueError("not a BPE model with byte fallback, identity normalisation and a leading dummy space")
        kinds = model_pb.ModelProto.SentencePiece
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids = [0] * 256
        self.surfaces: list[bytes] = []
        self.pieces = ahocorasick.Automaton()
        for i, p in enumerate(proto.pieces):
            surface = p.piece.replace(SPACE, " ").encode()
            if p.type == kinds.BYTE:
                surface = bytes([int(p.piece[3:5], 16)])
                self.byte_ids[surface[0]] = i
            elif p.type == kinds.NORMAL:
                self.ids[p.piece] = i
                self.scores[p.piece] = p.score
                self.pieces.add_word(p.piece, p.piece)
                if SPACE in p.piece.lstrip(SPACE):
                    raise ValueError("pieces that go on after a space are not supported")
            elif p.type == kinds.CONTROL:
                surface = b""
            elif p.type == kinds.UNKNOWN:
                surface = trainer.unk_surface.encode()
            else:
                raise ValueError("user-defined and unused pieces are not supported")
            self.surfaces.append(surface)
        self.pieces.make_automaton()
        self.characters = frozenset(p for p in self.ids if len(p) == 1)
        # The longest piece that a piece starts with, other than itself.
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), None) for p in self.ids}
        self.known = Recent(self._encode_known, KNOWN_WORDS)
        self.pairs = Recent(self._compatible, KNOWN_PAIRS)
        self.merges = Recent(self._merges, len(self.ids))
        self.reach = max(map(len, self.ids))

    def _merges(self, piece: str) -> tuple[list[float], list[str], list[str]] | None:
        """How a piece comes about by merging its best pair, the leftmost of equals, again and again.

        The score of each merge, and the first and last part before it and at
        the end. None if merging doesn't lead to this piece.
        """
        parts, scores, first, last = list(piece), [], [piece[0]], [piece[-1]]
        while len(parts) > 1:
            pairs = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(pairs)
            if best == -np.inf:
                return None
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            scores.append(best)
            first.append(parts[0])
            last.append(parts[-1])
        return [*scores, -np.inf], first, last

    def _compatible(self, pair: tuple[str, str]) -> bool:
        """Whether merging the text of two pieces again gives these two. The first may be empty.

        Both sides merge as they do alone until a pair across their border is due.
        """
        left, right = (self.merges[p] if p else ([-np.inf], [""], [""]) for p in pair)
        if left is None or right is None:
            return False
        (scores, _, last), (others, first, _) = left, right
        i = j = 0
        while True:
            across = self.scores.get(last[i] + first[j], -np.inf) if last[i] else -np.inf
            if across > scores[i] and across >= others[j]:
                return False
            if scores[i] >= others[j]:
                if scores[i] == -np.inf:
                    return True
                i += 1
            else:
                j += 1

    def _longest(self, text: str, at: int) -> str:
        """The longest piece at a place."""
        piece = text[at : at + self.pieces.longest_prefix(text[at : at + self.reach])]
        while piece not in self.ids:
            piece = piece[:-1]
        return piece

    def split(self, text: str) -> list[str]:
        """The model's pieces of a text in which every character is a piece."""
        pairs = self.pairs
        # Most words are their longest pieces, one after the other.
        taken = [piece for _, piece in self.pieces.iter_long(text)]
        fitting = 0
        for pair in zip(["", *taken], taken):
            if not pairs[pair]:
                break
            fitting += 1
        else:
            return taken
        # Step back from the first pair that doesn't fit. Every place is tried with its
        # longest piece first, then with ever shorter ones.
        piece = taken[fitting]
        del taken[fitting:]
        at = sum(map(len, taken))
        failed = bytearray(len(text) + 1)
        while True:
            before = taken[-1] if taken else ""
            while piece and (failed[at + len(piece)] or not pairs[before, piece]):
                piece = self.shorter[piece]
            if piece:
                taken.append(piece)
                at += len(piece)
                if at == len(text):
                    return taken
                piece = self._longest(text, at)
            else:
                if not taken:
                    raise ValueError(f"no encoding of {text!r}")
                failed[at] = 1
                piece = taken.pop()
                at -= len(piece)
                piece = self.shorter[piece]

    def _encode_word(self, word: str) -> bytes:
        """Ids, as packed 32-bit numbers, of one word with its leading spaces."""
        if self.characters.issuperset(word):
            return array("i", map(self.ids.__getitem__, self.split(word))).tobytes()
        ids: list[int] = []
        start = 0
        for at in range(len(word) + 1):
            if at == len(word) or word[at] not in self.characters:
                if at > start:
                    ids.extend(map(self.ids.__getitem__, self.split(word[start:at])))
                if at < len(word):  # a character without a piece of its own: its bytes
                    ids.extend(self.byte_ids[b] for b in word[at].encode())
                start = at + 1
        return array("i", ids).tobytes()

    def _encode_known(self, word: str) -> bytes:
        return self._encode_word(SPACE + word.replace(" ", SPACE))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed 32-bit ids of each text, without begin or end ids."""
        found = []
        for text in texts:
            words = _words(text)
            if len(text) > LONGEST_WORD * (len(words) + 1):  # long words are not worth remembering
                found.append(b"".join([self.known[w] if len(w) <= LONGEST_WORD else self._encode_known(w) for w in words]))
            else:
                found.append(b"".join(map(self.known.__getitem__, words)))
        return found

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; the dummy space is dropped, bytes that aren't UTF-8 become U+FFFD."""
        data = b"".join(map(self.surfaces.__getitem__, ids))
        if ids and self.surfaces[ids[0]][:1] == b" " and ids[0] not in self.byte_ids:
            data = data[1:]
        return data.decode("utf-8", "each_byte")


def _words(text: str) -> list[str]:
    """The text cut before every run of spaces, without the first space of each run.

    No piece goes on after a space, so the parts are encoded independently.
    The dummy space before the text makes its start like any other word's.
    """
    if not text:
        return []
    text = text.replace(SPACE, " ")
    words = text.split(" ")
    if "" in words:
        words = [w[1:] for w in _WORD.findall(" " + text) if w]
    return words


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """The worker's codec; it outlives a task, and so do the words it knows."""
    return PieceCodec(model)


def encode_and_decode(docs: DataFrame, model_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, ids, decoded) of every row of ``docs``; null counts as empty text.

    ``ids`` are those of the ``sentencepiece`` library without begin and end
    ids; ``decoded`` is the text made from these ids.
    """
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in slices(batches, "_text"):
            packed = codec.encode(batch.column("_text").to_pylist())
            ends = np.cumsum([0, *[len(p) // 4 for p in packed]])
            values = np.frombuffer(b"".join(packed), np.int32)
            flat = values.tolist()
            decoded = [codec.decode(flat[a:b]) for a, b in zip(ends, ends[1:])]
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays([batch.column("key"), ids, pa.array(decoded, pa.string())], names=["key", "ids", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    return rows.mapInArrow(code, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", key)
