"""Round trips of the id coder and of the token files, on made-up ids and texts."""

import os
import zlib

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from wardline.llm import id_coder, token_files
from wardline.llm.word_ids import WordIds

ODD = ["", " \t\n", "it's 'S RE don't", "<|endoftext|>a <|startoftext|> b", "İstanbul ΣΑΣ.", "é é ́x", "a\x1cb\x85c d", "½ ² ª ß ẞ 日本", "x" * 3000, "a1!b22 ~~"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 5), st.integers(0, 2**32 - 1)), max_size=300), st.integers(1, 70))
def test_ids_come_back(ids, block):
    data = id_coder.encode(np.array(ids, np.int64), block)
    found, end = id_coder.decode(memoryview(data))
    assert found.tolist() == ids and end == len(data)


def test_repeated_ids_take_little_room():
    rng = np.random.default_rng(6)
    phrase, rare = rng.integers(0, 50_000, 40), rng.integers(0, 50_000, 20_000)
    assert len(id_coder.encode(np.tile(phrase, 500))) < 20_000 * 2 / 8
    assert len(id_coder.encode(rare)) < 20_000 * 6


def test_damage_is_noticed():
    data = bytearray(id_coder.encode(np.arange(5000) % 700))
    for at in (3, 60, len(data) // 2, len(data) - 40):
        broken = data.copy()
        broken[at] ^= 16
        with pytest.raises(id_coder.BrokenBlock):
            id_coder.decode(memoryview(broken))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_ids_equal_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, own = tokenizers.Tokenizer.from_file(path), WordIds(open(path, encoding="utf-8").read())
    for text in [*ODD, " ".join(ODD), " ".join(map(chr, range(32, 0x250)))]:
        assert np.frombuffer(own.encode(text.encode()), own.kind).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("segment", [1 << 22, 50])
def test_files_hold_all_documents_in_order(spark, scratch, tokenizer_path, segment):
    library = tokenizers.Tokenizer.from_file(tokenizer_path)
    texts = [None, *ODD, *(f"number {i} of many" for i in range(60))]
    docs = [((i * 37) % 1009 - 400, t, 5, "x") for i, t in enumerate(texts)]
    folder = f"{scratch}/files"
    token_files.write(spark.createDataFrame(docs, "doc_id long, text string, start int, ids string").repartition(3), tokenizer_path, folder, segment=segment)
    start = 0
    found = {r.doc_id: r for r in token_files.read(spark, folder).collect()}
    assert len(found) == len(docs)
    for key, text, *_ in sorted(docs, key=lambda d: d[0]):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        row = found[key]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_files_of_odd_tables(spark, scratch, tokenizer_path):
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path, f"{scratch}/none")
    assert token_files.read(spark, f"{scratch}/none").count() == 0
    docs = spark.createDataFrame([(1, "b"), (1, "a a"), (None, "c"), (1, "b")], "doc_id long, text string")
    token_files.write(docs, tokenizer_path, f"{scratch}/some")
    found = token_files.read(spark, f"{scratch}/some", with_ids=False).collect()
    assert sorted((r.start, r.doc_id, r.n_tokens) for r in found)[0] == (0, None, 2) and sum(r.n_tokens for r in found) == 9
