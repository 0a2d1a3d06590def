"""The document jobs over a small folder: every column against a plain version, and empty tables.

All texts and credentials are made up for the tests.
"""

import os
import random
import re
import zlib

import pytest
import sentencepiece
import tokenizers

import corpus_pipeline
from tests.llm import plain
from wardline.llm import jobs

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
KINDS = [("assign", ASSIGN), ("access", re.compile(r"(AKIA[A-Z0-9]+)")), ("hex", re.compile(r"([0-9a-f]+)"))]
LEAST = {"assign": 6, "access": 20, "hex": 24}


def _texts():
    draw = random.Random(12)
    words = {"en": "the house and other things with water from here".split(), "de": "der Fuchs und andere Dinge über das Wasser hier".split()}
    say = lambda lang, n: " ".join(draw.choice(words[lang]) + (str(draw.randrange(50)) if draw.random() < 0.3 else "") for _ in range(n))
    passage = say("en", 30)
    rows = [(None, None), ("", None), (" \n\t", "en"), ("12 !?", "de"), ("🙂 日本", None)]
    rows += [("password = hunter22 token:abc AKIA" + "Q7" * 9 + " " + "0f" * 13, "en"), ("API_KEY='abc.def' passwd: x", "en")]
    for i in range(90):
        lang = "en" if i % 2 else "de"
        bad = "".join(draw.choice("#$ !") for _ in range(60)) if i % 5 == 0 else ""
        rows.append((f"{say(lang, draw.randrange(5, 120))} {passage if i % 7 == 0 else ''}{bad}", lang))
    return rows + rows[20:30]


@pytest.fixture(scope="module")
def texts():
    return {i * 3: row for i, row in enumerate(_texts())}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    place = str(tmp_path_factory.mktemp("documents"))
    rows = {
        "documents": [(i, t, lang, f"s{i % 4}" if i % 5 else None, len(t or "")) for i, (t, lang) in texts.items()],
        "labels": [(i, int("#" not in (t or "") and "$" not in (t or "")), 0) for i, (t, _) in texts.items() if i % 2 == 0],
        "benchmark": [(1, "the house and water"), (2, None)],
    }
    for name, own in rows.items():
        spark.createDataFrame(own, SCHEMAS[name]).repartition(3).write.parquet(f"{place}/{name}.parquet")
    return place


def _by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_mix_takes_whole_documents(spark, folder, texts):
    found = _by_id(jobs.source_mix(spark, folder))
    size = {i: len(plain.WORD.findall(t or "")) for i, (t, _) in texts.items()}
    assert {i: r.size for i, r in found.items()} == size
    total, targets = sum(size.values()), {}
    for r in found.values():
        own = [i for i, o in found.items() if o.source == r.source]
        assert r.source_size == sum(size[i] for i in own)
        assert r.taken in (0, r.size, 2 * r.size)
        assert abs(sum(found[i].taken for i in own) - r.target) <= 0.05 * r.target + 20
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * total)


def test_exact_duplicate_columns(spark, folder, texts):
    found = _by_id(jobs.exact_duplicates(spark, folder))
    for i, (text, _) in texts.items():
        own = [k for k, (t, _) in texts.items() if (t or "") == (text or "")]
        assert tuple(found[i]) == (i, max(own), len(own), i == max(own), plain.sha(text or ""))


def test_token_columns(spark, folder, texts):
    library = tokenizers.Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    found = _by_id(jobs.document_tokens(spark, folder))
    for i, (text, _) in texts.items():
        tokens = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), tokens, tokens > 512)


def test_secret_columns(spark, folder, texts):
    found = _by_id(jobs.document_secrets(spark, folder))
    for i, (text, _) in texts.items():
        spans = [(m.start(), n, kind, m.end()) for n, (kind, p) in enumerate(KINDS) for m in p.finditer(text or "") if len(m[1]) >= LEAST[kind]]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        r = found[i]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[2] == kind for s in spans) for kind, _ in KINDS]
        assert r.base_sha256 == plain.sha(",".join(listed)) and set(listed) <= set(r.spans.split(",")) | {""}
    assert sum(r.n_assign for r in found.values()) == 2 and sum(r.n_access + r.n_hex for r in found.values()) == 2


def test_passage_columns(spark, folder, texts):
    found = _by_id(jobs.repeated_passages(spark, folder))
    want = plain.removed([(i, t) for i, (t, _) in texts.items()], 13)
    assert {i: tuple(r) for i, r in found.items()} == {i: (i, n, gone, plain.sha(kept)) for i, n, gone, kept in want}


def test_piece_columns(spark, folder, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))
    found = _by_id(jobs.document_pieces(spark, folder))
    for i, (text, _) in texts.items():
        ids = library.encode(text or "")
        assert tuple(found[i]) == (i, len(ids), plain.sha(",".join(map(str, ids))), plain.sha(library.decode(ids)))


def test_near_duplicate_columns(spark, folder, texts):
    prints = {i: plain.simhash(t, 4) for i, (t, _) in texts.items()}
    root = plain.components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = _by_id(jobs.near_duplicate_groups(spark, folder))
    assert {i: tuple(r) for i, r in found.items()} == {i: (i, f"{p:016x}", root[i]) for i, p in prints.items()}


def test_learned_columns(spark, folder, texts):
    crc = lambda i: zlib.crc32(str(i).encode())
    languages = _by_id(jobs.document_languages(spark, folder))
    quality = _by_id(jobs.document_quality(spark, folder))
    assert languages.keys() == quality.keys() == texts.keys()
    asked = right = 0
    for i, (text, lang) in texts.items():
        spoken, scored = languages[i], quality[i]
        assert spoken.held_out == (crc(i) % 4 == 2) and scored.held_out == (crc(i) % 3 == 1)
        assert 0 <= spoken.score <= 1 and 0 <= scored.score <= 1 and scored.predicted == int(scored.score >= 0.5)
        assert (spoken.lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        if spoken.held_out and len(text or "") > 100:
            asked, right = asked + 1, right + (spoken.lang_pred == lang)
    assert asked >= 10 and right == asked


def test_pipeline_keeps_one_of_each_text(spark, folder, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in rows}
    assert all(r.ids == library.encode(texts[r.doc_id][0] or "") and r.decoded == library.decode(r.ids) for r in rows)
    whole = {i: t for i, (t, _) in texts.items() if i in kept}
    assert len(set(whole.values())) == len(whole) and len(rows) >= len(whole)
    clean = {t for t, _ in texts.values() if t and len(t) > 300 and not set("#$") & set(t)}
    assert len(clean & set(whole.values())) >= 0.8 * len(clean)


EMPTY = [
    jobs.source_mix, jobs.exact_duplicates, jobs.document_tokens, jobs.document_secrets, jobs.nearest_vectors, jobs.repeated_passages,
    jobs.document_languages, jobs.document_pieces, jobs.near_duplicate_groups, jobs.document_quality, jobs.target_resampling,
    jobs.stored_token_ids, corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    place = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(place, f"{name}.parquet"))
    return place


@pytest.mark.parametrize("job", EMPTY, ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, empty_folder, job):
    assert job(spark, empty_folder).count() == 0
