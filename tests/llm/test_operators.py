"""The document operators against plain versions, on small rows that the tests build.

All texts, ids and credentials here are made up for the tests.
"""

import os
import random
import time

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import plain
from wardline.llm import exact_dedup, language_id, mixing, piece_codec, quality, secret_scan, simhash, substring_dedup, token_counts, topk

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, component_id int, score string"
WORDS = "alpha Beta gamma delta eps zeta eta theta iota kappa".split()


def _texts(seed=1, count=60):
    """Random texts with copies, near copies, shared passages, odd white space, a long text and nulls."""
    draw = random.Random(seed)
    say = lambda n: " ".join(f"{draw.choice(WORDS)}{draw.randrange(40)}" for _ in range(n))
    passage, base = say(25), say(120)
    texts = [None, "", " \t\n", "a", base, base, base + " end", "x " + base, "word " * 4000, "é ß 日本 🙂", "a  b\r\n\n c "]
    texts += [f"{say(draw.randrange(30))}\n{passage if i % 3 else ''} {say(draw.randrange(60))}" for i in range(count)]
    return texts + texts[-4:]


def _docs(spark, texts, ids=None):
    """Rows with extra columns whose names the operators also use."""
    ids = ids or [(i * 37) % 1009 for i in range(len(texts))]
    rows = [(i, t, None, f"s{k % 3}" if k % 7 else None, None, "x", 5, None) for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return _texts()


def test_mix_reaches_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (1 + i % 9), f"s{i % 4}" if i % 5 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size = mixing.count_words("text")
    sizes = mixing.cycled_weights(mixing.source_sizes(docs, "source", size), (3, 1, 2))
    targets = mixing.target_sizes(sizes, share=1.5, max_repeat=2)
    weight = {r.source: r.weight for r in targets.collect()}
    assert weight == {"s0": 3, "s1": 1, "s2": 2, "s3": 3, None: 1}
    mixed = mixing.mix(docs, targets, size)
    by = mixed.groupBy("source", "source_size", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    assert sum(r.target for r in by) == pytest.approx(1.5 * sum(r.source_size for r in by))
    level = max(r.target / weight[r.source] for r in by)
    for r in by:
        assert r.target == pytest.approx(min(2 * r.source_size, level * weight[r.source]))
        assert r.taken == pytest.approx(r.target, rel=0.1)
    assert mixed.agg(F.max("copies")).first()[0] <= 2
    again = mixing.repeat_rows(mixing.mix(docs.repartition(5), targets, size))
    assert again.count() == mixed.agg(F.sum("copies")).first()[0]
    assert again.columns == docs.columns


def test_mix_reaches_targets_of_small_sources(spark):
    # Fifty documents a source, one of them with a tenth of its words.
    rows = [(i, "w " * (500 if i % 50 == 0 else 1 + i * 31 % 200), f"s{i // 50}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size = mixing.count_words("text")
    sizes = mixing.cycled_weights(mixing.source_sizes(docs, "source", size), (3, 1, 2))
    mixed = mixing.mix(docs, mixing.target_sizes(sizes, share=1.5, max_repeat=2), size).collect()
    for name in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == name]
        assert sum(r.copies * r.size for r in own) == pytest.approx(own[0].target, rel=0.05)
        rate = own[0].target / own[0].source_size
        assert {r.copies for r in own} <= {int(rate), int(rate) + 1}


def test_corpus_mix_keeps_every_document(spark):
    # One source has a third of all words, a hundred small ones share the rest.
    rows = [(i, "w " * 10, "large" if i < 500 else f"s{i % 100}") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").groupBy("doc_id", "source").count().collect()
    assert len(mixed) == 1500 and {r["count"] for r in mixed} == {1, 2}
    assert sum(r["count"] for r in mixed) == pytest.approx(1.5 * 1500, rel=0.05)
    large = [r["count"] for r in mixed if r.source == "large"]
    small = [r["count"] for r in mixed if r.source != "large"]
    assert sum(large) / len(large) < sum(small) / len(small)


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_exact_duplicates(spark, texts, broadcast_rows):
    ids = [(i * 37) % 1009 for i in range(len(texts))]
    ids[4] = ids[5] = 2000  # a row repeated with its key
    ids[1] = None
    marked = exact_dedup.mark_duplicates(_docs(spark, texts, ids), broadcast_rows=broadcast_rows).collect()
    groups = {}
    for i, t in zip(ids, texts):
        groups.setdefault(t or "", []).append(i)
    assert len(marked) == len(texts)
    for text, own in groups.items():
        rows = [r for r in marked if (r.text or "") == text]
        assert {r.group_size for r in rows} == {len(own)}
        assert {r.keep_id for r in rows} == {max((i for i in own if i is not None), default=None)}
        assert [r.doc_id for r in rows if r.kept] == [rows[0].keep_id]


def test_drop_duplicates_of_nothing(spark):
    assert exact_dedup.drop_duplicates(_docs(spark, [])).count() == 0


def test_token_counts_come_from_the_cache(spark, texts, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    texts = texts + ["it's <|endoftext|> x", "tab\tand  two", " lead", "trail "]
    want = sorted(len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts)
    docs = _docs(spark, texts)
    assert sorted(r.n_tokens for r in token_counts.count_tokens(docs, path, scratch).collect()) == want
    folder = os.path.join(scratch, os.listdir(scratch)[0])
    assert spark.read.parquet(folder).count() == len({t or "" for t in texts})
    # Counts already stored are used as they are; only the new text is encoded.
    more = _docs(spark, texts + ["one more"])
    token_counts.count_tokens(more, path, scratch).collect()
    assert spark.read.parquet(folder).count() == len({t or "" for t in texts}) + 1


def test_weak_secrets_need_a_complement():
    # Invented credentials.
    token = "Zk3" + "aB9x" * 6
    kinds = lambda text: [[s[0] for s in side] for side in secret_scan.scan(text)]
    assert kinds(f"see {token} there") == [[], []]
    assert kinds(f"user=bob and {token}") == [[], ["identifier", "token"]]
    assert kinds(f"https://db.example.com/x {token}") == [[], ["endpoint", "token"]]
    assert kinds(f"user=bob\n\n{token}") == [[], []]
    assert kinds("user=bob " + "x " * 5000 + token) == [[], ["identifier", "token"]]
    assert kinds("Password: hunter22, user=bob") == [["assign"], ["identifier"]]
    assert kinds("token=abc AKIA" + "A1" * 8 + " " + "0f" * 12) == [["access", "hex"], []]
    assert secret_scan.scan("é secret = 'abcdef'")[0] == [("assign", 2, 18)]
    assert kinds("") == [[], []]


def test_secrets_of_env_files():
    # Invented credentials.
    key, secret = "AKIA" + "Q7" * 8, "wJ4/" + "aB9+" * 9
    found = lambda text: [[(k, text[s:e]) for k, s, e in side] for side in secret_scan.scan(text)]
    env = f"AWS_ACCESS_KEY_ID={key}\nAWS_SECRET_ACCESS_KEY={secret}\n"
    assert found(env) == [[("access", key)], [("token", secret)]]
    assert found("DB_USER=admin\nDB_PASSWORD=hunter22") == [[("assign", "PASSWORD=hunter22")], [("identifier", "USER=admin")]]
    assert found(f"export DB_USER=admin\nexport DB_KEY={secret}") == [[], [("identifier", "USER=admin"), ("token", secret)]]
    # The value of an identifier is no secret, however random it looks.
    assert found(f"CLIENT_ID={'Zk3x' * 6}\nAUTH_URL=https://login.example.com/") == [[], []]
    assert found("superuser=admin password=hunter22")[1] == []


def test_secrets_of_long_configuration_blocks():
    # Invented credentials.
    secret = "Zk3" + "aB9x" * 6
    kinds = lambda text: [s[0] for s in secret_scan.scan(text)[1]]
    env = "".join(f"OPTION_{i}=value {i}\n" for i in range(40))
    assert kinds(f"DB_USER=admin\n{env}DB_KEY={secret}\n") == ["identifier", "token"]
    assert kinds(f"DB_KEY={secret}\n# notes\n{env}DB_USER=admin") == ["token", "identifier"]
    yaml = "".join(f"  option{i}: value\n" for i in range(40))
    assert kinds(f"db:\n  user: admin\n{yaml}  key: {secret}\n") == ["identifier", "token"]
    # Blank lines end a block; prose between settings doesn't.
    assert kinds(f"DB_USER=admin\n{env}\nDB_KEY={secret}\n") == []
    assert kinds(f"DB_USER=admin\nA=1\n{'and so on ' * 30}\nDB_KEY={secret}\nB=2") == ["identifier", "token"]


def test_linked_parts_match_all_pairs():
    draw = random.Random(9)
    # Invented credentials between words and blank lines.
    pieces = ["user=bob", "Zk3" + "aB9x" * 6, "https://db.example.com/x", "password=hunter22", "word", "\n\n", "AKIA" + "Q7" * 8]
    for _ in range(300):
        text = " ".join(draw.choice(pieces) for _ in range(draw.randrange(12)))
        strong = secret_scan.strong_spans(text)
        weak = [w for w in secret_scan.weak_spans(text) if all(w[2] <= s or e <= w[1] for _, s, e in strong)]
        want = []
        for kind, start, end in weak:
            role = secret_scan.ROLES[kind]
            others = {secret_scan.ROLES[k] for k, s, e in strong + weak if (e <= start or end <= s) and "\n" not in text[min(e, end) : max(s, start)]}
            if (others & {"identifier", "endpoint"}) if role == "secret" else "secret" in others:
                want.append((kind, start, end))
        assert sorted(secret_scan.scan(text)[1]) == sorted(want), text


def test_endpoints_take_linear_time():
    start = time.perf_counter()
    assert secret_scan.scan("a+" * 500_000) == ([], [])
    assert time.perf_counter() - start < 5


def test_find_secrets_keeps_every_row(spark, texts):
    found = secret_scan.find_secrets(_docs(spark, texts)).collect()
    assert len(found) == len(texts) and not any(r.strong for r in found)


def test_top_k_matches_all_scores(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(300)]
    rows += [(300 + i, rows[10][1]) for i in range(30)]  # ties
    odd = [(400, None), (500, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (600, [float("nan")] * 6), (None, [1.0] * 6), (700, [float("inf")] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = topk.top_k(vectors, F.col("vec_id") % 10 == 0, k=5, block=64).collect()
    ids, x = np.array([r[0] for r in rows]), np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 1024).astype(int)
    want = []
    for q in np.flatnonzero(ids % 10 == 0):
        scores = x @ x[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        want += [(ids[q], n + 1, ids[i], scores[i]) for n, i in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_top_k_of_nothing(spark):
    assert topk.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


@pytest.mark.parametrize("window", [13, 4])
def test_repeats_are_removed_from_later_documents(spark, texts, window):
    ids = [(i * 37) % 1009 for i in range(len(texts))]
    found = substring_dedup.remove_repeats(_docs(spark, texts), window=window).collect()
    assert sorted(map(tuple, found)) == sorted(plain.removed(list(zip(ids, texts)), window))
    assert sum(r.n_removed for r in found) > 0


def test_repeats_with_repeated_and_missing_keys(spark):
    text = " ".join(f"w{i}" for i in range(20))
    found = substring_dedup.remove_repeats(_docs(spark, [text] * 5, [7, 7, None, 9, -3])).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_removed) for r in found) == [
        (False, -3, 0), (False, 7, 20), (False, 7, 20), (False, 9, 20), (True, 0, 0)
    ]


def test_language_spans_of_mixed_text(spark):
    english, german = "the quick house with other things", "der schnelle Fuchs und andere Dinge über"
    rows = [(i, (english if i % 2 else german) * 3, "en" if i % 2 else "de") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs, F.lit(True))
    asked = _docs(spark, [f"{english} {english} {german}", None, "12 !?", "", german], [1, 2, 3, 4, 5])
    found = {r.doc_id: r for r in language_id.identify(asked, model).collect()}
    assert [tuple(s) for s in found[1].spans] == [(0, 12, "en"), (12, 19, "de")]
    assert found[1].lang_pred == "en" and 0.5 < found[1].score < 1
    assert [found[i].lang_pred for i in (2, 3, 4, 5)] == ["und", "und", "und", "de"]
    nothing = language_id.train(docs, F.lit(False))
    assert {r.lang_pred for r in language_id.identify(asked, nothing).collect()} == {"und"}


def test_viterbi_matches_all_sequences():
    rng = np.random.default_rng(4)
    scores, sizes = rng.normal(size=(9, 3)), np.array([4, 0, 5])
    states = language_id.best_sequences(scores, np.arange(9), np.array([0, 4, 4]), sizes, 0.7)
    for start, size in ((0, 4), (4, 5)):
        worth = lambda s: sum(scores[start + t, x] for t, x in enumerate(s)) - 0.7 * sum(a != b for a, b in zip(s, s[1:]))
        best = max(np.ndindex(*[3] * size), key=worth)
        assert tuple(states[start : start + size]) == best


def test_pieces_equal_the_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(5)
    parts = ["a", "the", "ing", " ", "  ", "▁", "\n", "é", "é", "日", "🙂", "\x00", "<s>", "<0x41>", "aaaa", "1", "."]
    texts = texts + ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(500)] + ["ab" * 3000]
    found = piece_codec.encode_and_decode(_docs(spark, texts, list(range(len(texts)))), path).collect()
    for r in found:
        ids = library.encode(texts[r.doc_id] or "")
        assert r.ids == ids and r.decoded == library.decode(ids)


def test_simhash_groups(spark, texts):
    ids = [(i * 37) % 1009 for i in range(len(texts))]
    want = {i: plain.simhash(t, 4) for i, t in zip(ids, texts)}
    root = plain.components(ids, lambda a, b: (want[a] ^ want[b]).bit_count() <= 4)
    found = simhash.near_duplicates(_docs(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (want[i], root[i]) for i in ids}
    kept = simhash.keep_one_per_group(_docs(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))


def test_links_of_a_dense_group_over_blocks(spark):
    rng = np.random.default_rng(6)
    values = {int(v) for v in rng.integers(0, 2**63, 200)}
    for _ in range(400):  # a group in which each differs from another in one or two bits
        values.add(list(values)[-1] ^ (1 << int(rng.integers(63))) ^ (1 << int(rng.integers(63))))
    values = sorted(values)
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.link_fingerprints(df, 4, block=50).collect()
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    x = np.array(values)
    near, label = np.bitwise_count(x[:, None] ^ x[None]) <= 4, x.copy()
    while (low := np.where(near, label[None], 2**63 - 1).min(axis=1)).tolist() != label.tolist():
        label = low
    group = {v: v for v in values}
    for _ in values:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
        if not changed:
            break
    assert group == dict(zip(values, label.tolist()))


def test_quality_tells_held_out_texts_apart(spark):
    draw = random.Random(8)
    say = lambda end: " ".join(draw.choice(WORDS) + str(draw.randrange(99)) + end for _ in range(draw.randrange(20, 90)))
    rows = [(i, say("" if i % 3 else draw.choice(["###", "$$", "!!"]))) for i in range(300)] + [(300, None), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = quality.train(docs, labels, F.lit(True))
    found = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert len(found) == 302 and all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300)]) >= 0.95
    unlearned = quality.train(docs, labels.limit(0), F.lit(True))
    assert {r.score for r in quality.score(docs, unlearned).collect()} == {0.5}


def test_best_sequences_with_many_languages():
    scores = np.zeros((2, 300))
    scores[0, 299], scores[1, 140] = 9.0, 9.0
    rows = np.array([0, 0, 1, 1, 1])
    found = language_id.best_sequences(scores, rows, np.array([0, 4]), np.array([4, 1]), penalty=2.0)
    assert found.tolist() == [299, 299, 140, 140, 140]
