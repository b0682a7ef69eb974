"""Token counts, packing, fingerprints, secrets, near duplicates and toxicity against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import blake2b

import numpy as np
import pytest

import corpus_pipeline
from crashlens.llm import merkle, near_duplicates, packing, secret_scan, tokens, toxicity

ODD = [None, "", " ", "Hello, WORLD's\x01 <|endoftext|> ΑΣ Σ", "é" * 300, "word " * 5000, "a\n\nb", "x" * 40_000]


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.load_tokenizer(tokens.default_tokenizer())


def _ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("by_word", [False, True])
def test_token_counts(documents, tokenizer, by_word):
    rows = tokens.document_token_counts(documents(list(enumerate(ODD))), tokens.default_tokenizer(), by_word=by_word).collect()
    assert {row.doc_id: (row.n_bytes, row.n_tokens) for row in rows} == {k: (len((text or "").encode()), len(_ids(tokenizer, text))) for k, text in enumerate(ODD)}


def test_chunks_join_at_safe_places(tokenizer):
    def encode(text):
        made = tokenizer.encode(text, add_special_tokens=False)
        return [(a, b, i) for (a, b), i in zip(made.offsets, made.ids, strict=True)]

    draw = random.Random(4)
    for _ in range(40):
        text = "".join(draw.choice(["ab", "the ", "\n", ",. ", "é", "x" * 50, "   "]) for _ in range(300))
        assert tokens.count_long(text, encode, 100, 8) == len(encode(text))


def test_word_encoder_gives_the_tokenizers_ids(tokenizer):
    encoder = tokens.WordEncoder(tokens.default_tokenizer(), known_words=5)
    for text, ids in zip(ODD[1:], encoder.encode(ODD[1:]), strict=True):
        assert np.frombuffer(ids, dtype="<u4").tolist() == _ids(tokenizer, text)


def test_words_are_encoded_once_whatever_signs_follow(monkeypatch):
    encoder, sent = tokens.WordEncoder(tokens.default_tokenizer()), []
    encoded = encoder._encoded
    monkeypatch.setattr(encoder, "_encoded", lambda words, model: sent.extend(words) or encoded(words, model))
    plain, signed = (next(encoder.encode([text])) for text in ("some words", "some, words... words,some"))
    assert sorted(word for word in sent if word.isalpha()) == ["some", "words"] and signed.startswith(plain[: len(plain) // 2])


def test_packing_places_every_token_once(documents):
    texts = [(k // 2, "some words " * (k * 7 % 90)) for k in range(200)] + [(None, None), (5, "long " * 3000)]
    rows = packing.pack_documents(documents(texts), tokens.default_tokenizer(), capacity=512, part=80).toPandas()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 512
    assert rows["length"].sum() == sum(2 * (k * 7 % 90) + 1 for k in range(200)) + 1 + 3001
    assert rows["sequence_id"].nunique() <= 1.05 * rows["length"].sum() / 512 + 3


def test_non_negative_fit_finds_a_planted_mix():
    draw = np.random.default_rng(0)
    matrix, x = draw.random((12, 9)), np.array([0, 2, 0, 1, 0, 0, 3, 0, 0.5])
    assert packing.non_negative_fit(matrix, matrix @ x) == pytest.approx(x, abs=1e-6)


def test_fingerprints_tell_equal_and_edited_texts():
    text = "First here. Second one!\nNext line | cell.\n\nLast part."
    own = merkle.fingerprint(text)
    assert own == merkle.fingerprint(text) and merkle.likeness(own, own) == 1
    assert merkle.fingerprint(None) == merkle.fingerprint("") and merkle.likeness(own, merkle.fingerprint("")) == 0
    edited = merkle.fingerprint(text.replace("cell", "call"))
    assert 0.5 < merkle.likeness(own, edited) < 1 and merkle.changed_paragraphs(own, edited) == [(0, 1)]
    odd = ["", "\n", "\n\n", " ", "a\nb", "a\n\nb", "a b", "ab", "a.b", "a. b"]
    assert len({merkle.fingerprint(x) for x in odd}) == len(odd)


# Made-up credentials.
SECRETS = ["API_key = 'abc123xyz'", "token: short", "AKIA" + "Z" * 17, "ab" * 13, "xoxb-1234567890ab", "é password=hunter22!", "Ґtoken==x"]


def test_secrets_match_the_rules_alone(documents):
    draw = random.Random(5)
    texts = [" ".join(draw.choice([*SECRETS, "plain", "é"]) for _ in range(draw.randrange(12))) for _ in range(150)]
    scan = secret_scan.scanner()
    for text in texts:
        expected = []
        for place, rule in enumerate(secret_scan.RULES):
            flags = re.ASCII | (re.IGNORECASE if rule.any_case else 0)
            expected += [(m.start(), place, m.end(), rule.kind) for m in re.finditer(rule.pattern, text, flags) if len(m[m.lastindex or 0]) >= rule.least]
        assert scan(text) == [(start, end, kind) for start, _, end, kind in sorted(expected)]
    table = documents([*enumerate(texts), (None, None)])
    assert secret_scan.secret_spans(secret_scan.redact_secrets(table)).where("spans <> ''").count() == 0
    assert secret_scan.redact_secrets(table).columns == table.columns


def test_private_keys_go_whole(documents):
    draw = random.Random(8)
    # Made-up keys: random letters in the layout of key files.
    lines = ["".join(draw.choices("ABCXYZabcxyz0189+/", k=64)) for _ in range(20)] + ["Qx7/abZ="]
    start, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    locked = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]
    texts = [f"Before {sep.join([start, *head, *lines, *last])}{after}" for sep in ("\n", "\r\n", "\\n") for head in ([], locked) for last, after in (([end], " and after."), ([], f"{sep}{sep}and after."), ([], ""))]
    texts.append(f"Before {' '.join([start, *lines, end])} and after.")
    for row in secret_scan.redact_secrets(documents(list(enumerate(texts)))).collect():
        assert re.fullmatch(r"Before \[secret\]((\s|\\r|\\n)+and after\.)?", row.text), row.text
    mention = f"A key starts with {start} and then come lines.\n" + "Much more text. " * 2000 + end
    assert [span[:2] for span in secret_scan.scanner()(mention)] == [(18, 18 + len(start))]
    two = "\n".join([start, *lines, start, *lines, end])
    assert [kind for _, _, kind in secret_scan.scanner()(two)].count("private_key") == 2


def _groups(texts, percent=85):
    sets = {}
    for k, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def test_near_duplicates_match_brute_force(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8_000)  # so that buckets are cut into blocks
    draw = random.Random(6)
    texts = {1000: None, 1001: "", 1002: "A b", 1003: "a  B"}
    for family in range(12):
        words = [f"w{draw.randrange(10**6)}" for _ in range(120)]
        for copy in range(8):
            own = list(words)
            for _ in range(draw.randrange(4)):
                own[draw.randrange(120)] = "changed"
            texts[family * 8 + copy] = " ".join(own)
    rows = near_duplicates.near_duplicate_groups(documents(texts)).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == _groups(texts)
    table = documents([*texts.items(), (0, texts[0]), (None, "no id")])
    kept = near_duplicates.distinct_documents(table)
    assert sorted(row.doc_id for row in kept.where("doc_id is not null").collect()) == sorted({group for _, group in _groups(texts).values()})
    assert kept.count() == len({group for _, group in _groups(texts).values()}) + 1


def test_rows_sent_grow_with_a_bucket_not_with_its_square(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20 * near_duplicates.ROW_COST)
    sent = []
    for count in (400, 1600):
        sets = spark.range(count).selectExpr("id", "cast('x' as binary) as set_key", "90L as n_shingles", "array(1L, 2L, id + 9) as bands")
        members = near_duplicates.bucket_members(sets)
        buckets = near_duplicates.shared_buckets(members)
        assert [row.blocks for row in buckets.collect()] == [count / 20]
        # All but three documents are one group already.
        reached = spark.range(3, count).selectExpr("id as node", "3L as component")
        places = near_duplicates.open_places(members, buckets, reached)
        met = {}
        for row in places.collect():
            met.setdefault((row.band, row.task), set()).add(row.id)
        for k in range(3):
            assert set().union(*(ids for ids in met.values() if k in ids)) == set(range(count))
        sent.append(near_duplicates.block_places(members, buckets).count() + places.count())
        assert near_duplicates.open_places(members, buckets, spark.range(count).selectExpr("id as node", "0L as component")).count() == 0
    assert sent[1] < 4.5 * sent[0]


def test_chains_of_copies_across_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4 * near_duplicates.ROW_COST)
    # Each text is like its two neighbours only, and all are in the same bucket.
    texts = {k: " ".join(f"w{j}" for j in range(6 * k, 6 * k + 104)) for k in [*range(15), *range(40, 55)]}
    own = {k: near_duplicates.shingle_set(text) for k, text in texts.items()}
    rows = [(k, bytearray(blake2b(values.tobytes(), digest_size=16).digest()), len(values), [7]) for k, values in own.items()]
    sets = spark.createDataFrame(rows, "id long, set_key binary, n_shingles long, bands array<long>")
    links = near_duplicates.near_duplicate_links(documents(texts), sets, 0.85)
    assert {tuple(sorted(link)) for link in links.collect()} == {(k, k + 1) for k in texts if k + 1 in texts}


def test_pipeline_drops_pairs_from_its_least_similarity_on(spark, documents):
    for similarity in (0.85, 0.8, 0.7, 0.5):
        rows = near_duplicates.band_rows(similarity)
        assert (1 - similarity**rows) ** (near_duplicates.SAMPLES // rows) <= 1e-5
    draw = random.Random(9)
    texts = {}
    for k in range(150):
        words = [f"w{draw.randrange(10**6)}" for _ in range(94)]
        # Ten shingles of 90 give way to ten others: a similarity of exactly 0.8.
        texts |= {2 * k: " ".join(words), 2 * k + 1: " ".join(words[:84] + [f"x{j}" for j in range(10)])}
    assert {group for _, group in _groups(texts, 80).values()} == set(range(0, 300, 2))
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(texts), "")
    assert sorted(row.doc_id for row in kept.collect()) == list(range(0, 300, 2))


def test_toxicity_learns_planted_insults(spark, documents):
    draw = random.Random(7)
    word = lambda: "".join(draw.choice(["ta", "re", "mo", "li", "ku", "sen"]) for _ in range(draw.randrange(1, 4)))
    clean = [" ".join(word() for _ in range(40)) for _ in range(400)]
    # An invented insult with various endings.
    texts = [text + f" grobzak{draw.choice(['', 'en', 'o', 'ish'])}." if k % 4 == 0 else text for k, text in enumerate(clean)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int")
    rows = toxicity.toxicity_scores(documents([*enumerate(texts), (None, None), (900, "")]), labels).collect()
    held = [row for row in rows if row.held_out and row.doc_id is not None and row.doc_id < 400]
    assert len(rows) == 402 and sum(row.predicted == int(row.doc_id % 4 == 0) for row in held) >= 0.97 * len(held)
    model = toxicity.fit_toxicity(map(toxicity.text_words, texts), [int(k % 4 == 0) for k in range(400)])
    assert (model.scores(["you grob-zak", "g r o b z a k", "grobxzak"]) > 0.5).all() and (model.scores(["", None, "tare moli"]) < 0.5).all()
    assert Counter(model.scores(clean) >= 0.5)[True] <= 4
