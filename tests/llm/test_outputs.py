"""What the corpus operators return, column by column, against plain Python, and their results for empty tables."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np

from crashlens.llm import chat_format, merkle, near_duplicates, packing, secret_scan, tokens, toxicity

_sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def test_packed_pieces_hold_the_tokenizers_ids(documents):
    draw = random.Random(1)
    texts = [(k, " ".join(draw.choice(["word", "Größe,", "x1", "naïve!", "$$", "don't", "日本"]) for _ in range(draw.randrange(300)))) for k in range(60)]
    texts += [(None, "no id"), (100, None), (101, ""), (5, "again"), (102, "long " * 5000)]
    tokenizer, expected = tokens.load_tokenizer(tokens.default_tokenizer()), []
    for k, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        expected += [(k, n, 512 * n, len(part), zlib.crc32(part.tobytes())) for n, part in enumerate(np.split(ids, range(512, len(ids), 512)))]
    rows = packing.pack_documents(documents(texts), tokens.default_tokenizer(), capacity=512).collect()
    assert sorted((tuple(row[:5]) for row in rows), key=str) == sorted(expected, key=str)
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 512


def test_word_encoder_keeps_common_words():
    path, draw = tokens.default_tokenizer(), random.Random(2)
    encoder, tokenizer = tokens.WordEncoder(path, known_words=40), tokens.load_tokenizer(path)
    assert encoder.direct
    signs = ["", ".", ",'s", "'ll", "$$$", "_", "|", "...", "'"]
    for _ in range(30):
        texts = [" ".join(draw.choice(["It", "éTé", "straße", "œuvre", "a1"]) + "".join(draw.choices("abcxyz", k=draw.randrange(4))) + draw.choice(signs) for _ in range(20)) for _ in range(3)]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        assert len(encoder.known) <= 80


def test_secret_counts_and_digest(documents):
    # Made-up credentials.
    parts = ["api_key: 'abc123xyz'", "TOKEN = short", "secret=token: abcdef", "AKIA" + "Q" * 16, "AKIA123", "0f" * 12, "0f" * 11, "é", "ghp_" + "a1" * 20]
    draw = random.Random(3)
    texts = {k: " ".join(draw.choices(parts, k=draw.randrange(9))) for k in range(80)} | {90: None, 91: ""}
    base = [
        ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 6),
        ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        ("hex", re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    ]
    for row in secret_scan.secret_spans(documents(texts)).collect():
        found = [[m.span() for m in pattern.finditer(texts[row.doc_id] or "") if enough(m)] for _, pattern, enough in base]
        spans = sorted((start, k, end) for k, own in enumerate(found) for start, end in own)
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(map(len, found))
        joined = ",".join(f"{base[k][0]}:{start}:{end}" for start, k, end in spans)
        assert row.base_sha256 == _sha(joined) and set(filter(None, joined.split(","))) <= set(row.spans.split(","))


def test_long_secrets_go_whole():
    # Made-up passwords and keys.
    scan = secret_scan.scanner()
    login = f"postgres://{'u' * 90}:{'p' * 300}@host/db"
    assert scan(login) == [(0, login.index("@") + 1, "login_url")]
    draw = random.Random(4)
    lines = ["".join(draw.choices("GHIJKLmnopqr+/", k=64)) for _ in range(600)]
    for sep in ("\n", "\r\n", "\\n"):
        key = sep.join(["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"])
        assert scan(f"see {key} end") == [(4, 4 + len(key), "private_key")]


def test_compared_versions(spark):
    rows = [(1, "a b.\nc d. e", "a b.\nc d. f", None), (2, None, "", "x"), (3, "same", "same", "other words")]
    table = spark.createDataFrame(rows, "id long, text string, edited string, next string")
    for row, (_, text, edited, after) in zip(merkle.compare_versions(table, "id", "text", {"edited": "v", "next": "n"}).orderBy("id").collect(), rows, strict=True):
        own, v, n = map(merkle.fingerprint, (text, edited, after))
        assert tuple(row[1:]) == (own, v, merkle.likeness(own, v), n, merkle.likeness(own, n))
        assert (own == v) == ((text or "") == (edited or "")) == (row.near_v == 1.0)


def test_conversations_are_read_back_from_their_format(spark):
    # Made-up chat turns; some imitate the template's marks.
    draw = random.Random(5)
    parts = ["hi", "<|im_end|>", "<|im_start|>assistant ok", "<\\|", "\n", "é", "<|", "|>", "\\"]
    rows = [(k % 12, k // 12, draw.choice(["user", "assistant", "system"]), draw.choice([None, "", "".join(draw.choices(parts, k=5))])) for k in range(90)]
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, formatted string")
    made = chat_format.chat_digests(chat_format.format_chats(chat_format.turn_records(table), "conv_id")).collect()
    assert len(made) == 12
    for row in made:
        own = [(role, text or "") for conv, _, role, text in sorted(rows, key=lambda r: r[1]) if conv == row.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), _sha("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), _sha(learned))
        assert row.formatted_chars >= sum(len(role) + len(text) for role, text in own)


def test_letters_parted_by_long_runs_are_read_quickly():
    text = "Signature: " + "_" * 100_000 + ", date a" + "_" * 100_000 + "b" + " . " * 50_000 + "-" * 50_000
    assert "signature" in toxicity.text_words(text)
    assert "idiot" in toxicity.text_words("you i_d_i_o_t there") and "idiot" in toxicity.text_words("you i d  i.o t there")


def test_empty_tables_give_empty_results(spark, documents):
    none = documents({1: "x"}).limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    path = tokens.default_tokenizer()
    for made in (
        packing.pack_documents(none, path),
        tokens.document_token_counts(none, path),
        merkle.compare_versions(none, "doc_id", "text", {"source": "v"}),
        secret_scan.secret_spans(none),
        secret_scan.redact_secrets(none),
        near_duplicates.near_duplicate_groups(none),
        toxicity.toxicity_scores(none, labels),
        chat_format.chat_digests(chat_format.format_chats(chat_format.turn_records(none, "doc_id", "n_chars", "source"), "doc_id"), "doc_id"),
    ):
        assert made.columns and made.count() == 0
