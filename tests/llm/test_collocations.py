"""Phrases and their scores against plain Python over small texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from crashlens.llm import collocations


def _expected(rows, longest, least, top):
    found, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            found.update((lang, tuple(words[i : i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    frequent = {key: a for key, a in found.items() if a >= least and len(key[1]) > 1}
    around = Counter()
    for (lang, words), a in frequent.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                inner = (lang, words[i : i + n])
                around[inner] = max(around[inner], a)
    out = []
    for (lang, words), a in frequent.items():
        if 100 * around[lang, words] >= 80 * a:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = found[lang, words[:k]], found[lang, words[k:]]
            cuts.append((2_000_000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        out.append((lang, " ".join(words), a, left, right, sizes[lang], score))
    ranked = []
    for lang in sizes:
        own = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        ranked += [(r[0], k + 1, *r[1:]) for k, r in enumerate(own[:top])]
    return sorted(ranked)


def _texts():
    draw = random.Random(4)
    words = ["the", "The", "cat", "sat", "on", "a", "mat", "été", " x", "\x1cy", "日本"]
    texts = [("en", "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(draw.randrange(60)))) for _ in range(40)]
    texts += [("en", "in the same old way " * 30)] * 4 + [("fr", "a a a a a a a a"), (None, "a b c d"), ("und", "a b c d e"), ("en", None), ("en", ""), ("en", " ., \n"), ("xx", None)]
    return texts


@pytest.mark.parametrize("part", [collocations.PART_SUFFIXES, 20])
def test_collocations_match_brute_force(spark, part):
    texts = _texts()
    table = spark.createDataFrame([(k, lang, text, 1) for k, (lang, text) in enumerate(texts)], "doc_id long, lang string, text string, n long")
    for least, top in ((1, 10_000), (3, 7)):
        made = collocations.collocations(table, least=least, top=top, part=part)
        assert sorted(map(tuple, made.collect())) == _expected(texts, 4, least, top)
    assert collocations.collocations(table.limit(0)).count() == 0


def test_split_prefixes_keep_their_counts(spark):
    texts = _texts()
    table = spark.createDataFrame(texts, "lang string, text string")
    whole, _ = collocations.phrase_counts(table, least=1)
    split, _ = collocations.phrase_counts(table, least=1, part=5)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, split.collect()))


def test_long_texts_are_read_in_slices(monkeypatch):
    text = "One two, three\tfour five. " * 50
    whole = [list(ids) for ids in collocations.word_numbers(text.encode(), collocations.WordNumbers())]
    monkeypatch.setattr(collocations, "SLICE", 7)
    sliced = [list(ids) for ids in collocations.word_numbers(text.encode(), collocations.WordNumbers())]
    assert len(sliced) > 100 and sum(sliced, []) == sum(whole, [])


def test_suffixes_of_many_parts_are_packed_together_with_only_their_words():
    words = [b"\xff", *(b"w%d" % n for n in range(1, 1001))]
    rows = np.vstack([np.arange(1, 1001), np.zeros(1000)]).astype("int32")
    made = collocations.packed_parts(np.arange(1000) % 500, "en", words, rows, np.ones(1000, dtype="int64"))
    assert len(made) == 500
    assert made["named"].max() == len(b"w500 w1000")
