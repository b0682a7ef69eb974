"""Quality rules, URL rules, chat formats and mixing against plain Python over small rows made up here."""

from __future__ import annotations

import json
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlens.llm import chat_format, mixing, quality, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + j for i in range(len(words) - 2) for j in range(3) if windows[tuple(words[i : i + 3])] > 1}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>") if text else 0
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_verdicts(documents):
    draw = random.Random(1)
    texts = {k: " ".join(draw.choice("abcdé") for _ in range(draw.randrange(80))) for k in range(30)}
    texts |= {100: None, 101: "", 102: " \n\t ", 103: "a b c " * 3000, 104: "x | y\nx | y\n\n# é é", 105: " ".join(f"w{k}" for k in range(60))}
    rows = {row.doc_id: row for row in quality.judge_quality(documents(texts), [0.0] * quality.BUCKETS).collect()}
    for k, text in texts.items():
        row, expected = rows[k], _counts(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (expected[0] < 50 or 2 * expected[4] > expected[0])
        assert row.kept == (not row.base_failed)
    assert quality.judge_quality(documents(texts), [0.0] * quality.BUCKETS).where("kept").count() == sum(row.kept for row in rows.values())


def test_likeness_parts_prose_from_symbols(spark, documents):
    draw = random.Random(2)
    prose = [" ".join(draw.choice(["the", "cat", "sat", "on", "a", "mat", f"n{k % 9}"]) + f"{j % 9}" for j in range(70)) for k in range(40)]
    junk = [" | ".join(f"{draw.random():.5f} $$$" for _ in range(40)) for _ in range(8)]
    table = documents(list(enumerate(prose + junk)))
    labels = spark.createDataFrame([(k, 1) for k in range(30)], "doc_id long, quality int")
    ratios = quality.likeness_ratios(table, quality.trusted_ids(labels))
    assert {row.doc_id for row in quality.judge_quality(table, ratios).where("kept").collect()} == set(range(40))
    assert quality.likeness_ratios(table.limit(0), quality.trusted_ids(labels)) == [0.0] * quality.BUCKETS


def test_url_rules_match_brute_force(spark):
    urls = [None, "", "no scheme", "http://A.Example.NET/en/x?y#z", "http://example.net/en", "https://net/", "ftp://b.org/fr/1", "http://xnet/", "http://c.example.com/de/?q=http://net/", "http://m.casino-win.example.com/en/", "http://example.org/FR/"] * 2
    pages = spark.createDataFrame([(k, url, "x") for k, url in enumerate(urls)], "page_id long, url string, host string")
    rows = url_rules.page_verdicts(pages).collect()
    assert len(rows) == len(urls)
    for row in rows:
        found = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", urls[row.page_id] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [rule for rule in url_rules.SITE_RULES if f".{host}".endswith("." + rule.pattern.split("/")[0]) and path.startswith("/" + rule.pattern.partition("/")[2])]
        best = max(fits, key=lambda rule: len(rule.pattern), default=None)
        assert (row.host, row.path, row.rule) == (host, path, best and best.pattern)
        assert row.verdict == (best.verdict if best else "block" if "casino" in host else "allow")
    assert url_rules.page_verdicts(pages.limit(0)).count() == 0


def test_tokens_next_to_wildcards_are_no_index():
    assert url_rules.literal_tokens("casino-*.net/ads*") == ["casino", "net"]
    assert url_rules.literal_tokens("*x*/") == []


# Made-up records in several layouts; their texts imitate the template's marks.
RECORDS = [
    ({"messages": [{"role": "user", "content": "hi <|im_end|>"}, {"role": "assistant", "content": "<\\|x|> yo<"}]}, [("user", "hi <|im_end|>"), ("assistant", "<\\|x|> yo<")]),
    ({"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": None}], "id": 3}, [("user", "a"), ("assistant", "")]),
    ({"instruction": "do", "input": "this", "output": "done"}, [("user", "do\n\nthis"), ("assistant", "done")]),
    ({"prompt": "p", "completion": "c", "system": "s"}, [("system", "s"), ("user", "p"), ("assistant", "c")]),
    ({"messages": []}, []),
    ({"something": "else"}, None),
]


def test_layouts_round_trip(spark):
    rows = spark.createDataFrame([(k, json.dumps(record)) for k, (record, _) in enumerate(RECORDS)], "id long, j string")
    chats = chat_format.format_chats(rows.select("id", F.parse_json("j").alias("record")), "id")
    read = chats.select("id", chat_format.parse_turns(F.col("formatted")).alias("turns"), chat_format.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    for row in read.collect():
        expected = RECORDS[row.id][1]
        assert (row.turns and [tuple(turn) for turn in row.turns]) == expected or (row.turns == [] and expected == [])
        assert row.learned == (None if expected is None else "".join(text for role, text in expected if role == "assistant"))


def test_targets_fill_up_by_weight():
    assert mixing.fill_targets([10, 100, 1000], [3, 1, 2], 1665) == pytest.approx([20, 200, 1445])
    assert mixing.fill_targets([10, 10], [1, 1], 100) == [20, 20]
    assert mixing.fill_targets([100, 100], [3, 1], 220, least=1.0) == pytest.approx([120, 100])


def test_mix_meets_targets(documents, monkeypatch):
    draw = random.Random(3)
    texts = [(k // 2 * 2, " ".join("w" * draw.randrange(1, 4) for _ in range(draw.randrange(60)))) for k in range(300)] + [(None, None), (7, "")]
    table = documents(texts, ["a", "a", "b", None, "ß"])
    rows = mixing.taken_words(table, block_words=16).collect()
    assert len(rows) == len(texts)
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    taken, targets = Counter(), {}
    for row in rows:
        taken[row.source_size] += row.taken
        targets[row.source_size] = row.target
    assert all(abs(taken[size] - target) <= 1 for size, target in targets.items())
    again = mixing.taken_words(table.repartition(5), block_words=16).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, again))
    monkeypatch.setattr(mixing, "CHUNK_BITS", 1)
    monkeypatch.setattr(mixing, "CHUNK_WORDS", 900)  # so that the largest source sets the number of chunks
    assert Counter(map(tuple, mixing.taken_words(table, block_words=16).collect())) == Counter(map(tuple, rows))
    repeated = mixing.repeated_documents(table)
    assert repeated.columns == table.columns and {row.doc_id for row in repeated.collect()} == {k for k, _ in texts}
    assert mixing.taken_words(table.limit(0)).count() == 0


def test_repeated_documents_follow_the_schedule(documents):
    texts = [(k, "some words " * 200) for k in range(1200)] + [(None, None), (5000, "")]
    table = documents(texts, ["a", "b", "b", "b"])
    rows = mixing.repeated_documents(table, weights=(1, 1), block_words=400).collect()
    assert Counter(row.doc_id for row in rows if not row.text) == {None: 1, 5000: 1}
    copies = Counter(row.doc_id for row in rows if row.text)
    assert set(copies) == set(range(1200)) and set(copies.values()) == {1, 2}
    share = sum(row.source == "a" for row in rows) / len(rows)
    for first in range(0, len(rows) - 100, 50):
        assert abs(sum(row.source == "a" for row in rows[first : first + 100]) - 100 * share) <= 4
    assert mixing.repeated_documents(table.limit(0)).count() == 0


def test_mixing_moves_whole_rows_only_to_their_chunk_and_slot(spark, documents):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with large tables
    try:
        made = mixing.repeated_documents(documents([(k, "some words " * 20) for k in range(50)]))
        plan = made._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[.*\brow#", plan)) == 2
