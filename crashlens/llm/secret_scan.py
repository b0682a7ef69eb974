"""Secrets in texts: keys, tokens and passwords, all rules in one pass over the bytes.

All rules are compiled into one deterministic automaton (see ``automaton``), which tells in a single pass
which rules a text holds anything for. Only those rules then run on their own, to find where each match
starts and ends. Most texts hold nothing and are done after the pass.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.automaton import compile_rules
from crashlens.llm.tables import read_table


class SecretRule(NamedTuple):
    """``trigger`` matches within every match, and is short so that the automaton stays small; ``least`` is the length that the last group, or the match, needs."""

    kind: str
    pattern: str
    trigger: str
    least: int = 0
    any_case: bool = False


_ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

#: Counted whatever else is found: assignments, cloud access keys and long hexadecimal runs.
BASE_RULES = (
    SecretRule("assign", _ASSIGN + r"([A-Za-z0-9+/_.=-]+)", _ASSIGN + r"[A-Za-z0-9+/_.=-]", 6, True),
    SecretRule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]", 20),
    SecretRule("hex", r"[0-9a-f]+", r"[0-9a-f]{16}", 24),
)

_KEY_START = r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
_KEY_END = r"-----END [A-Z ]*PRIVATE KEY-----"
#: Up to the key's last line, whatever stands between, but not over pages, as the start may only be mentioned.
_KEY_TO_END = rf"(?:(?!-----BEGIN )[\s\S]){{0,20000}}?{_KEY_END}"
#: A line break, also one written as an escape.
_BREAK = r"(?:\r?\n|(?:\\r)?\\n)"
#: Keys of any length, also without a last line: the lines on encryption, then long runs of base64 and lines that hold nothing else.
_KEY_LINES = (
    rf"(?:{_BREAK}(?:Proc-Type|DEK-Info):[^\r\n\\]*)*"
    rf"(?:(?:\s|{_BREAK})*+[A-Za-z0-9+/]{{20,}}+={{0,2}}|[\x20\t]*{_BREAK}[\x20\t]*[A-Za-z0-9+/]++={{0,2}}(?=[\x20\t]*(?:{_BREAK}|\Z)))*"
    rf"(?:(?:\s|{_BREAK})*+{_KEY_END})?"
)

#: Well-known shapes of issued keys and tokens.
KEY_RULES = (
    SecretRule("private_key", rf"{_KEY_START}(?:{_KEY_TO_END}|{_KEY_LINES})", _KEY_START),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}", r"gh[pousr]_[A-Za-z0-9]"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}", r"xox[abprs]-[A-Za-z0-9-]"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}", r"AIza[A-Za-z0-9_-]"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", r"eyJ[A-Za-z0-9_-]+\.eyJ"),
    SecretRule("login_url", r"[a-z]{2,10}://[^\s:/@]++:[^\s:/@]{3,}+@", r"://[^\x20\x09-\x0D:/@]+:[^\x20\x09-\x0D:/@]{3}"),
)
RULES = BASE_RULES + KEY_RULES

Span = tuple[int, int, str]


@lru_cache(maxsize=2)
def scanner(rules: tuple[SecretRule, ...] = RULES) -> Callable[[str], list[Span]]:
    """A function that lists the spans of a text: start, end (exclusive, in code points) and kind, by start."""
    steps, found = compile_rules([(rule.trigger, rule.any_case) for rule in rules])
    # Rows that point to each other make the pass a chain of look-ups; the last entry tells the rules found.
    rows: list[list] = [[] for _ in found]
    for row, after, bits in zip(rows, steps.tolist(), found.tolist(), strict=True):
        row.extend(rows[k] for k in after)
        row.append(bits)
    exact = [re.compile(rule.pattern, re.ASCII | (re.IGNORECASE if rule.any_case else 0)) for rule in rules]

    def scan(text: str) -> list[Span]:
        hits, row = 0, rows[0]
        for byte in text.encode("utf-8", "surrogatepass"):
            row = row[byte]
            if row[256]:
                hits |= row[256]
        spans = []
        for k, rule in enumerate(rules):
            if hits >> k & 1:
                spans += [(m.start(), m.end(), k) for m in exact[k].finditer(text) if len(m[m.lastindex or 0]) >= rule.least]
        return [(start, end, rules[k].kind) for start, end, k in sorted(spans, key=lambda span: (span[0], span[2]))]

    return scan


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def secret_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` for every row; NULL texts count as empty.

    ``spans`` joins ``kind:start:end`` of all rules; the digest covers those of the base rules.
    """
    base = {rule.kind for rule in BASE_RULES}

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        scan, rows = scanner(), []
        for text in texts:
            spans = scan(text or "")
            own = [span for span in spans if span[2] in base]
            counts = [sum(kind == rule.kind for _, _, kind in own) for rule in BASE_RULES]
            rows.append((*counts, hashlib.sha256(_joined(own).encode()).hexdigest(), _joined(spans)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return documents.select("doc_id", scanned("text").alias("_made")).select("doc_id", "_made.*")


def redact_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with each secret, overlapping ones as one, replaced by ``mark`` in ``text``; other rows as they are."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        scan = scanner()

        def clean(text: str | None) -> str | None:
            spans = scan(text) if text else []
            out, at = [], 0
            for start, end, _ in spans:
                if start >= at:
                    out += [text[at:start], mark]
                at = max(at, end)
            return "".join([*out, text[at:]]) if spans else text

        return texts.map(clean, na_action="ignore")

    return documents.withColumn("text", redacted("text"))


def run_secret_spans(spark: SparkSession, root: str) -> DataFrame:
    return secret_spans(read_table(spark, root, "documents"))
