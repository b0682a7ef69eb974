"""Token counts and token ids of whole texts, as a public tokenizer file gives them.

Huge documents are encoded in overlapping chunks, so that memory doesn't grow with them. In an overlap, both
encodings show where tokens begin. A place is a safe joint if white space stands there and the tokens on
both sides of it are the same in both encodings: no token crosses it, so what lies left and right of it
doesn't depend on each other. Where an overlap has no such place, as in a long run of one letter, it is
widened, in the end to the whole rest.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read_table

CHUNK, OVERLAP = 1 << 14, 1 << 8
#: Texts encoded at once; the library's own results take a hundred bytes a token.
BATCH = 64
#: Words kept by a WordEncoder, and as many that may soon be forgotten: about 100 MB together.
KNOWN_WORDS = 200_000

#: Start, end and id of each token.
Encode = Callable[[str], list[tuple[int, int, int]]]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _joint(text: str, left: list[tuple[int, int, int]], right: list[tuple[int, int, int]]) -> tuple[int, int] | None:
    """Places in both token lists from where they may be joined: the first safe joint of the overlap."""
    at = {token: k for k, token in enumerate(left)}
    for k in range(1, len(right)):
        start = right[k][0]
        if (text[start].isspace() or text[start - 1].isspace()) and (j := at.get(right[k])) and left[j - 1] == right[k - 1]:
            return j, k
    return None


def count_long(text: str, encode: Encode, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, encoded in chunks of about ``chunk`` characters."""
    end, counted = chunk, 0
    tokens = encode(text[:end])
    while end < len(text):
        width, size = overlap, chunk
        while True:
            start = max(end - width, 0)
            more = [(a + start, b + start, i) for a, b, i in encode(text[start : start + size + width])]
            if start == 0:  # widened to the beginning of what is left
                tokens = more
                break
            if found := _joint(text, tokens, more):
                counted += found[0]
                tokens = more[found[1] :]
                break
            width *= 4
        end = start + size + width
        # What is settled need not be looked at again.
        cut = tokens[0][0] if tokens else 0
        text, end, tokens = text[cut:], end - cut, [(a - cut, b - cut, i) for a, b, i in tokens]
    return counted + len(tokens)


def token_counts(path: str, by_word: bool = False) -> Callable[[pd.Series], pd.Series]:
    """A pandas function: tokens of each text, without special tokens added; NULL counts as empty.

    ``by_word`` saves work on all but huge texts with a tokenizer that suits ``WordEncoder``.
    """

    def counts(texts: pd.Series) -> pd.Series:
        tokenizer = load_tokenizer(path)

        def encode(text: str) -> list[tuple[int, int, int]]:
            made = tokenizer.encode(text, add_special_tokens=False)
            return [(a, b, i) for (a, b), i in zip(made.offsets, made.ids, strict=True)]

        out = np.zeros(len(texts), dtype="int64")
        short = [k for k, text in enumerate(texts) if text and len(text) <= CHUNK]
        for first in range(0, len(short), BATCH):
            some = short[first : first + BATCH]
            if by_word:
                out[some] = [len(ids) // 4 for ids in word_encoder(path).encode([texts.iat[k] for k in some])]
                continue
            out[some] = [len(x) for x in tokenizer.encode_batch_fast([texts.iat[k] for k in some], add_special_tokens=False)]
        for k, text in enumerate(texts):
            if text and len(text) > CHUNK:
                out[k] = count_long(text, encode)
        return pd.Series(out)

    return counts


def count_tokens(text: Column, path: str, by_word: bool = False) -> Column:
    return F.pandas_udf(token_counts(path, by_word), "long")(text)


class WordEncoder:
    """Token ids of texts by a tokenizer that drops white space and never joins tokens across it.

    Words between blanks and line breaks then encode alone, and each is encoded once and remembered, the common ones
    for good. New words go to the tokenizer in one string, with a control character between them that is a token of
    its own.

    Most new words are plain letters. If the tokenizer's model sees such words letter by letter, they go to the model
    directly, which takes half the time. If tokens also end where a sign follows a letter, words are parted there, so
    that a word is encoded once whatever signs stand after it.
    """

    MARK = "\x01"
    LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
    PLAIN = re.compile(f"[{LETTERS}]+")
    #: Signs but for apostrophes, which some tokenizers keep with a letter after them.
    SIGNS = r"!-&(-/:-@\[-`{-~"
    SIGN_AFTER_LETTER = re.compile(f"[{SIGNS}](?<=[{LETTERS}][{SIGNS}])")

    def __init__(self, path: str, known_words: int = KNOWN_WORDS):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.most, self.known, self.older = load_tokenizer(path), known_words, {}, {}
        (self.mark,) = self._ids(self.MARK)
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        before = self.tokenizer.pre_tokenizer
        # How the model sees a character.
        self.seen = {ord(c): "".join(part for part, _ in before.pre_tokenize_str(c)) for c in self.LETTERS + self.MARK} if before else {}
        tried = ["straße", self.LETTERS, "it"]
        self.direct = self._encoded(tried, True) == [self._packed(word) for word in tried] and self._packed("it$,") == self._packed("it") + self._packed("$,")

    def _ids(self, text: str, model: bool = False) -> list[int]:
        return (self.model if model else self.tokenizer).encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _packed(self, text: str) -> bytes:
        return np.array(self._ids(text), dtype="<u4").tobytes()

    def _encoded(self, words: list[str], model: bool) -> list[bytes]:
        """The ids of each word, all encoded in one go, by the tokenizer or by its ``model`` alone."""
        if not words:
            return []
        mark = self.MARK
        if model:
            words, mark = [word if word.isascii() else word.translate(self.seen) for word in words], mark.translate(self.seen)
        ids = np.array(self._ids(f" {mark} ".join(words), model), dtype="<u4")
        ends = [*(np.flatnonzero(ids == self.mark) * 4).tolist(), ids.nbytes]
        raw = ids.tobytes()
        return [raw[start:end] for start, end in zip([0, *(end + 4 for end in ends)], ends, strict=False)]

    def _learn(self, words: set[str]) -> None:
        if self.direct:
            plain = list(filter(self.PLAIN.fullmatch, words))
            self.known.update(zip(plain, self._encoded(plain, True), strict=True))
            words = words.difference(plain)
        simple = [word for word in words if self.MARK not in word and "<|" not in word]
        self.known.update(zip(simple, self._encoded(simple, False), strict=True))
        self.known.update((word, self._packed(word)) for word in words.difference(simple))

    def _parted(self, text: str) -> str:
        """``text`` in lower case, with a blank between a letter and a sign after it."""
        # That saves work, but a special token's string must stay as it is, and so must a sigma.
        if "<|" in text or "Σ" in text:
            return text
        return self.SIGN_AFTER_LETTER.sub(r" \g<0>", text.lower()) if self.direct else text.lower()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        words = [self._parted(text).replace("\n", " ").split(" ") for text in texts]
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > self.most:
            # Words that come again before the next time are kept.
            self.older, self.known = self.known, {}
            new = set().union(*words)
        if again := new.intersection(self.older):
            self.known.update((word, self.older[word]) for word in again)
            new -= again
        if new:
            self._learn(new)
        return (b"".join(map(self.known.__getitem__, own)) for own in words)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def document_token_counts(documents: DataFrame, tokenizer: str, limit: int = 2048, by_word: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row; NULL texts count as empty. See ``token_counts`` for ``by_word``."""
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), count_tokens(F.col("text"), tokenizer, by_word).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    return document_token_counts(read_table(spark, root, "documents"), default_tokenizer(), by_word=True)
