from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, row string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table with extra columns whose names operators also use."""

    def made(texts: dict[int | None, str | None] | list[tuple], sources: list[str | None] = ["a"]):
        pairs = list(texts.items()) if isinstance(texts, dict) else texts
        rows = [(k, text, "en", sources[n % len(sources)], len(text or ""), "x", "y") for n, (k, text) in enumerate(pairs)]
        return spark.createDataFrame(rows, COLUMNS)

    return made
