r"""Chat records of many layouts turned into one training format.

Datasets store conversations as message lists, as prompt and answer columns, or as an instruction with an
input. Each record is fingerprinted: the nested field paths that it has, of those that any known layout
uses, are hashed. The fingerprint selects a declared mapping to canonical turns (role and text). Other
fields don't matter; a record of no known layout gets NULL turns, so that callers can set it aside.

The template marks turns with ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. Inside texts
every ``<|`` becomes ``<\|`` (and ``<\|`` becomes ``<\\|``, and so on), so no text can imitate a mark, and
dropping one backslash from each such run brings the text back. In roles, a line break is written as a
mark of its own.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"
TURNS = "array<struct<role: string, text: string>>"


class Layout(NamedTuple):
    """Field paths that a record of this layout has, those it may have, and how to read its turns."""

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    turns: Callable[[Column], Column]


def _listed(path: str, role: str, text: str, roles: dict[str, str] | None = None) -> Callable[[Column], Column]:
    """Turns from a list of objects; ``roles`` renames role values."""

    def turns(record: Column) -> Column:
        items = F.try_variant_get(record, path, f"array<struct<`{role}`: string, `{text}`: string>>")

        def turn(item: Column) -> Column:
            named = F.coalesce(item[role], F.lit(""))
            for old, new in (roles or {}).items():
                named = F.when(item[role] == old, new).otherwise(named)
            return F.struct(named.alias("role"), F.coalesce(item[text], F.lit("")).alias("text"))

        return F.transform(items, turn)

    return turns


def _fields(*fields: tuple[str, str]) -> Callable[[Column], Column]:
    """One turn from each (role, path) that the record has; paths of one role in a row are joined by a blank line."""

    def turns(record: Column) -> Column:
        groups: list[tuple[str, list[str]]] = []
        for role, path in fields:
            if groups and groups[-1][0] == role:
                groups[-1][1].append(path)
            else:
                groups.append((role, [path]))
        made = []
        for role, paths in groups:
            present = F.array(*(F.try_variant_get(record, path, "variant").isNotNull() for path in paths))
            texts = [F.nullif(F.try_variant_get(record, path, "string"), F.lit("")) for path in paths]
            made.append(F.when(F.exists(present, lambda p: p), F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *texts).alias("text"))))
        return F.filter(F.array(*made), lambda turn: turn.isNotNull())

    return turns


LAYOUTS = (
    Layout("turns", ("$.turns",), ("$.turns[0].role", "$.turns[0].text"), _listed("$.turns", "role", "text")),
    Layout("messages", ("$.messages",), ("$.messages[0].role", "$.messages[0].content"), _listed("$.messages", "role", "content")),
    Layout("from and value", ("$.conversations",), ("$.conversations[0].from", "$.conversations[0].value"), _listed("$.conversations", "from", "value", {"human": "user", "gpt": "assistant"})),
    Layout("instruction", ("$.instruction", "$.output"), ("$.input", "$.system"), _fields(("system", "$.system"), ("user", "$.instruction"), ("user", "$.input"), ("assistant", "$.output"))),
    Layout("prompt and completion", ("$.prompt", "$.completion"), ("$.system",), _fields(("system", "$.system"), ("user", "$.prompt"), ("assistant", "$.completion"))),
    Layout("prompt and response", ("$.prompt", "$.response"), ("$.system",), _fields(("system", "$.system"), ("user", "$.prompt"), ("assistant", "$.response"))),
    Layout("question and answer", ("$.question", "$.answer"), (), _fields(("user", "$.question"), ("assistant", "$.answer"))),
)


def schema_fingerprint(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of the record's nested field paths, of those that the layouts use."""
    paths = sorted({path for layout in layouts for path in (*layout.required, *layout.optional)})
    present = [F.when(F.try_variant_get(record, path, "variant").isNotNull(), F.lit(path)) for path in paths]
    return F.xxhash64(F.concat_ws(",", *present))


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The turns of a variant record by the mapping that its fingerprint selects; NULL for no known layout."""
    fingerprint = schema_fingerprint(record, layouts)
    turns = F.lit(None).cast(TURNS)
    for layout in layouts:
        sets = [{*layout.required, *some} for n in range(len(layout.optional) + 1) for some in combinations(layout.optional, n)]
        known = [F.xxhash64(F.lit(",".join(sorted(paths)))) for paths in sets]
        turns = F.when(fingerprint.isin(*known), layout.turns(record)).otherwise(turns)
    return turns


def turn_records(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``key`` and a variant ``record`` that lists the turns of a table with one row per turn.

    Turns go by ``turn``, ties by role and text; repeated rows stay and NULL texts count as empty. A conversation becomes one row, so its
    turns must fit in a task, as its formatted text must anyway.
    """
    turns = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))))
    return rows.groupBy(F.col(key).alias(key)).agg(turns.alias("turns")).select(key, F.to_variant_object(F.struct("turns")).alias("record"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(records: DataFrame, key: str, record: str = "record", loss_role: str = "assistant") -> DataFrame:
    """``key, formatted, loss_spans`` for every variant record; both are NULL for no known layout.

    ``loss_spans`` lists start and length, in code points of ``formatted``, of the texts to learn: those
    of ``loss_role``. An empty list of turns gives an empty string.
    """
    turns = F.transform(
        canonical_turns(F.col(record)),
        lambda t: F.struct(
            F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(BREAK)), F.lit("\n")).alias("head"),
            escape(t["text"]).alias("body"),
            (t["role"] == loss_role).alias("learned"),
        ),
    )
    made = records.select(F.col(key), turns.alias("turns"))
    tail = F.lit(END + "\n")
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], tail)), "")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))

    def step(state: Column, t: Column) -> Column:
        body = state["at"] + F.length(t["head"])
        span = F.array(F.struct(body.alias("start"), F.length(t["body"]).alias("length")))
        return F.struct(
            (body + F.length(t["body"]) + F.length(tail)).alias("at"),
            F.when(t["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return made.select(key, whole.alias("formatted"), F.aggregate("turns", start, step, lambda s: s["spans"]).alias("loss_spans"))


def parse_turns(formatted: Column) -> Column:
    """The turns that a formatted text holds, texts unescaped."""


    def turn(piece: Column) -> Column:
        head = F.instr(piece, "\n")
        body = F.substring(piece, head + 1, F.length(piece) - head - len(END + "\n"))
        role = F.replace(F.substring_index(piece, "\n", 1), F.lit(BREAK), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    # What stands before the first mark is empty.
    return F.transform(F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, at: at > 0), turn)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped span by span and joined."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def chat_digests(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """Counts and digests read back from ``format_chats``' output, for comparing it with its source.

    Columns: ``key, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    turns = parse_turns(F.col("formatted"))
    read = chats.select(key, "formatted", turns.alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
