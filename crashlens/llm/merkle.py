"""Merkle tree fingerprints of documents: equal roots mean equal texts, differing branches locate edits.

A text's leaves are its sentences (at most 200 characters each), its inner nodes the paragraphs (lines) and
the sections (paragraphs between empty lines). A node's digest covers its children's. The fingerprint is the
root and, for comparing texts without having them, four bytes of each leaf, grouped as in the tree:
``root:leaf leaf.leaf/leaf`` without the blanks, ``.`` between paragraphs and ``/`` between sections.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?|]{1,200}[.!?|]*|[.!?|]+")
LEAF = 8
#: Rows whose texts are Python strings at a time.
SLICE = 256
_LEAVES = re.compile(r"[0-9a-f]{8}")


def _node(children: list[bytes]) -> bytes:
    return blake2b(b"".join(children), digest_size=16, person=b"node").digest()


def fingerprint(text: str | None) -> str:
    """The fingerprint of a text; NULL counts as empty."""
    sections: list[list[list[bytes]]] = [[]]
    for line in (text or "").split("\n"):
        leaves = [blake2b(s.encode("utf-8", "surrogatepass"), digest_size=16).digest() for s in SENTENCE.findall(line)]
        sections[-1].append(leaves)
        if not leaves:
            sections.append([])
    root = _node([_node([_node(leaves) for leaves in section]) for section in sections])
    return root.hex() + ":" + "/".join(".".join("".join(leaf.hex()[:LEAF] for leaf in leaves) for leaves in section) for section in sections)


def likeness(one: str, other: str) -> float:
    """Share of leaves that two fingerprints have in common, from 0 to 1; 1 for equal roots."""
    if one.partition(":")[0] == other.partition(":")[0]:
        return 1.0
    a, b = _LEAVES.findall(one, one.index(":")), _LEAVES.findall(other, other.index(":"))
    if not a or not b:
        return 0.0
    return 2 * (Counter(a) & Counter(b)).total() / (len(a) + len(b))


def changed_paragraphs(one: str, other: str) -> list[tuple[int, int]]:
    """(section, paragraph) places of ``other`` whose branch is in no paragraph of ``one``."""
    split = lambda made: [section.split(".") for section in made.partition(":")[2].split("/")]
    known = {paragraph for section in split(one) for paragraph in section}
    return [(s, p) for s, section in enumerate(split(other)) for p, paragraph in enumerate(section) if paragraph not in known]


def compare_versions(rows: DataFrame, key: str, text: str, others: dict[str, str]) -> DataFrame:
    """``key, fingerprint`` of the column ``text`` and, for each column of ``others``, ``<name>_fingerprint`` and ``near_<name>``.

    ``others`` gives a name for each further text column. NULL texts count as empty.
    """

    def compared(first: pa.Array, *rest: pa.Array) -> pa.Array:
        made = []
        for start in range(0, len(first), SLICE):
            for own, *versions in zip(*(texts.slice(start, SLICE).to_pylist() for texts in (first, *rest)), strict=True):
                row = {"fingerprint": (print_of_own := fingerprint(own))}
                for name, text in zip(others.values(), versions, strict=True):
                    row[f"{name}_fingerprint"] = fingerprint(text)
                    row[f"near_{name}"] = likeness(print_of_own, row[f"{name}_fingerprint"])
                made.append(row)
        return pa.array(made, kinds)

    schema = "fingerprint string" + "".join(f", {name}_fingerprint string, near_{name} double" for name in others.values())
    kinds = pa.struct([("fingerprint", pa.string()), *(field for name in others.values() for field in ((f"{name}_fingerprint", pa.string()), (f"near_{name}", pa.float64())))])
    made = F.arrow_udf(compared, schema)(text, *others)
    return rows.withColumn("_made", made).select(key, "_made.*")
