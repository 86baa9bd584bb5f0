"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Linked fingerprints are found by covering locality-sensitive hashing. Every bit position has a
code of ``distance + 1`` binary digits, and every non-zero vector v of that length gives a table
whose key keeps the positions whose code has an odd product with v. The codes of ``distance``
positions always leave a vector orthogonal to all of them, so two fingerprints that differ there
only have equal keys in that vector's table: no pair within the distance is missed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.operators.components import connected_components
from cohortcast.llm.rows import LOWER, append_columns
from cohortcast.sources.locations import materialize

BITS = 64
_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Bits set in more than half of the hashes of the text's word shingles, repeats included.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[shingle_words - 1 :].tolist() or [len(joined)]
    hashes = np.array([hashed(joined[a:b], _SEED) for a, b in zip(starts, last)], dtype=">u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, text_col: str, keep: Sequence[str], shingle_words: int = 3) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` with its ``fingerprint`` as a signed long."""

    def start():
        def step(texts):
            values = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
            return [values.view(np.int64)]

        return step

    return append_columns(docs, text_col, T.StructType([T.StructField("fingerprint", T.LongType())]), start, keep)


def covering_masks(distance: int) -> list[int]:
    """Bit masks of the covering tables for pairs that differ in at most ``distance`` bits."""
    tables = (1 << distance + 1) - 1
    codes = [1 + bit % tables for bit in range(BITS)]
    return [sum(1 << bit for bit, code in enumerate(codes) if (code & v).bit_count() % 2) for v in range(1, tables + 1)]


def linked_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs ``a < b`` of ids whose fingerprints differ in at most ``distance`` bits.

    ``prints`` has one row per distinct fingerprint, with columns ``id`` and ``fingerprint``.
    Rows meet only where a table's key is equal, and the join itself tests the bits, so nothing
    but links leaves it. A pair that meets in several tables comes from the first of them.
    """
    masks = [m - (1 << BITS if m >> BITS - 1 else 0) for m in covering_masks(distance)]
    differing = F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))
    first = F.array_position(F.array(*(differing.bitwiseAND(F.lit(m)) for m in masks)), F.lit(0).cast("long")) - 1
    keyed = prints.select(
        "id", "fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("t", "key")
    )
    return (
        keyed.alias("x")
        .join(
            keyed.alias("y"),
            (F.col("x.t") == F.col("y.t"))
            & (F.col("x.key") == F.col("y.key"))
            & (F.col("x.id") < F.col("y.id"))
            & (F.bit_count(differing) <= distance)
            & (F.col("x.t") == first),
        )
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` in hex and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id that links lead to. Equal fingerprints are one node, so a
    group of copies costs one row however large it is. Null and blank texts have fingerprint 0
    and are linked like any other. A null id is never a ``component_id`` unless all ids of the
    equal fingerprints are null. Repeated rows are repeated in the result.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = materialize(fingerprints(plain, "text", ["id"], shingle_words), "fingerprints")
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("class_id")), "fingerprint-classes")
    nodes = classes.where("class_id is not null").select(F.col("class_id").alias("id"), "fingerprint")
    found = connected_components(linked_fingerprints(nodes, distance)).toDF("class_id", "component")
    grouped = classes.join(found, "class_id", "left").select(
        "fingerprint", F.coalesce("component", "class_id").alias("component_id")
    )
    return prints.join(grouped, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
