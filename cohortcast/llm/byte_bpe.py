"""Encoding whole texts with a byte-level BPE tokenizer, and decoding them again.

A text is first split as the tokenizer splits it, and each distinct piece is encoded once. A
piece can be as long as the text (a run of letters without a space, a line of dashes). Such a
piece is encoded by tree concatenation: it is cut in halves down to short leaves, which the
tokenizer encodes in parallel, and neighbours are joined up the tree. Around each join a growing
window is encoded anew until its first and last token are those the two sides already have.
That makes the result exact: a sequence of tokens is the encoding of a text if every two
neighbours are the encoding of the text they cover.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from cohortcast.llm.rows import append_columns

#: How byte-level tokenizers split text: contractions, then words, numbers and other signs with
#: the space before them, then white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces of more characters than this are encoded in halves.
LEAF = 2048


class Pieces(dict):
    """Encodings of the pieces met so far, up to a bound; ``encode`` makes a missing one."""

    def __init__(self, encode: Callable[[str], list[int]], leaf: int):
        super().__init__()
        self.encode, self.leaf = encode, leaf

    def __missing__(self, piece: str) -> list[int]:
        ids = self.encode(piece)
        if len(piece) <= self.leaf:
            if len(self) >= 1 << 18:
                self.clear()
            self[piece] = ids
        return ids


def byte_signs() -> str:
    """The printable sign that byte-level vocabularies write for each byte value."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return "".join(chr(b if b in shown else next(others)) for b in range(256))


class ByteBpe:
    """A tokenizer from its JSON description, which must be byte-level BPE without a normalizer."""

    def __init__(self, description: str, leaf: int = LEAF):
        settings = json.loads(description)
        split = settings["pre_tokenizer"] or {}
        if settings["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("not a byte-level tokenizer without normalizer and prefix space")
        self.leaf = leaf
        self.tokenizer = Tokenizer.from_str(json.dumps(settings | {"truncation": None, "padding": None}))
        self.signs = byte_signs()
        byte_of = {sign: b for b, sign in enumerate(self.signs)}
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.bytes_of = {i: bytes(byte_of[s] for s in t) for t, i in settings["model"]["vocab"].items() if i not in self.special.values()}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.split = regex.compile(SPLIT)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pieces = Pieces(self._piece, leaf)

    def encode(self, text: str) -> list[int]:
        if not any(s in text for s in self.special):
            return list(chain.from_iterable(map(self.pieces.__getitem__, self.split.findall(text))))
        ids: list[int] = []
        for part in self.special_split.split(text):
            ids += [self.special[part]] if part in self.special else chain.from_iterable(map(self.pieces.__getitem__, self.split.findall(part)))
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")

    def _piece(self, piece: str) -> list[int]:
        return self._run(piece.encode()) if len(piece) <= self.leaf else self._long(piece)

    def _run(self, text: bytes) -> list[int]:
        """Encoding of bytes that are not split any further."""
        return [t.id for t in self.tokenizer.model.tokenize(text.decode("latin-1").translate(self.signs))]

    def _long(self, piece: str) -> list[int]:
        leaves = [piece[i : i + self.leaf] for i in range(0, len(piece), self.leaf)]
        parts = [e.ids for e in self.tokenizer.encode_batch_fast(leaves, add_special_tokens=False)]
        while len(parts) > 1:
            joined = [self._join(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = joined + parts[len(joined) * 2 :]
        return parts[0]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        reach = 4
        while True:
            a, b = left[-reach:], right[:reach]
            window = self._run(b"".join(map(self.bytes_of.__getitem__, a + b)))
            if (reach >= len(left) or window[0] == a[0]) and (reach >= len(right) or window[-1] == b[-1]):
                return left[:-reach] + window + right[reach:]
            reach *= 2


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``ids``, the tokens of each text, their number ``n_tokens``, and ``exact``,
    whether decoding them gives the text back.

    Null texts are encoded like empty ones, to no tokens. Special tokens written out in a text
    are encoded as such. Repeated rows are repeated. The tokenizer file is read once, here.
    """
    fields = T.StructType(
        [
            T.StructField("ids", T.ArrayType(T.IntegerType())),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("exact", T.BooleanType()),
        ]
    )
    description = Path(tokenizer_file).read_text()

    def start():
        bpe = ByteBpe(description)

        def step(texts):
            plain = [(t or b"").decode() for t in texts]
            ids = [bpe.encode(t) for t in plain]
            return ids, list(map(len, ids)), [bpe.decode(i) == t for i, t in zip(ids, plain)]

        return step

    return append_columns(docs, text_col, fields, start, keep)


def token_digests(docs: DataFrame, tokenizer_file: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """As ``encode_texts``, but of the tokens only their number and the SHA-256 of their ids
    (decimals with commas between them) and of the text they decode to."""
    names = ["ids_sha256", "decoded_sha256"]
    fields = T.StructType([T.StructField("n_tokens", T.LongType()), *(T.StructField(n, T.StringType()) for n in names)])
    description = Path(tokenizer_file).read_text()

    def start():
        bpe = ByteBpe(description)
        decimal = {i: str(i) for i in bpe.bytes_of}

        def one(text):
            ids = bpe.encode((text or b"").decode())
            written = ",".join(map(decimal.__getitem__, ids))
            return len(ids), hashlib.sha256(written.encode()).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()

        return lambda texts: list(zip(*map(one, texts))) or [[], [], []]

    return append_columns(docs, text_col, fields, start, keep)
