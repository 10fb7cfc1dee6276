"""Exact byte-pair encoding and decoding of whole texts.

A tokenizer file names the merges. For each distinct piece of text that the
split pattern cuts out, the encoder takes the longest token that may stand
beside the one before, and goes back to a shorter one where nothing fits. Two
tokens may stand side by side exactly when no merge across their boundary would
have come first. Only one row of tokens of a text fits throughout, so a place
that led nowhere is never tried again, and the time is proportional to the
piece's length.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.words import lists

#: How byte-level tokenizers split a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same split for texts in ASCII alone, for Python's faster matcher.
ASCII_PIECES = r" ?[A-Za-z]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
#: Pieces that a task remembers before it sets them aside, as many pairs of
#: tokens, and the longest piece that is worth it: some 100 MB in all.
REMEMBERED, REMEMBERED_CHARS = 1 << 18, 48
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte:
    printable Latin-1 stands for itself, the rest follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Encodes and decodes with one byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, before = spec["model"], spec.get("pre_tokenizer") or {}
        options = [model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")]
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True) or spec.get("normalizer") or any(options):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        letters = byte_letters()
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.text_of = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            if token not in self.special:
                self.text_of[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.text_of[i] = token.encode()
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            self.rank[pair] = rank
            self.parts.setdefault(whole, (rank, *pair))
        tokens = {}
        for token, i in vocab.items():
            text = self.text_of[i]
            if token not in self.special and (len(text) == 1 or i in self.parts and self._arises(i)):
                tokens[text.decode("latin-1")] = i
        #: For every beginning of a token, the longest token that it begins with,
        #: and for every token, the next shorter one that it begins with.
        self.longest: dict[str, int] = {}
        self.shorter = [-1] * len(self.text_of)
        for text in sorted(tokens):  # a beginning comes before what it begins
            found = -1
            for end in range(1, len(text)):
                found = self.longest.setdefault(text[:end], found)
            self.longest[text], self.shorter[tokens[text]] = tokens[text], found
        self.table = pa.array(self.text_of, pa.binary())
        self.length = [len(t) for t in self.text_of]
        self.split = regex.compile(PIECES).findall
        self.split_ascii = re.compile(ASCII_PIECES, re.ASCII).findall
        self.marks = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.aside: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stood at one edge of ``token`` while it was merged
        (side 1 left, 2 right), each with the rank of the merge that ended it."""
        found, until = [], NEVER
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found
            until, token = self.parts[token][0], self.parts[token][side]

    def _first_crossing(self, left: int, right: int) -> int:
        """The rank of the earliest merge across the boundary of two tokens.
        Among equal ranks the leftmost merge comes first, so a merge across
        ties with one on its right and wins, and loses to one on its left."""
        first = NEVER
        for a, a_until in self._edge(left, 2):
            for b, b_until in self._edge(right, 1):
                rank = self.rank.get((a, b), NEVER)
                if rank < a_until and rank <= b_until:
                    first = min(first, rank)
        return first

    def _arises(self, token: int) -> bool:
        """Whether merging the token's own text gives the token."""
        rank, left, right = self.parts[token]
        return self._first_crossing(left, right) == rank

    def _fit(self, left: int, right: int) -> bool:
        """Whether two tokens may stand side by side; remembered in ``fits``."""
        if len(self.fits) >= REMEMBERED:
            self.fits.clear()
        fit = self.fits[left, right] = self._first_crossing(left, right) == NEVER
        return fit

    def piece(self, piece: str) -> bytes:
        """The packed ids of one piece."""
        text, length, fits, longest, shorter = piece.encode().decode("latin-1"), self.length, self.fits, self.longest, self.shorter
        ids, start, before, token, dead = [], 0, -1, -1, set()
        while start < len(text):
            if token < 0:
                end = start + 1
                while (longer := longest.get(text[start:end])) is not None:
                    token, end = longer, end + 1
                    if end > len(text):
                        break
            fit = start + length[token] not in dead
            if fit and before >= 0:
                fit = fits.get((before, token))
                if fit is None:
                    fit = self._fit(before, token)
            if fit:
                ids.append(token)
                start, before, token = start + length[token], token, -1
            elif (token := shorter[token]) < 0:
                dead.add(start)
                token = ids.pop()
                start, before = start - length[token], ids[-1] if ids else -1
        return array("i", ids).tobytes()

    def _pieces(self, text: str) -> bytes:
        """The packed ids of a text without special tokens."""
        pieces = (self.split_ascii if text.isascii() else self.split)(text)
        found, known = list(map(self.known.get, pieces)), self.known
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    piece = pieces[i]
                    found[i] = ids = known.get(piece) or self.aside.get(piece) or self.piece(piece)
                    if len(piece) <= REMEMBERED_CHARS:
                        if len(known) >= REMEMBERED:  # pieces in use come back from aside, others go
                            self.aside, self.known = known, {}
                            known = self.known
                        known[piece] = ids
        return b"".join(found)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; special tokens written out in it count as such."""
        packed, at = [], 0
        for mark in self.marks.finditer(text) if self.marks else ():
            packed += self._pieces(text[at:mark.start()]), np.int32(self.special[mark[0]]).tobytes()
            at = mark.end()
        return np.frombuffer(b"".join([*packed, self._pieces(text[at:])]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.text_of.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def decode_all(self, ids: list[np.ndarray]) -> pa.Array:
        """The text of each row of ids, as ``decode`` gives it."""
        _, offsets, data = self.table.take(pa.array(np.concatenate(ids))).buffers()
        ends = np.frombuffer(offsets, np.int32)[np.cumsum([0, *map(len, ids)])]
        try:
            return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), data]).cast(pa.string())
        except pa.ArrowInvalid:  # not all of it is UTF-8
            return pa.array(map(self.decode, ids), pa.string())


def tokenize(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again from the ids.

    Returns ``id_col``, ``token_ids array<int>`` and ``decoded string``, one
    row for each input row, whatever other columns there are. A null text
    counts as empty and has no ids. ``tokenizer_file`` is a byte-level BPE
    file of the tokenizers format; by default ``byte_bpe_50k.json`` in the
    folder that ``TOKENIZER_DIR`` names. The driver reads it (a few MB) and
    sends it to the tasks.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Encoder(definition.value)  # one for each task: an idle worker keeps none of it
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = [model.encode(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), lists(np.concatenate(ids), [len(x) for x in ids]), model.decode_all(ids)], ["id", "token_ids", "decoded"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, token_ids array<int>, decoded string").withColumnRenamed("id", id_col)
