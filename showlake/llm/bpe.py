"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word there is exactly one token that ends its encoding. An
automaton over the vocabulary lists the tokens that are suffixes of each prefix; the
right one is the token that stays separate from the last token of the text before it.
Following these tokens back from the end of the word gives the ids. The work is linear
in the word's length times the few tokens that end at one place, also for a "word" of
a million characters.

Nulls encode like empty text (no ids). Rows, repeated ones too, are treated alone.
"""

from __future__ import annotations

import json
import math
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from showlake.llm.pieces import PieceCutter
from showlake.llm.words import Remembered, binaries, small_slices, text_bytes

#: Added to the code of a word's last character, which the vocabulary tells from others.
WORD_END = 0x1000


class PairEncoder:
    """Encodes with the vocabulary and merge list of a tokenizer definition (JSON text)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("ignore_merges") or model.get("dropout"):
            raise ValueError("only plain byte-pair vocabularies are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"]):
            raise ValueError("added tokens must match literally")
        self._cutter = PieceCutter(definition)
        self._decoder = Tokenizer.from_str(definition).decoder
        self._suffix = model.get("end_of_word_suffix") or ""
        vocabulary = model["vocab"]
        self._rank, self._made_at, self._parts = {}, {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            token = vocabulary[left + right]
            pair = vocabulary[left], vocabulary[right]
            self._rank[pair] = rank
            self._made_at[token], self._parts[token] = rank, pair
        self._automaton = ahocorasick.Automaton()
        for token, number in vocabulary.items():
            symbols = self._symbols(token)
            self._automaton.add_word(symbols, (len(symbols), number))
        self._automaton.make_automaton()
        self._matches = self._automaton.iter("")  # set anew for each word, cheaper than a new one
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._added = added
        longest_first = sorted(added, key=len, reverse=True)
        self._added_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None
        self._apart = lru_cache(1 << 18)(self._stay_apart)
        self._chunks = Remembered(self._encode_chunk)
        self._pieces = Remembered(self._encode_piece)
        # Where white space only separates, each run of other characters is encoded once.
        cut = self._cutter.cut
        self._by_chunk = cut("a b") == cut("a") + cut("b")
        self._names = np.full(max([*vocabulary.values(), *added.values()]) + 1, None, object)
        for token, number in (vocabulary | added).items():
            self._names[number] = token

    def _symbols(self, token: str) -> str:
        if self._suffix and token.endswith(self._suffix) and token != self._suffix:
            token = token[: -len(self._suffix)]
            return token[:-1] + chr(ord(token[-1]) + WORD_END)
        return token

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether encoding the text of both tokens gives these two tokens.

        Undoes the merges next to the border from the latest to the earliest. Two tokens
        that met there must not have had a merge due before one of them was merged away;
        of equal merges, the one further left comes first.
        """
        deadline = math.inf
        while True:
            if self._rank.get((left, right), math.inf) < deadline:
                return False
            left_made, right_made = self._made_at.get(left, -1), self._made_at.get(right, -1)
            if left_made < 0 and right_made < 0:
                return True
            if left_made > right_made:
                deadline, left = left_made, self._parts[left][1]
            else:
                deadline, right = right_made + 1, self._parts[right][0]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word as the pre-tokenizer cuts it."""
        symbols = word[:-1] + chr(ord(word[-1]) + WORD_END) if self._suffix else word
        last: list[int | None] = [None] * (len(symbols) + 1)
        begin = [0] * (len(symbols) + 1)
        self._matches.set(symbols, True)
        for end, (length, token) in self._matches:
            stop, start = end + 1, end + 1 - length
            if last[stop] is None and (start == 0 or last[start] is not None and self._apart(last[start], token)):
                last[stop], begin[stop] = token, start
        ids, at = [], len(symbols)
        while at:
            if last[at] is None:
                raise ValueError(f"the vocabulary cannot spell {word!r}")
            ids.append(last[at])
            at = begin[at]
        return ids[::-1]

    def _encode_piece(self, piece: str) -> bytes:
        ids = self.encode_word(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode("utf-8")
        if self._by_chunk and self._cutter.is_plain(text):
            return b"".join(map(self._pieces.__getitem__, self._cutter.plain_pieces([text])))
        ids: list[bytes] = []
        special = self._added_pattern and self._added_pattern.search(text)
        for part in self._added_pattern.split(text) if special else [text]:
            if part in self._added:
                ids.append(struct.pack("<I", self._added[part]))
            else:
                ids += map(self._pieces.__getitem__, self._cutter.cut(part))
        return b"".join(ids)

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        data = text_bytes(text)
        if self._by_chunk:
            return b"".join(map(self._chunks.__getitem__, self._cutter.words(data)))
        return self._encode_chunk(data) if data else b""

    def decode(self, ids: bytes) -> str:
        tokens = self._names[np.frombuffer(ids, "<u4")].tolist()
        return self._decoder.decode(tokens) if self._decoder else " ".join(tokens)


@lru_cache(2)
def pair_encoder(definition: str) -> PairEncoder:
    """One encoder for each worker process, so that its remembered words last."""
    return PairEncoder(definition)


def encode(documents: DataFrame, definition: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """Add ``token_ids`` (binary, little-endian unsigned 32-bit) and ``n_tokens``.

    With ``decoded``, also ``decoded_text``, what the ids stand for. Columns of these
    names in the input are replaced; all others are kept.
    """
    new = ["token_ids", "n_tokens", *["decoded_text"] * decoded]
    kept = documents.drop(*new)
    schema = ", ".join(
        [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept.schema]
        + ["token_ids binary", "n_tokens bigint", *["decoded_text string"] * decoded]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(definition)
        for batch in small_slices(batches, text):
            ids = [encoder.encode(t) for t in batch.column(text).to_pylist()]
            columns = [*batch.columns, binaries(ids), pa.array([len(i) // 4 for i in ids], pa.int64())]
            if decoded:
                columns.append(pa.array([encoder.decode(i) for i in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *new])

    return kept.mapInArrow(run, schema)


def encoding_digests(documents: DataFrame, definition: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded text."""
    encoded = encode(documents.select("doc_id", "text"), definition, decoded=True)
    return encoded.select(
        "doc_id", "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
