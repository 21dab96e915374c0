"""Cutting text as a tokenizer's definition says, without calling its library for every word.

Most words need none of a tokenizer's normalisation. For words of printable characters
from Latin scripts, already composed and in lower case, the definition's own pattern gives
the same pieces as the library. All other words are left to the library.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

#: Characters before this one are composed, and no Unicode version has changed their kind.
PLAIN_END = "ɐ"
#: Words of printable ASCII characters without capitals.
SMALL_ASCII = r"\A[!-@\[-~]*\z"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _pattern(spec: dict) -> str | None:
    """The pattern that cuts pieces, if nothing but it and the mapping of bytes cuts or changes plain words."""
    normal, cut = spec["normalizer"] or {}, spec["pre_tokenizer"] or {}
    changes = [n["type"] for n in normal.get("normalizers", [normal] if normal else [])]
    steps = cut.get("pretokenizers", [])
    if set(changes) - {"NFC", "Lowercase", "Replace"} or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
        return None
    replaced = [n["pattern"] for n in normal.get("normalizers", [normal]) if n.get("type") == "Replace"]
    split, mapped = steps
    keeps_matches = split["behavior"] == "Removed" and split["invert"]
    if any(p != {"Regex": r"\s+"} for p in replaced) or not keeps_matches or mapped["use_regex"] or mapped["add_prefix_space"]:
        return None
    return split["pattern"].get("Regex")


class PieceCutter:
    def __init__(self, definition: str):
        spec = json.loads(definition)
        self._library = Tokenizer.from_str(definition)
        self._added = [t["content"].encode().lower() for t in spec["added_tokens"]]
        self._added_in = re.compile("|".join(re.escape(a.decode()) for a in self._added) or "(?!)").search
        self.ignores_case = self.cut(CAPITALS) == self.cut(CAPITALS.lower())
        pattern = _pattern(spec)
        self._find = pattern and regex.compile(f"\n|{pattern}").findall
        if pattern and self._find("a\nb") != ["a", "\n", "b"]:
            self._find = pattern = None
        if pattern:  # what stands for each character in the vocabulary
            plain = [c for c in map(chr, range(0x80, ord(PLAIN_END))) if c.isprintable() and c == c.lower()]
            self._names = {ord(c): "".join(self.cut(c)) for c in plain}

    def cut(self, text: str) -> list[str]:
        """Pieces of any text, by the library."""
        library = self._library
        text = library.normalizer.normalize_str(text) if library.normalizer else text
        return [w for w, _ in library.pre_tokenizer.pre_tokenize_str(text)] if library.pre_tokenizer else [text]

    def words(self, text: bytes) -> list[bytes]:
        """The text's words, in lower case where that encodes alike."""
        return self.in_lower_case(text).split()

    def in_lower_case(self, text: bytes) -> bytes:
        """The text with its words in lower case where that encodes alike.

        A combining mark (U+0300 to U+036F, whose first byte is CC or CD) may join the small
        letter but not the capital, so beside such marks only plain ASCII words are changed.
        """
        lower = text.lower()
        if not self.ignores_case or any(a in lower for a in self._added):
            return text
        if b"\xcc" in text or b"\xcd" in text:
            return b" ".join(word.lower() if word.isascii() else word for word in text.split())
        return lower

    def is_plain(self, word: str) -> bool:
        """Whether a word without white space can be cut here; if not, only the library can tell."""
        plain = self._find and word.isprintable() and word.lower() == word and (word.isascii() or max(word) < PLAIN_END)
        return bool(plain) and not self._added_in(word)

    def are_plain(self, words: list[str]) -> np.ndarray:
        """``is_plain`` for many words; those of small ASCII letters and signs are found in one go."""
        if not self._find or self._added_in("\n".join(words)):
            return np.fromiter(map(self.is_plain, words), bool, len(words))
        plain = pc.match_substring_regex(pa.array(words, pa.string()), SMALL_ASCII).to_numpy(zero_copy_only=False).copy()
        others = np.flatnonzero(~plain)
        plain[others] = [self.is_plain(words[i]) for i in others.tolist()]
        return plain

    def plain_pieces(self, words: list[str]) -> list[str]:
        """Pieces of plain words in a row, with a line feed between words."""
        found = self._find("\n".join(words))
        return [p if p.isascii() else p.translate(self._names) for p in found]
