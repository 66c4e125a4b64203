"""Cutting texts into the units that a byte-pair vocabulary file encodes independently.

A vocabulary file (``tokenizers`` JSON) says how a text is normalised and cut
into pre-tokens.  Both steps cost microseconds per call in the library, so
texts are first cut at white space into chunks that never influence each
other, and the library sees each distinct chunk once.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

from tokenizers import Tokenizer

# The code points that the vocabulary files' patterns call white space (\s).
WHITE = "\t-\r \x85\xa0  -     　"
_RUN = re.compile(f"[{WHITE}]{{2,}}")
_SEPARATORS = re.compile(f"[{WHITE}]+")
# str.split() also cuts at these four, which the patterns keep.
_CONTROLS = re.compile("[\x1c-\x1f]")
# Pattern of byte-level vocabularies that state none of their own.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
# The patterns' classes within Latin text, up to U+024F, as Python's re writes them.
_LATIN = {r"\s": WHITE, r"\p{L}": "A-Za-zªµºÀ-ÖØ-öø-ɏ", r"\p{N}": "0-9²³¹¼-¾"}
_BEYOND_LATIN = re.compile("[^\0-ɏ]")


def _byte_characters() -> dict[int, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: b for b in plain} | {b: 256 + k for k, b in enumerate(rest)}


_BYTES = _byte_characters()


class Splitter:
    """Chunks and pre-tokens of one vocabulary file.

    Supports the two usual kinds of byte-level vocabularies: those that keep a
    space as the start of the following word, and those whose pattern drops
    white space.  Any other file is refused.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.tokenizer = Tokenizer.from_str(vocabulary)
        pre = spec["pre_tokenizer"] or {}
        self.keeps_spaces = pre.get("type") == "ByteLevel" and pre["use_regex"] and not spec["normalizer"]
        drops = [p for p in pre.get("pretokenizers", ()) if p["type"] == "Split" and p["behavior"] == "Removed" and p["invert"]]
        if not self.keeps_spaces and not drops or pre.get("add_prefix_space"):
            raise ValueError("only byte-level vocabularies that cut texts at white space are supported")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens must match plainly in the raw text")
        longest_first = sorted(self.special, key=len, reverse=True)
        split = drops[0]["pattern"].get("Regex", "") if drops else _BYTE_LEVEL
        known = "\\" not in re.sub(r"\[(\\[spLN{}]+|[^]\\])*\]", "", split)
        for name, characters in _LATIN.items():
            split = split.replace(name, characters)
        steps = (spec["normalizer"] or {}).get("normalizers", [spec["normalizer"]] if spec["normalizer"] else [])
        kinds = {"".join(s["type"] for s in steps)}
        self._lower = kinds == {"NFCReplaceLowercase"}
        # Latin letters are composed already, so lower case is all that is left to do.
        self._latin = None if not known or kinds - {"", "NFCReplaceLowercase"} else re.compile(split)
        self._special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None

    def segments(self, text: str) -> list[str]:
        """The text cut around special strings; these stand at odd places."""
        if self._special is None or not any(s in text for s in self.special):
            return [text]
        return self._special.split(text)

    def chunks(self, segment: str) -> list[str]:
        """Pieces whose pre-tokens, put together, are those of the segment."""
        if not self.keeps_spaces:
            return _SEPARATORS.split(segment) if _CONTROLS.search(segment) else segment.split()
        out: list[str] = []
        start = 0
        for run in _RUN.finditer(segment):
            # The last character of a run belongs to what follows it.
            end = run.end() - (run.end() < len(segment))
            out += self._words(segment[start : run.start()])
            out.append(segment[run.start() : end])
            start = end
        return out + self._words(segment[start:])

    @staticmethod
    def _words(part: str) -> list[str]:
        first, *rest = part.split(" ")
        return [first, *[" " + w for w in rest]] if first else [" " + w for w in rest]

    def pretokens(self, chunk: str) -> list[str]:
        """The chunk's pre-tokens, one character for each byte.

        Latin chunks, the bulk of most corpora, take a short way that gives
        what the library gives.
        """
        if self._latin is not None and not _BEYOND_LATIN.search(chunk):
            found = self._latin.findall(chunk.lower() if self._lower else chunk)
            return [w if w.isascii() and w.isalnum() else w.encode().decode("latin-1").translate(_BYTES) for w in found]
        if self.tokenizer.normalizer:
            chunk = self.tokenizer.normalizer.normalize_str(chunk)
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(chunk)]


@lru_cache(maxsize=4)
def splitter(vocabulary: str) -> Splitter:
    """One splitter per worker process and vocabulary."""
    return Splitter(vocabulary)


def read_vocabulary(path: str) -> str:
    """Content of a vocabulary file; a few megabytes, whatever the data's size."""
    with open(path, encoding="utf-8") as f:
        return f.read()
