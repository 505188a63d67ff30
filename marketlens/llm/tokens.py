"""Token ids of texts by a byte-level BPE vocabulary file.

Encoding a word costs far more than looking it up, and a word after a single
space always encodes alike.  Texts are therefore cut before such spaces, and
each worker remembers the ids of the words it has met, up to a bound.
"""

from __future__ import annotations

import json
import re
from array import array

import tiktoken

CACHED_WORDS = 400_000

# The split pattern of byte-level BPE vocabularies of this family.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_GAP = re.compile(r"\s\s")


def load_encoding(path: str) -> tiktoken.Encoding:
    """Reads a byte-level BPE tokenizer file (JSON) as an encoder.

    Special tokens are left out, so their names in a text are ordinary text.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"] for t in spec["added_tokens"]}
    # Vocabulary strings write each byte as a character: printable ones as themselves, the rest from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    ranks = {bytes(byte[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class Encoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids; holds the ids of words met before."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self._encode = load_encoding(path).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self._encode(word)).tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if "\0" in text or _GAP.search(text):  # runs of white space are split by what follows them
            return array("I", self._encode(text)).tobytes()
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))
