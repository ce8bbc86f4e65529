"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

Byte-level BPE encodes each word of a text on its own, so a worker keeps the ids
of the words it has met. Texts are cut at single spaces, which such a tokenizer
never spans; the few texts with runs of white space that a cut could change go
through word by word as a whole. Other kinds of tokenizer encode whole texts.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterable

import numpy as np
import regex
from tokenizers import Tokenizer

# The public word pattern of byte-level BPE.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")
# A space between white space, or after it at the end: cutting there changes the words.
UNSAFE = re.compile(r" (?<=\s )(?=\s|\Z)")
# Control characters and marks that regular-expression libraries class differently.
UNUSUAL = re.compile("[\x1c-\x1f\x85᠎​]")


def default_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_characters() -> dict[int, str]:
    """Byte-level BPE's printable stand-in for each byte: itself, or from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Known(dict):
    """A bounded memo: ``make`` fills what is missing; a full one starts afresh."""

    def __init__(self, make, most: int):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[key] = value
        return value


class Encoder:
    """Encodes texts with one tokenizer, just as its own ``encode`` does, which reads a
    special token's name in a text as that token."""

    def __init__(self, path: str, remembered: int = 700_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self._added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        splitter = parts.get("pre_tokenizer") or {}
        self.by_word = (parts["model"]["type"] == "BPE" and not parts.get("normalizer")
                        and splitter.get("type") == "ByteLevel"
                        and not splitter.get("add_prefix_space")
                        and splitter.get("use_regex", True))
        self._stand_ins = str.maketrans({chr(b): c for b, c in _byte_characters().items()})
        self._words = _Known(self._encode_word, remembered)
        self._pieces = _Known(self._encode_piece, remembered)

    def _encode_word(self, word: str) -> bytes:
        shown = word.encode().decode("latin-1").translate(self._stand_ins)
        found = [token.id for token in self.tokenizer.model.tokenize(shown)]
        return np.array(found, dtype="<u4").tobytes()

    def _encode_piece(self, piece) -> bytes:
        text = piece[0] if isinstance(piece, tuple) else " " + piece
        return b"".join([self._words[word] for word in WORDS.findall(text)])

    def encode(self, text: str) -> np.ndarray:
        """The ids of one whole text, as unsigned 32-bit integers."""
        if (not self.by_word or UNUSUAL.search(text)
                or any(name in text for name in self._added)):
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(found, dtype="<u4")
        if UNSAFE.search(text):
            return np.frombuffer(b"".join([self._words[w] for w in WORDS.findall(text)]), "<u4")
        pieces = text.split(" ")
        first = self._encode_piece((pieces[0],))
        pieces[0] = None
        rest = map(self._pieces.__getitem__, pieces[1:])
        return np.frombuffer(first + b"".join(rest), dtype="<u4")

    def documents(self, texts: Iterable[str], end_id: int) -> list[np.ndarray]:
        """Each text's ids with ``end_id`` after them."""
        end = np.array([end_id], dtype="<u4")
        return [np.concatenate([self.encode(text), end]) for text in texts]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This worker's encoder of a tokenizer file; later tasks reuse it."""
    return Encoder(path)
