"""Token ids of whole texts, with the ids of each word kept for the next time."""

from __future__ import annotations

import os
import re
import struct

from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"


def vocabulary_path(folder: str | None = None) -> str:
    """File of the word-level vocabulary in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokens(dict):
    """Encodes texts with a tokenizer whose tokens never span white space.

    Each piece between spaces or line ends then has the same ids wherever it
    stands, so the mapping holds the ids of pieces seen lately, as little-endian
    unsigned 32-bit numbers.  A full stop or comma behind letters is a token of
    its own.  Strings of special tokens in a text become those tokens.
    """

    def __init__(self, path: str, limit: int = 800_000):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        special = {token.content: packed([number]) for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = special
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        self.tokenizer.encode_special_tokens = True
        self.word = self.tokenizer.model.tokenize
        # How the vocabulary spells each Latin letter beyond ASCII, whatever stands beside it.
        self.letters = {k: self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(k))[0][0]
                        for k in range(0x80, 0x250) if chr(k).isalpha()}
        self.limit = limit

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha() and (piece.isascii() or max(piece) < "\u0250"):
            # Latin letters alone are one word, whose lower case is all that normalising changes.
            word = piece.lower()
            found = packed([t.id for t in self.word(word if word.isascii() else word.translate(self.letters))])
        elif piece[-1] in ".," and piece[:-1].isalpha():
            found = self[piece[:-1]] + self[piece[-1]]
        else:
            found = packed(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        self[piece] = found
        return found

    def encode(self, text: str | None) -> bytes:
        if len(self) > self.limit:
            self.clear()
            self[""] = b""
        text = text or ""
        if any(map(text.__contains__, self.special)):
            return b"".join([self.special[part] if k % 2 else self.encode(part) for k, part in enumerate(self.cut.split(text))])
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
