"""Byte-pair encoding as a transducer with bounded lookahead, and decoding byte by byte."""

from __future__ import annotations

import codecs
import heapq
import json
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from ratewise.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
LETTERS = frozenset(" abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
SIGNS = frozenset(".,;:!?")
SHORT = 32
ID_BITS = 32
ID_MASK = (1 << ID_BITS) - 1
NEVER = 1 << 62
# How byte-level vocabularies of this kind cut a text before merging.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space on both sides of a space, or a space at the end: there the text can't be cut before each space.
LOOSE_SPACE = regex.compile(r"\s \s|\s \Z")
# Anything but Latin, Greek, Cyrillic and common signs; libraries may know different versions of Unicode there.
OTHER_SCRIPTS = regex.compile(r"[^\x00-\u0377\u0400-\u052F\u2000-\u2064\u20A0-\u20BF]")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: itself if it can be printed, else the next one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class StandIns(dict):
    """For each character, one of the same class (letter, number, white space or other), as the tokenizer sees it."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.parts = lambda text: len(tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def __missing__(self, code: int) -> str:
        letter = chr(code)
        self[code] = found = letter if letter.isspace() or code < 0x80 else next(
            (c for c in "a1!" if self.parts(c + letter) == 1), letter)
        return found


class MergeTransducer:
    """Turns the bytes of a piece into token ids, from left to right, with the merges of a vocabulary.

    A merge can only be prevented or made possible by merges of a higher rank
    next to it.  Following these dependencies through the merge list once gives
    ``lookahead``: no byte further from the start of a token has a say in it.
    A window of a few times that length is therefore merged at a time; tokens
    whose start is at least ``lookahead`` before its end are final and leave,
    and the window moves on behind them.  Memory stays the same however long
    the piece is.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], windows: int = 4):
        letters = byte_letters()
        self.single = {letters[token]: number for token, number in vocabulary.items() if len(token) == 1 and token in letters}
        # Rank and result of each merge in one number, so that the smallest is the next to be made.
        self.joined: dict[tuple[int, int], int] = {}
        reach: dict[str, int] = {}
        for rank, (left, right) in enumerate(merges):
            whole = left + right
            self.joined[vocabulary[left], vocabulary[right]] = rank << ID_BITS | vocabulary[whole]
            needed = max(reach.get(left, len(left)), len(left) + reach.get(right, len(right)))
            reach[left] = needed
            reach[whole] = max(reach.get(whole, 0), needed)
        self.lookahead = max(reach.values(), default=1)
        self.window = windows * self.lookahead

    def merged_word(self, data: bytes) -> list[int]:
        """The ids that ``merged`` gives; looking for the best pair anew is quicker than a heap where pairs are few."""
        ids, best = [self.single[b] for b in data], self.joined.get
        ranks = [best(pair, NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (first := min(ranks)) < NEVER:
            k = ranks.index(first)
            ids[k:k + 2] = [first & ID_MASK]
            del ranks[k]
            if k:
                ranks[k - 1] = best((ids[k - 1], ids[k]), NEVER)
            if k < len(ranks):
                ranks[k] = best((ids[k], ids[k + 1]), NEVER)
        return ids

    def merged(self, data: bytes) -> list[tuple[int, int]]:
        """Start and id of each token of ``data`` on its own: the pair of the lowest rank merges first, the leftmost of equals."""
        ids, joined = [self.single[b] for b in data], self.joined
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting = [(joined[pair], k, pair) for k, pair in enumerate(zip(ids, ids[1:])) if pair in joined]
        heapq.heapify(waiting)
        while waiting:
            first, k, (left, right) = heapq.heappop(waiting)
            whole, other = first & ID_MASK, after[k]
            if ids[k] != left or other >= len(ids) or ids[other] != right:
                continue
            ids[k], ids[other] = whole, -1
            after[k] = following = after[other]
            if following < len(ids):
                before[following] = k
                if (pair := (whole, ids[following])) in joined:
                    heapq.heappush(waiting, (joined[pair], k, pair))
            if before[k] >= 0 and (pair := (ids[before[k]], whole)) in joined:
                heapq.heappush(waiting, (joined[pair], before[k], pair))
        return [(k, number) for k, number in enumerate(ids) if number >= 0]

    def tokens(self, data: bytes) -> list[int]:
        return self.merged_word(data) if len(data) <= SHORT else list(self.stream(data))

    def stream(self, data: bytes) -> Iterator[int]:
        start = 0
        while len(data) - start > self.window:
            found = self.merged(data[start:start + self.window])
            final = self.window - self.lookahead
            yield from (number for at, number in found if at <= final)
            start += next(at for at, _ in found if at > final)
        yield from (number for _, number in self.merged(data[start:]))


class TextEncoder(dict):
    """Token ids of whole texts as little-endian unsigned 32-bit numbers.

    The mapping keeps what the transducer gave for the strings between spaces
    that were seen lately, each with the space before it.  Strings of special
    tokens in a text become those tokens.
    """

    def __init__(self, path: str, limit: int = 600_000, longest: int = 64):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        self.transducer = MergeTransducer(stated["model"]["vocab"], stated["model"]["merges"])
        self.special = {t["content"]: struct.pack("<I", t["id"]) for t in stated["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.stand_ins = StandIns(Tokenizer.from_file(path))
        self.limit, self.longest = limit, longest

    def pieces(self, text: str) -> Iterator[str]:
        if not OTHER_SCRIPTS.search(text):
            return (m[0] for m in PIECE.finditer(text))
        # Contractions hold ASCII letters only, which stand for themselves, so other letters must not look like them.
        alike = text.translate(self.stand_ins)
        return (text[m.start():m.end()] for m in PIECE.finditer(alike))

    def encoded(self, text: str) -> bytes:
        """Ids of a text without special tokens, piece by piece."""
        return b"".join([self.get(piece) or self.piece(piece) for piece in self.pieces(text)])

    def piece(self, piece: str) -> bytes:
        ids = self.transducer.tokens(piece.encode("utf-8", "replace"))
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= self.longest:
            self[piece] = found
        return found

    def __missing__(self, text: str) -> bytes:
        # A space and letters are one piece, and a sign behind them the next.
        if text[1:].isalpha() and text[0] in LETTERS:
            return self.piece(text)
        if text[-1:] in SIGNS and text[1:-1].isalpha() and text[0] in LETTERS:
            found = self[text[:-1]] + self[text[-1]]
        else:
            found = self.encoded(text)
        if len(text) <= self.longest:
            self[text] = found
        return found

    def encode(self, text: str) -> bytes:
        if len(self) > self.limit:
            self.clear()
        parts = self.cut.split(text) if self.special and any(map(text.__contains__, self.special)) else [text]
        return b"".join(self.special[part] if k % 2 else self.plain(part) for k, part in enumerate(parts))

    def plain(self, text: str) -> bytes:
        if LOOSE_SPACE.search(text):
            return self.encoded(text)
        # A space before anything but white space always begins a piece.
        first, *others = text.split(" ")
        return b"".join([self[first], *[self[f" {word}"] for word in others]])


class TextDecoder:
    """Text of token ids.  Bytes of a character may come from several tokens; broken ones give a replacement character."""

    def __init__(self, path: str, step: int = 8192):
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        letters, self.step = byte_letters(), step
        self.parts = {number: bytes(letters[c] for c in token) for token, number in stated["model"]["vocab"].items()}
        self.parts |= {t["id"]: t["content"].encode() for t in stated["added_tokens"]}

    def decode(self, ids: bytes) -> str:
        state, numbers = codecs.getincrementaldecoder("utf-8")("replace"), np.frombuffer(ids, "<u4")
        texts = [state.decode(b"".join([self.parts.get(k, b"") for k in numbers[at:at + self.step].tolist()]))
                 for at in range(0, len(numbers), self.step)]
        return "".join([*texts, state.decode(b"", True)])


KNOWN: dict[tuple[type, str], object] = {}


def known(kind: type, vocabulary: str):
    """The worker's encoder or decoder, kept from one task to the next."""
    if (kind, vocabulary) not in KNOWN:
        KNOWN[kind, vocabulary] = kind(vocabulary)
    return KNOWN[kind, vocabulary]


def token_ids(text: str | Column, vocabulary: str) -> Column:
    """Ids of a whole text, 4 bytes each, little-endian.  A null text is empty and has none."""

    @F.arrow_udf("binary")
    def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = known(TextEncoder, vocabulary)
        for texts in parts:
            yield pa.array([encoder.encode(text.as_py() or "") for text in texts], pa.binary())

    return encode(text)


def token_text(ids: str | Column, vocabulary: str) -> Column:
    """Text of ids as ``token_ids`` gives them.  Null has no tokens; ids outside the vocabulary stand for nothing."""

    @F.arrow_udf("string")
    def decode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = known(TextDecoder, vocabulary)
        for rows in parts:
            yield pa.array([decoder.decode(row.as_py() or b"") for row in rows], pa.string())

    return decode(ids)


def encoded_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: number of tokens and digests of the ids and of the text.

    ``vocabulary`` is by default the byte-level one in the folder that
    TOKENIZER_DIR names.  Each row is encoded on its own, so null, empty and
    repeated rows are returned like all others.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoded = read_table(spark, root, "documents").select("doc_id", token_ids("text", vocabulary).alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(token_text("ids", vocabulary), 256).alias("decoded_sha256"))
