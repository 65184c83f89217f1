"""Subword vocabularies on the tokenizers library, with a memo of whole words.

Prose repeats its words, so each worker encodes a word once and then looks it
up.  The memo is emptied when it is full, and long words never enter it; that
costs time, never a result.
"""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, models

MEMO_WORDS = 300_000
MEMO_LENGTH = 40

BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes that print stand for themselves; the others take the characters
    from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


BYTE_CHARACTERS = _byte_characters()
CHARACTER_BYTES = {character: byte for byte, character in enumerate(BYTE_CHARACTERS)}
_TO_CHARACTERS = dict(enumerate(BYTE_CHARACTERS))


def as_byte_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_CHARACTERS)


def as_bytes(characters: str) -> bytes:
    """Reverse of :func:`as_byte_characters`."""
    return bytes(map(CHARACTER_BYTES.__getitem__, characters))


class ByteLevelEncoder:
    """Byte-level BPE from a file of ranks (base64 token, rank).

    A pair merges whenever its bytes form a token, lowest rank first, so every
    way to cut a token in two tokens becomes a merge at that token's place.
    """

    def __init__(self, rank_file: bytes, pattern: str = BYTE_LEVEL_PATTERN):
        ranks = {}
        for line in rank_file.split(b"\n"):
            if line.strip():
                token, rank = line.split()
                ranks[base64.b64decode(token)] = int(rank)
        merges = [
            (as_byte_characters(token[:cut]), as_byte_characters(token[cut:]))
            for token in sorted(ranks, key=ranks.__getitem__)
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        vocabulary = {as_byte_characters(token): rank for token, rank in ranks.items()}
        self._model = models.BPE(vocabulary, merges, ignore_merges=True, cache_capacity=0)
        self._pieces = regex.compile(pattern).findall
        self._memo: dict[str, list[int]] = {}
        self.token_bytes = {rank: token for token, rank in ranks.items()}

    def tokens(self, text: str) -> list[tuple[int, int, int]]:
        """(id, start, end) per token, in bytes of the text's UTF-8 form."""
        found, base = [], 0
        for piece in self._pieces(text):
            mapped = as_byte_characters(piece.encode())
            for token in self._model.tokenize(mapped):
                # A token's own length: the library counts offsets in bytes of
                # the mapped text, where some characters take two.
                size = len(token.value)
                found.append((token.id, base, base + size))
                base += size
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, each match of the pattern encoded separately."""
        memo, ids = self._memo, []
        for piece in self._pieces(text):
            known = memo.get(piece)
            if known is None:
                tokens = self._model.tokenize(as_byte_characters(piece.encode()))
                known = [token.id for token in tokens]
                if len(piece) <= MEMO_LENGTH:
                    if len(memo) >= MEMO_WORDS:
                        memo.clear()
                    memo[piece] = known
            ids += known
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the tokens; characters split over tokens come out whole."""
        return b"".join(map(self.token_bytes.__getitem__, ids))


# Words of ASCII characters but the apostrophe, and of letters up to U+00FF.
_PLAIN_WORD = re.compile(r"[!-&(-~À-ÖØ-öø-ÿ]*")
_PLAIN_RUNS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^0-9a-zß-öø-ÿ]+")


class WordEncoder:
    """A tokenizers file whose tokens end with words and which drops white space."""

    def __init__(self, tokenizer_file: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._runs: dict[str, list[int]] = {}
        self._forget()
        self.vocabulary_size = self._tokenizer.get_vocab_size()

    def _forget(self) -> None:
        # Each known word has a slot; its ids stand between two ends.
        self._slots: dict[str, int] = {}
        self._ids, self._ends = array("i"), array("q", [0])

    def _learn(self, word: str) -> int:
        self._ids.extend(self._encode_word(word))
        self._ends.append(len(self._ids))
        slot = self._slots[word] = len(self._ends) - 2
        return slot

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts one after another, without special tokens, and the count of each text.

        Each distinct word of the texts is looked up once; null counts as empty.
        """
        if len(self._slots) >= 2 * MEMO_WORDS:
            self._forget()
        lists = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = [-1 if slot is None else slot for slot in map(self._slots.get, distinct)]
        slots = np.array(
            [self._learn(word) if slot < 0 else slot for word, slot in zip(distinct, known)], dtype=np.int64
        )[words.indices.to_numpy()]
        ids, ends = np.array(self._ids), np.array(self._ends)
        sizes = ends[slots + 1] - ends[slots]
        done = np.concatenate([[0], np.cumsum(sizes)])
        place = np.repeat(ends[slots] - done[:-1], sizes) + np.arange(done[-1])
        return ids[place], np.diff(done[lists.offsets.to_numpy()])

    def _encode_word(self, word: str) -> list[int]:
        if word.isascii() and (known := self._runs.get(word.lower())):
            return known
        if not _PLAIN_WORD.fullmatch(word):
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        # Letters up to U+00FF have one lower-case form and are already
        # composed, so the model can be asked directly for each run.
        ids: list[int] = []
        for run in _PLAIN_RUNS.findall(word.lower()):
            known = self._runs.get(run)
            if known is None:
                if len(self._runs) >= MEMO_WORDS:
                    self._runs.clear()
                tokens = self._model.tokenize(as_byte_characters(run.encode()))
                known = self._runs[run] = [token.id for token in tokens]
            ids += known
        return ids


@lru_cache(maxsize=2)
def byte_level_encoder(rank_file: bytes) -> ByteLevelEncoder:
    """One encoder per worker process and vocabulary, memo included."""
    return ByteLevelEncoder(rank_file)


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: bytes) -> WordEncoder:
    """One encoder per worker process and vocabulary, memo included."""
    return WordEncoder(tokenizer_file)


def read_vocabulary(path: str) -> bytes:
    """A vocabulary file (a few MB at most), read once on the driver and broadcast."""
    with open(path, "rb") as source:
        return source.read()
