"""Public tokenizers behind one small interface: token bytes by id, and ids of a text."""

from __future__ import annotations

import base64
import re
from functools import cached_property, lru_cache

import numpy as np
import sentencepiece
import tiktoken

BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The split pattern can't cross white space of about a million characters, so shorter runs are cut out already.
_LONG_BLANK = re.compile("[\t-\r \x85\xa0  -     　]{100000,}")


class BytePairTokenizer:
    """Byte-level BPE from the content of a rank file. Strings in ``special`` have ids of their own."""

    def __init__(self, ranks: bytes, special: dict[str, int]):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = sorted(ranks, key=ranks.get)
        self.special = tuple(special)
        self.encoding = tiktoken.Encoding("bytes", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        ranks = {token: i for i, token in enumerate(self.tokens)}
        return tiktoken.Encoding("unsplit", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        parts, start = [], 0
        for run in _LONG_BLANK.finditer(text) if len(text) >= 100_000 else ():
            # The last white space before a word belongs to what follows.
            end = run.end()
            if end < len(text) and not (self.special and text.startswith(self.special, end)):
                end -= 1
            parts += [self._encode(text[start : run.start()]), self.unsplit.encode_to_numpy(text[run.start() : end])]
            start = end
        return np.concatenate([*parts, self._encode(text[start:])]) if parts else self._encode(text)

    def _encode(self, text: str) -> np.ndarray:
        if not self.special:  # an empty list of special tokens would be searched for at every character
            return np.array(self.encoding.encode_ordinary(text), np.uint32)
        return self.encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())

    def decode(self, ids: np.ndarray) -> bytes:
        return self.encoding.decode_bytes(ids.tolist())


class PieceTokenizer:
    """A sentencepiece model, which puts a space before the text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = range(self.model.get_piece_size())
        self.tokens = [
            bytes([int(self.model.id_to_piece(i)[1:-1], 16)])
            if self.model.is_byte(i)
            else self.model.id_to_piece(i).replace("▁", " ").encode()
            for i in pieces
        ]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def byte_pair(ranks: bytes, special: tuple[tuple[str, int], ...] = ()) -> BytePairTokenizer:
    """The tokenizer, built once in every worker process."""
    return BytePairTokenizer(ranks, dict(special))


@lru_cache(maxsize=1)
def pieces(model: bytes) -> PieceTokenizer:
    return PieceTokenizer(model)
