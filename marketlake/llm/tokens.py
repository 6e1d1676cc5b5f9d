"""Token ids of whole texts, for use inside Spark tasks.

Tokenizers that drop white space and never join words across it give the same ids word by word. For those,
ids are kept per word in a bounded table, as most words of a corpus recur; others encode each text at once.

Spark reuses its Python processes, so the table serves the next task too. A process that has encoded nothing for
a few seconds gives the memory back, since its next task may be of another kind.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack
from threading import Timer

from tokenizers import Tokenizer

END_ID = 1
ID_BYTES = 4
MOST_WORDS = 1_000_000
LONGEST_STORED = 64
IDLE_SECONDS = 5
ENDINGS = b".,;:!?#$%&*"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _pack(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class TokenEncoder(dict):
    """Turns texts into little-endian unsigned 32-bit ids, without special tokens. Its entries are the words met so far."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        parts = (b"ab,", b"cd", b"AB", b",", b"cd")
        self.by_word = self._ids(b" ab,\ncd ") == b"".join(map(self._ids, parts[:2])) == b"".join(map(self._ids, parts[2:]))
        steps = self.tokenizer.normalizer and self.tokenizer.pre_tokenizer and not self.tokenizer.post_processor
        self.by_word = bool(steps) and self.by_word and all(self._merged(word) == self._ids(word) for word in (b"abcd", "éa1".encode()))

    def _ids(self, text: bytes) -> bytes:
        return _pack(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids)

    def _merged(self, word: bytes) -> bytes:
        """The ids of a word by the tokenizer's steps, without what a whole encoding holds besides. No step changes or divides small ASCII letters."""
        units = [word.decode()]
        if not word.isalpha():
            units = [unit for unit, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(units[0]))]
        return _pack([token.id for unit in units for token in self.tokenizer.model.tokenize(unit)])

    def __missing__(self, word: bytes) -> bytes:
        """Find the ids of a new lower-case word. A stem and the marks after it are encoded apart, as they recur more."""
        stem = word.rstrip(ENDINGS)
        last = stem[-1:]
        if len(stem) < len(word) and (last.isalnum() or (last >= b"\x80" and stem.decode()[-1].isalnum())):
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = self._merged(word)
        if len(word) <= LONGEST_STORED:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; null counts as empty. Texts that may hold special tokens are encoded as they are."""
        for text in texts:
            packed = (text or "").encode()
            if self.by_word and b"<|" not in packed:
                yield b"".join(map(self.__getitem__, packed.lower().split()))
            else:
                yield self._ids(packed)

    def encode(self, text: str | None) -> bytes:
        return next(self.encode_all([text]))


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """This process's encoder for a tokenizer file."""
    return TokenEncoder(path)


release: Timer | None = None


def document_ids(texts: Iterable[str | None], path: str) -> Iterator[bytes]:
    """Ids of whole documents, each with the end id after them; null counts as empty."""
    global release
    if release is not None:
        release.cancel()
    end = END_ID.to_bytes(ID_BYTES, "little")
    try:
        for ids in encoder(path).encode_all(texts):
            yield ids + end
    finally:
        release = Timer(IDLE_SECONDS, encoder.cache_clear)
        release.daemon = True
        release.start()
