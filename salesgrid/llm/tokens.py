"""Token ids of whole texts, word by word.

Encoding a text with a word-based tokenizer never joins characters across white
space, so its ids are those of its words in turn.  Words repeat far more often
than texts, and remembering them makes encoding several times as fast.
"""

from __future__ import annotations

import os
import struct
import unicodedata

from tokenizers import Tokenizer


def default_tokenizer() -> str:
    """The word-based vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Byte-level vocabularies write printable Latin-1 bytes as themselves and the
# others, in order, as the characters from U+0100.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LEVEL = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(0x100, 0x200)))


def _letters(word: bytes) -> str | None:
    """A word of Latin letters alone as the vocabulary writes it, else None."""
    if word.isalpha():  # ASCII
        return word.lower().decode()
    text = unicodedata.normalize("NFC", word.decode()).lower()
    if text.isalpha() and max(text) < "\u0250":
        return text.encode().decode("latin-1").translate(BYTE_LEVEL)
    return None


def _packed(tokens: list) -> bytes:
    return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])


class TokenBytes(dict):
    """The ids of a word as little-endian 32-bit numbers, remembered for a
    bounded number of words.  For byte-level tokenizers that write lower case and
    drop white space."""

    _shared: dict[str, TokenBytes] = {}

    def __init__(self, path: str, limit: int = 600_000):
        super().__init__()
        self.limit = limit
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.normalizer, self.pre_tokenizer = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special_bytes = [s.encode() for s in self.special]

    @classmethod
    def shared(cls, path: str) -> TokenBytes:
        """One instance for each path in a Python worker, kept between tasks."""
        if path not in cls._shared:
            cls._shared[path] = cls(path)
        return cls._shared[path]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        stem = word.rstrip(b".,")
        if stem and len(word) - len(stem) == 1:
            letters = _letters(stem)
            value = self[stem] + self[word[-1:]] if letters else self._encode(word.decode())
        else:
            letters = _letters(word)
            value = _packed(self.model.tokenize(letters)) if letters else self._encode(word.decode())
        self[word] = value
        return value

    def _encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        parts = self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(text))
        return b"".join(_packed(self.model.tokenize(part)) for part, _ in parts)

    def of(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text.  ``bytes.split`` separates at ASCII white
        space; any other stays inside a word, where the tokenizer drops it."""
        if not any(s in text for s in self.special_bytes):
            text = text.lower()  # the tokenizer does so too; fewer words to remember
        return b"".join(map(self.__getitem__, text.split()))
