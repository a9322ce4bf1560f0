"""Token ids of whole texts from a public tokenizer file.

Most running text repeats its words. Where a tokenizer drops white space, the ids of a text
are those of its words one after the other, so a worker process remembers the words it has
encoded and gives only new ones to the tokenizer. For any other tokenizer whole texts are encoded.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import islice

import numpy as np

#: Words a process remembers, about 200 bytes each; beyond that the later half, mostly rare words, is forgotten.
MEMORY = 500_000
_PUNCTUATION = bytes(c for c in range(0x21, 0x7F) if not chr(c).isalnum())


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """The encoder of a tokenizer file, kept by the process for its later tasks."""
    return TokenIds(path)


class _Words(dict[bytes, bytes]):
    """Ids of words; a word that is new is encoded when it is first asked for."""

    def __init__(self, tool: TokenIds) -> None:
        self.tool = tool

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_PUNCTUATION)
        if len(stem) < len(word) and stem[-1:].isalnum():
            # punctuation after a plain letter or digit is always a piece of its own
            ids = self[stem] + self[word[len(stem) :]]
        elif self.tool.plain and word.isalpha():  # bytes: letters a to z only
            ids = self.tool.piece(word.decode())
        else:
            ids = self.tool.whole(word.decode())
        self[word] = ids
        return ids


class TokenIds:
    """Texts to ids, as little-endian unsigned 32-bit numbers, without special tokens around them."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tool = Tokenizer.from_file(path)
        self.tool.no_truncation()
        self.tool.no_padding()
        self.model = self.tool.model
        self.marks = [str(t).lower().encode() for t in self.tool.get_added_tokens_decoder().values()]
        probe = "unbelievably"
        # whether white space only parts words, and whether a word of plain letters is one piece for the model
        self.by_word = self.whole("a b") == self.whole("a") + self.whole("b") == self.whole(" A  b\n")
        self.plain = self.by_word and self.piece(probe) == self.whole(probe)
        self.memory = _Words(self)

    def whole(self, text: str) -> bytes:
        return np.array(self.tool.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def piece(self, word: str) -> bytes:
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(word)])

    def __call__(self, text: bytes) -> bytes:
        lower = text.lower()
        if not self.by_word or any(m in lower for m in self.marks):  # an added token may span words
            return self.whole(text.decode())
        if len(self.memory) > MEMORY:
            kept = list(islice(self.memory.items(), MEMORY // 2))
            self.memory.clear()
            self.memory.update(kept)
        memory = self.memory
        return b"".join([memory[w] for w in lower.split()])
