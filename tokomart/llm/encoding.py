"""Encoding whole texts with a tokenizer file, one space-separated word at a time.

The vocabularies used here never build a token across the gap before a word,
so a text's ids are its words' ids put together.  Each worker keeps the ids
of the words it has met, which makes encoding several times faster than
passing whole texts to the tokenizer.
"""

from __future__ import annotations

import os
import re
import string
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

#: Words a worker remembers; later ones are encoded once for every 256 texts.
REMEMBERED_WORDS = 300_000

#: Before a word's own space, and around a single line break between words.
WORD_START = r"(?= \S)|(?<=\S)(?=\n\S)|(?<=\S\n)(?=\S)"
_WORD_START = re.compile(WORD_START)


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` as text, so that tasks need no local copy of it.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Gives texts' ids as bytes of unsigned 16- or 32-bit integers (``dtype``).

    Words new to a batch are encoded together.  Plain Latin-1 words skip the
    tokenizer's normalizer and splitter and go straight to its model; anything
    else, such as digits, other scripts or special tokens, takes the full path.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2") if self.tokenizer.get_vocab_size() <= 1 << 16 else np.dtype("<u4")
        self.lowers = "lowercase" in str(self.tokenizer.normalizer).lower()
        self.keeps_space = self._encode("a b") != self._encode("a") + self._encode("b")
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        # the printable stand-ins that byte-level vocabularies use for raw bytes
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in printable]
        self.stand_ins = {b: 256 + i for i, b in enumerate(hidden)}
        # a word's ids begin with the stand-in of its space, or end with a marked piece
        space, marks = chr(self.stand_ins[32]), np.zeros(1 << 17, dtype=bool)
        for piece, i in self.tokenizer.get_vocab().items():
            marks[i] = piece.startswith(space) if self.keeps_space else piece.endswith("</w>")
        self.marks = marks
        self.known: dict[str, bytes] = {"": b""}
        self.table: pa.Table | None = None

    def _encode(self, piece: str) -> bytes:
        ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return np.array(ids, dtype=self.dtype).tobytes()

    def _learn_plain(self, words: list[str]) -> None:
        if not words:
            return
        joined = "\n".join(words)
        symbols = (joined.lower() if self.lowers else joined).encode().decode("latin-1")
        symbols = symbols.translate({k: v for k, v in self.stand_ins.items() if k != 10})
        ids = np.array(self.model.encode_batch_fast([symbols], add_special_tokens=False)[0].ids, dtype=self.dtype)
        at = np.flatnonzero(self.marks[ids])
        bounds = np.append(at, len(ids)) if self.keeps_space else np.append(0, at + 1)
        assert len(bounds) == len(words) + 1, "the tokenizer does not mark its words"
        data, bounds = ids.tobytes(), (bounds * self.dtype.itemsize).tolist()
        self.known.update(zip(words, map(data.__getitem__, map(slice, bounds, bounds[1:]))))

    def _learn(self, pieces: set[str]) -> None:
        plain, ended = set(), []
        for piece in pieces:
            core = piece.rstrip(string.punctuation)
            if self.keeps_space and core[:1] != " ":
                letters = ""
            else:
                letters = core[1:] if self.keeps_space else core
            if letters.isalpha() and max(letters) <= "ÿ":
                if core not in self.known:
                    plain.add(core)
                if len(core) < len(piece):
                    ended.append((piece, core))
            else:
                self.known[piece] = self._encode(piece)
        self._learn_plain(list(plain))
        for piece, core in ended:
            tail = piece[len(core) :]
            if tail not in self.known:
                self.known[tail] = self._encode(tail)
            self.known[piece] = self.known[core] + self.known[tail]

    def words(self, words: list[str]) -> list[bytes]:
        """The ids of single words, each encoded once."""
        self._learn(set(words).difference(self.known))
        return list(map(self.known.__getitem__, words))

    def remember(self, table: pa.Table) -> None:
        """Take over the ids of a table of words; once for each table."""
        if self.table is not table:
            self.table = table
            self.known.update(zip(table.column(0).to_pylist(), table.column(1).to_pylist()))

    def _pieces(self, text: str | None) -> list[str]:
        """Cuts a text where no token can reach across."""
        if not text:
            return []
        if self.keeps_space:
            return _WORD_START.split(text)
        text = text.replace("\n", " ")
        if self.lowers and "<|" not in text:
            try:  # in Latin-1, every library agrees on lower case
                text = text.encode("latin-1").decode("latin-1").lower()
            except UnicodeEncodeError:
                pass
        return text.split(" ")

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        out = []
        for start in range(0, len(texts), 256):
            pieces = list(map(self._pieces, texts[start : start + 256]))
            before = len(self.known)
            self._learn(set().union(*pieces).difference(self.known))
            out += [b"".join(map(self.known.__getitem__, p)) for p in pieces]
            if len(self.known) > REMEMBERED_WORDS:
                for piece in list(islice(reversed(self.known), len(self.known) - before)):
                    del self.known[piece]
        return out


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder for this tokenizer; tasks that follow each other share it."""
    return WordEncoder(tokenizer_json)


def as_uint32(ids: bytes, dtype: np.dtype) -> bytes:
    """The same ids as little-endian unsigned 32-bit integers."""
    return np.frombuffer(ids, dtype=dtype).astype("<u4").tobytes()
