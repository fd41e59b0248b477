"""SentencePiece encoding by merge rounds over arrays of symbols, and decoding.

The words that are new to a task lie behind each other in one array of
symbols.  Each round looks up the rank of every neighbouring pair, takes the
best rank of each word, merges its pairs of that rank all at once and closes
the gaps.  A word leaves the array when none of its pairs can merge any more.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Distinct words a worker remembers before it starts anew: about 80 MB.
REMEMBERED_WORDS = 400_000
#: Texts encoded together.
TEXTS = 500
_UNDECODED = re.compile("[\udc80-\udcff]")
#: The rank of a pair that cannot merge.
NEVER = np.iinfo(np.int32).max


def model_bytes(name: str, folder: str | None = None) -> bytes:
    """The model file ``name``, so that tasks need no local copy; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class PieceModel:
    """The tables of a byte-pair model with byte fallback, and the merge rounds.

    Raises ``ValueError`` for models of another kind.
    """

    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        byte_ids = [i for i in ids if library.is_byte(i)]
        if len(byte_ids) != 256 or any(map(library.is_unused, ids)):
            raise ValueError("the model needs byte fallback and no unused pieces")
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        self.piece_ids = {library.id_to_piece(i): i for i in ids if i not in special}
        self.byte_ids = np.zeros(256, dtype=np.int32)
        for i in byte_ids:
            self.byte_ids[int(library.id_to_piece(i)[3:5], 16)] = i
        self.bytes = [b"" if i in special else library.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for byte, i in enumerate(self.byte_ids.tolist()):
            self.bytes[i] = bytes([byte])
        self.sizes, self.spaced = np.array([len(b) for b in self.bytes]), np.zeros(len(self.bytes), dtype=np.int64)
        self.spaced[[i for piece, i in self.piece_ids.items() if piece[0] == SPACE]] = 1
        self._rank_pairs()
        self._find_word_ends()
        self.known: dict[str, bytes] = {}

    def _rank_pairs(self) -> None:
        """For each two pieces that form a third: that piece and its rank, by the pair's key."""
        scores = {i: self.library.get_score(i) for i in self.piece_ids.values()}
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        keys, merged, self.overtaken = [], [], np.zeros(len(self.bytes), dtype=bool)
        for piece, i in self.piece_ids.items():
            for cut in range(1, len(piece)):
                left, right = self.piece_ids.get(piece[:cut]), self.piece_ids.get(piece[cut:])
                if left is not None and right is not None:
                    keys.append(left * len(self.bytes) + right)
                    merged.append(i)
                    # a longer piece may come before one that it is made of
                    for part in (left, right):
                        self.overtaken[part] |= scores[i] >= scores[part]
        by_key = np.argsort(keys)
        self.keys, self.merged = np.array(keys, dtype=np.int64)[by_key], np.array(merged, dtype=np.int64)[by_key]
        self.ranks = np.array([order[scores[i]] for i in merged], dtype=np.int32)[by_key]

    def _find_word_ends(self) -> None:
        """A pattern that cuts a text only where no piece reaches across."""
        longer = [p for p in self.piece_ids if len(p) > 1]
        if any(SPACE in p.lstrip(SPACE) for p in longer):
            self.words = re.compile("(?s).+")
            return
        line_end = "" if any("\n" in p for p in longer) else "\n"
        pattern = f"{SPACE}+[^{SPACE}{line_end}]*|[^{SPACE}{line_end}]+|\n"
        # if long gaps fill from the left with the longest piece, they are cut there
        most = max((len(p) for p in longer if not p.strip(SPACE)), default=1)
        gaps = [SPACE * n + end for n in range(2 * most, 4 * most) for end in ("", "a")]
        block, *ids = self.merge_words([SPACE * most, *gaps, *(g[most:] for g in gaps)])
        if all(whole == block + rest for whole, rest in zip(ids, ids[len(gaps) :])):
            pattern = f"{SPACE}{{{most}}}(?={SPACE}{{{most}}})|{pattern}"
        self.words = re.compile(pattern)

    def _rank(self, symbols: np.ndarray, word: np.ndarray, rank: np.ndarray, merged: np.ndarray, at: np.ndarray) -> None:
        """Look up the symbols ``at`` with their right neighbours, and note each pair's rank and result."""
        rank[at] = NEVER
        at = at[(word[at] == word[at + 1]) & (symbols[at] >= 0) & (symbols[at + 1] >= 0)]
        key = symbols[at] * len(self.bytes) + symbols[at + 1]
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = self.keys[place] == key
        at, place = at[found], place[found]
        rank[at], merged[at] = self.ranks[place], self.merged[place]

    def merge_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit integers."""
        text = "".join(words)
        distinct, at = np.unique(np.frombuffer(text.encode("utf-32-le"), dtype="<u4"), return_inverse=True)
        # characters without a piece are kept as negative numbers until their bytes are written
        symbols = np.array([self.piece_ids.get(chr(c), -c - 1) for c in distinct.tolist()], dtype=np.int64)[at]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank, merged = np.full(len(symbols), NEVER, dtype=np.int32), np.zeros(len(symbols), dtype=np.int64)
        self._rank(symbols, word, rank, merged, np.arange(len(symbols) - 1))
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            left = best < NEVER
            done.append((word[~left], symbols[~left]))
            hits = np.flatnonzero(left & (rank == best))
            # of pairs that overlap, the first, third and so on merge
            run = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
            place = np.arange(len(hits)) - np.repeat(run, np.diff(run, append=len(hits)))
            hits = hits[place % 2 == 0]
            # where the result may merge on before the next pair does, only the first pair merges
            first = np.diff(word[hits], prepend=-1) != 0
            wait = np.zeros(len(words), dtype=bool)
            wait[word[hits[self.overtaken[merged[hits]]]]] = True
            hits = hits[first | ~wait[word[hits]]]
            symbols[hits] = merged[hits]
            left[hits + 1] = False
            moved = np.cumsum(left)[hits] - 1
            symbols, word, rank, merged = symbols[left], word[left], rank[left], merged[left]
            changed = np.concatenate([moved, moved - 1])
            rank[moved] = NEVER
            self._rank(symbols, word, rank, merged, changed[(changed >= 0) & (changed < len(symbols) - 1)])
        if not done:
            return []
        word, symbols = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(word, kind="stable")
        return self._write(word[order], symbols[order], len(words))

    def _write(self, word: np.ndarray, symbols: np.ndarray, count: int) -> list[bytes]:
        """Cut symbols into words, with the bytes of characters that have no piece."""
        missing = np.flatnonzero(symbols < 0)
        if len(missing):
            distinct, at = np.unique(symbols[missing], return_inverse=True)
            spelled = [self.byte_ids[list(chr(-c - 1).encode())] for c in distinct.tolist()]
            repeats = np.ones(len(symbols), dtype=np.int64)
            repeats[missing] = np.array([len(s) for s in spelled])[at]
            spots = np.repeat(symbols < 0, repeats)
            symbols, word = np.repeat(symbols, repeats), np.repeat(word, repeats)
            symbols[spots] = np.concatenate([spelled[i] for i in at.tolist()])
        bounds = (4 * np.searchsorted(word, np.arange(count + 1))).tolist()
        data = symbols.astype("<i4").tobytes()
        return [data[a:b] for a, b in zip(bounds, bounds[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty.  Each distinct word is merged once."""
        words = [self.words.findall(self.library.normalize(t).replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list(set().union(*words).difference(self.known))
        self.known.update(zip(new, self.merge_words(new)))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of ``ids``, each from one bound to the next, without the space put before every text.

        Each undecodable byte becomes U+FFFD.
        """
        data = b"".join(map(self.bytes.__getitem__, ids.tolist()))
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])[bounds]
        filled = bounds[:-1] < bounds[1:]
        ends, starts = ends[1:], ends[:-1].copy()
        starts[filled] += self.spaced[ids[bounds[:-1][filled]]]
        texts = [data[a:b].decode("utf-8", "surrogateescape") for a, b in zip(starts.tolist(), ends.tolist())]
        return [t if t.isascii() else _UNDECODED.sub("\ufffd", t) for t in texts]


@lru_cache(maxsize=1)
def piece_model(model: bytes) -> PieceModel:
    """The worker's tables for this model; tasks that follow each other share them."""
    return PieceModel(model)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode ``docs`` (doc_id, text): ``doc_id, ids``, without begin or end ids.

    Null and empty texts have no ids.  Repeated rows are encoded each, and
    other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS):
                rows = batch.slice(begin, TEXTS)
                ids = pieces.encode(rows.column(1).to_pylist())
                bounds = np.cumsum([0] + [len(i) // 4 for i in ids]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
                yield pa.record_batch([rows.column(0), lists], names=["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to ``encoded`` (doc_id, ids); null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS):
                rows = batch.slice(begin, TEXTS)
                lists = rows.column(1).fill_null([])
                bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
                texts = pieces.decode(lists.flatten().to_numpy(), bounds)
                yield pa.record_batch([*rows.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again, as digests.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``; the first digest
    is that of the decimal ids with commas between them.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = model_bytes("piece_bpe_32k.model")
    decoded = decode_texts(encode_texts(docs, model), model)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    digests = F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), *digests)
