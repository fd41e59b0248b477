"""Packing examples into training sequences under several limits at once.

A sequence holds at most so many tokens, segments and loss-bearing tokens
(those after an example's prompt).  Each task packs the examples it reads:
it fills one sequence at a time with the waiting example whose needs have
the largest dot product with the room left, and cuts an example where
nothing fits whole.  Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.llm.encoding import as_uint32, tokenizer_text, word_encoder

END_ID = 2
#: Examples from which a task chooses the next one to place.
WAITING = 256


@dataclass(frozen=True)
class Limits:
    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096


@dataclass
class _Example:
    doc: int | None
    ids: bytes
    size: int
    prompt: int
    start: int = 0


class _Packer:
    """Packs examples as they come; ``full`` sequences are lists of (example, start, length)."""

    def __init__(self, limits: Limits):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.int64)
        self.examples: list[_Example] = []
        self.needs = np.empty((0, 2), dtype=np.int64)  # tokens and loss-bearing tokens left

    def add(self, examples: list[_Example]) -> None:
        self.examples += examples
        needs = [(e.size, e.size - e.prompt) for e in examples]
        self.needs = np.concatenate([self.needs, np.array(needs, dtype=np.int64).reshape(-1, 2)])

    def _take(self, at: int, length: int) -> tuple[_Example, int, int]:
        example = self.examples[at]
        piece = example, example.start, length
        example.start += length
        if example.start == example.size:
            self.examples[at] = self.examples[-1]
            self.examples.pop()
            self.needs[at] = self.needs[-1]
            self.needs = self.needs[:-1]
        else:
            self.needs[at] = example.size - example.start, example.size - max(example.start, example.prompt)
        return piece

    def sequence(self) -> list[tuple[_Example, int, int]]:
        """The next sequence, full unless the examples or another limit ran out."""
        room, pieces = self.limits.copy(), []
        while room[0] and room[1] and self.examples:
            tokens, loss = self.needs[:, 0], self.needs[:, 1]
            fits = (tokens <= room[0]) & (loss <= room[2])
            if room[1] == 1:  # the last segment has to fill the sequence
                fits &= tokens == room[0]
            if fits.any():
                weights = room[[0, 2]] / self.limits[[0, 2]] ** 2
                at = int(np.argmax(np.where(fits, self.needs @ weights, -1.0)))
                length = int(tokens[at])
            else:  # cut: prompt tokens need no room for loss
                most = np.minimum(np.minimum(tokens, room[0]), tokens - loss + room[2])
                at = int(np.argmax(most))
                length = int(most[at])
                if length == 0:
                    break
            piece = self._take(at, length)
            pieces.append(piece)
            example, start, _ = piece
            room -= length, 1, max(0, start + length - max(start, example.prompt))
        return pieces


def _by_powers_of_two(pieces: list[tuple[_Example, int, int]]) -> Iterator[list[tuple[_Example, int, int]]]:
    """Cut a part-filled sequence into ones whose lengths are powers of two, which need no padding."""
    left = sum(length for _, _, length in pieces)
    pieces = pieces[::-1]
    while left:
        size = room = 1 << (left.bit_length() - 1)
        out = []
        while room:
            example, start, length = pieces.pop()
            taken = min(length, room)
            out.append((example, start, taken))
            room -= taken
            if taken < length:
                pieces.append((example, start + taken, length - taken))
        left -= size
        yield out


SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_examples(
    docs: DataFrame, tokenizer_json: str, end_id: int = END_ID, limits: Limits = Limits(), prompt: str | None = None
) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences; one row per piece.

    A piece has its example's ``doc_id``, where it begins there (``start``),
    its ``length`` and ``ids`` (little-endian unsigned 32-bit integers), the
    example's ``doc_tokens`` with the end id, and its ``sequence_id`` and
    ``offset`` in that sequence.  ``prompt`` names a text column that goes
    before ``text`` and bears no loss.  Null texts are empty and keep their
    end id.  A task's last examples go to sequences whose lengths are powers
    of two, so they need no padding.  ``sequence_id`` is unique, not dense.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(tokenizer_json), _Packer(limits)
        end = np.array([end_id], dtype="<u4").tobytes()
        number = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def emit(pieces: list[tuple[_Example, int, int]]) -> None:
            nonlocal number
            offset = 0
            for e, start, length in pieces:
                rows.append((e.doc, start, length, e.ids[4 * start : 4 * (start + length)], e.size, number, offset))
                offset += length
            number += 1

        def flush() -> pa.RecordBatch:
            types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
            rows.clear()
            return pa.record_batch(columns, names=[c.split()[0] for c in SCHEMA.split(", ")])

        for batch in batches:
            for begin in range(0, batch.num_rows, WAITING):
                part = batch.slice(begin, WAITING)
                texts = [[as_uint32(ids, encoder.dtype) for ids in encoder.ids(c.to_pylist())] for c in part.columns[1:]]
                before = texts[1] if prompt else [b""] * part.num_rows
                examples = [
                    _Example(doc, head + ids + end, (len(head) + len(ids)) // 4 + 1, len(head) // 4)
                    for doc, ids, head in zip(part.column(0).to_pylist(), texts[0], before)
                ]
                packer.add(examples)
                while len(packer.examples) > WAITING:
                    emit(packer.sequence())
                if len(rows) >= 1000:
                    yield flush()
        while packer.examples:
            pieces = packer.sequence()
            full = sum(length for _, _, length in pieces) == limits.tokens
            for part in [pieces] if full or packer.examples else _by_powers_of_two(pieces):
                emit(part)
        if rows:
            yield flush()

    columns = [F.col("doc_id").cast("long"), F.col("text").cast("string")]
    columns += [F.col(prompt).cast("string").alias("prompt")] if prompt else []
    return docs.select(columns).mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of at most 4096 tokens.

    Returns the pieces' positions with ``ids_crc32``, the checksum of their
    ids, in place of the ids.  All tokens of a plain document bear loss.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack_examples(docs, tokenizer_text("word_bpe_49k.json"))
    digest = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset")
