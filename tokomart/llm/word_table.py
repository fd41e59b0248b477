"""Byte-level BPE through a table of distinct words, and back through a table of pieces.

Spark splits the texts and counts their words.  Each word of the table is
encoded once, and texts take their words' ids from it by position.  The table
holds the most frequent words up to a fixed number, so that it can be sent to
every task; the rare rest is encoded where it occurs.  Decoding looks up the
bytes of each id.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.llm.encoding import WORD_START, as_uint32, tokenizer_text, word_encoder
from tokomart.session import run_folder

#: Most words in the table, and the longest word it takes: at most 30 MB.
TABLE_WORDS = 300_000
LONGEST_WORD = 40


def frequent_words(docs: DataFrame, most: int = TABLE_WORDS) -> DataFrame:
    """The distinct words of ``docs.text`` from the most frequent down, at most ``most``.

    Words as frequent as the first that does not fit are left out too, so
    that the table does not depend on how ties fall.
    """
    spark = docs.sparkSession
    words = docs.select(F.explode(F.split("text", WORD_START)).alias("word"))
    words = words.where(F.length("word").between(1, LONGEST_WORD))
    counted = words.groupBy("word").agg(F.count("*").alias("n")).where("n > 1")
    folder = run_folder(spark, "word_counts")
    counted.write.parquet(folder)
    counted = spark.read.parquet(folder)
    # a histogram over steps of an eighth of a power of two: a few hundred rows
    step = F.floor(8 * F.log2("n"))
    sizes = sorted(counted.groupBy(step.alias("step")).count().collect(), reverse=True)
    total, least = 0, 0
    for at, size in sizes:
        total += size
        if total > most:
            least = at + 1
            break
    return counted.where(step >= least).select("word")


def encode_words(words: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode each row's ``word`` once: ``word, ids``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        for batch in batches:
            ids = encoder.words(batch.column(0).to_pylist())
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], names=["word", "ids"])

    return words.select("word").mapInArrow(encode, "word string, ids binary")


def encode_texts(docs: DataFrame, tokenizer_json: str, table_words: int = TABLE_WORDS) -> DataFrame:
    """Encode ``docs`` (doc_id, text): ``doc_id, n_tokens, ids``.

    ``ids`` are little-endian unsigned 32-bit integers.  A null text is empty.
    """
    table = encode_words(frequent_words(docs, table_words), tokenizer_json).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        encoder.remember(shared.value)
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                rows = batch.slice(begin, 1000)
                ids = [as_uint32(x, encoder.dtype) for x in encoder.ids(rows.column(1).to_pylist())]
                counts = pa.array([len(x) // 4 for x in ids], pa.int64())
                yield pa.record_batch([rows.column(0), counts, pa.array(ids, pa.binary())], names=["doc_id", "n_tokens", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def id_pieces(tokenizer_json: str) -> list[bytes]:
    """The bytes each id of a byte-level vocabulary stands for, by id."""
    description = json.loads(tokenizer_json)
    stand_ins = word_encoder(tokenizer_json).stand_ins
    to_byte = {chr(stand_ins.get(b, b)): b for b in range(256)}
    pieces = {i: bytes(map(to_byte.__getitem__, piece)) for piece, i in description["model"]["vocab"].items() if set(piece) <= to_byte.keys()}
    pieces |= {t["id"]: t["content"].encode() for t in description["added_tokens"]}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def decode_texts(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
    pieces = encoded.sparkSession.sparkContext.broadcast(id_pieces(tokenizer_json))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = pieces.value.__getitem__
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                rows = batch.slice(begin, 1000)
                ids = (np.frombuffer(x, "<u4").tolist() for x in rows.column("ids").to_pylist())
                texts = [b"".join(map(piece, x)).decode("utf-8", "replace") for x in ids]
                yield pa.record_batch([*rows.columns, pa.array(texts, pa.string())], names=[*rows.schema.names, "decoded"])

    return encoded.mapInArrow(decode, "doc_id long, n_tokens long, ids binary, decoded string")


def encoded_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again, as digests.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer = tokenizer_text("byte_bpe_50k.json")
    decoded = decode_texts(encode_texts(docs, tokenizer), tokenizer)
    digests = [F.sha2(F.col(c).cast("binary"), 256).alias(f"{c}_sha256") for c in ("ids", "decoded")]
    return decoded.select("doc_id", "n_tokens", *digests)
