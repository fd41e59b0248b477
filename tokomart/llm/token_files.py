"""Token ids of a corpus in Arrow files that trainers read without copying.

The corpus becomes one stream of ids in ascending ``doc_id`` order, an end
id after each document.  Each file holds a stretch of the stream cut into
sequences of equal length: record batches of two fixed-size-list columns,
``ids`` and ``mask`` (false where the file's last sequence is padded).  A
trainer maps a file into memory and takes any sequence by its number.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokomart.llm.encoding import tokenizer_text, word_encoder
from tokomart.llm.storage import shared_files
from tokomart.session import run_folder

SEQUENCE_LENGTH = 2048
#: Sequences in a record batch; only a file's last batch has fewer.
BATCH_SEQUENCES = 64
END_ID = 1


class TokenFile:
    """Random access to one file's sequences, and to any stretch of its ids."""

    def __init__(self, uri: str):
        files, path = shared_files(uri)
        local = files.type_name == "local"
        self.reader = pa.ipc.open_file(pa.memory_map(path) if local else files.open_input_file(path))
        self.length = self.reader.schema.field("ids").type.list_size
        self._held: tuple[int, np.ndarray] = (-1, np.empty(0))

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a sequence, a view of the file's memory, and its mask."""
        batch = self.reader.get_batch(number // BATCH_SEQUENCES)
        ids, mask = (batch.column(i)[number % BATCH_SEQUENCES].values for i in (0, 1))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` of the file."""
        width, parts = self.length * BATCH_SEQUENCES, []
        while count > 0:
            batch, at = divmod(start, width)
            if self._held[0] != batch:
                self._held = batch, self.reader.get_batch(batch).column(0).flatten().to_numpy()
            parts.append(self._held[1][at : at + count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return np.concatenate(parts) if len(parts) != 1 else parts[0]


def _batches(ids: np.ndarray, schema: pa.Schema, length: int, count: int) -> pa.RecordBatch:
    """A record batch of whole sequences; ids from ``count`` on are padding."""
    mask = pa.array(np.arange(len(ids)) < count)
    columns = [pa.FixedSizeListArray.from_arrays(values, length) for values in (pa.array(ids), mask)]
    return pa.record_batch(columns, schema=schema)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = END_ID, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Write ``docs`` (doc_id, text) as token files; return where each document lies.

    The result has ``doc_id, file, part, file_start, n_tokens``, ``part``
    numbering the files in stream order.  A null text is empty and gives its
    end id alone.  Rows that repeat a ``doc_id`` are each written.  A task
    that runs again writes a file of another name, and the returned table,
    itself saved in ``folder``, names the files that count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        ids_type = pa.from_numpy_dtype(encoder.dtype)
        schema = pa.schema([("ids", pa.list_(ids_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        part, width = TaskContext.get().partitionId(), length * BATCH_SEQUENCES
        files, root = shared_files(folder)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.arrow"
        sink, waiting, at = None, b"", 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if sink is None:
                files.create_dir(root, recursive=True)
                stream = files.open_output_stream(f"{root}/{name}")
                sink = pa.ipc.new_file(stream, schema)
            for begin in range(0, batch.num_rows, 1000):
                rows = batch.slice(begin, 1000)
                encoded = [ids + end for ids in encoder.ids(rows.column(1).to_pylist())]
                counts = np.array([len(x) // encoder.dtype.itemsize for x in encoded], dtype=np.int64)
                stream_ids = np.frombuffer(waiting + b"".join(encoded), dtype=encoder.dtype)
                whole = len(stream_ids) // width * width
                for i in range(0, whole, width):
                    sink.write_batch(_batches(stream_ids[i : i + width], schema, length, width))
                waiting = stream_ids[whole:].tobytes()
                starts = at + np.cumsum(counts) - counts
                at += int(counts.sum())
                n = len(counts)
                yield pa.record_batch(
                    [rows.column(0), pa.array([f"{folder}/{name}"] * n), pa.array([part] * n, pa.int32()), pa.array(starts), pa.array(counts)],
                    names=["doc_id", "file", "part", "file_start", "n_tokens"],
                )
        if sink is not None:
            if waiting:
                rest = np.frombuffer(waiting, dtype=encoder.dtype)
                padded = np.concatenate([rest, np.zeros(-len(rest) % length, dtype=encoder.dtype)])
                sink.write_batch(_batches(padded, schema, length, len(rest)))
            sink.close()
            stream.close()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(write, "doc_id long, file string, part int, file_start long, n_tokens long")
    written.write.parquet(f"{folder}/documents")
    return docs.sparkSession.read.parquet(f"{folder}/documents")


def read_token_files(written: DataFrame) -> DataFrame:
    """Read each document's ids back: ``doc_id, part, file_start, n_tokens, ids_crc32``.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """

    def read(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("file_start")
        file = TokenFile(rows["file"].iloc[0])
        spans = zip(rows["file_start"].tolist(), rows["n_tokens"].tolist())
        rows["ids_crc32"] = [zlib.crc32(file.tokens(start, n).astype("<u4").tobytes()) for start, n in spans]
        return rows[["doc_id", "part", "file_start", "n_tokens", "ids_crc32"]]

    schema = "doc_id long, part int, file_start long, n_tokens long, ids_crc32 long"
    return written.groupBy("file").applyInPandas(read, schema)


def stream_starts(read: DataFrame) -> DataFrame:
    """Turn positions in files into ``start``, the position in the whole stream."""
    sizes = read.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    placed = read.join(offsets, "part")
    return placed.select("doc_id", (F.col("offset") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32")


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to token files and report each as read back.

    Returns ``doc_id, start, n_tokens, ids_crc32``; ``start`` counts the ids
    of all documents before it.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_folder(spark, "token_files")
    written = write_token_files(docs, folder, tokenizer_text("word_bpe_49k.json"))
    return stream_starts(read_token_files(written))
