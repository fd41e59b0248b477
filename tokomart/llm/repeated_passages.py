"""Removing long passages that occur more than once in a corpus.

A passage is long from a number of bytes on, 400 if not told otherwise, and on
request from a number of words on.  For the latter each word becomes a code of
four bytes, and the codes are searched like a text.

Every window of so many bytes has an anchor: the 32 bytes in it with the smallest
hash.  Equal windows have equal anchors, so only texts around anchors that
occur twice are ever compared.  Windows near each other around an anchor have a
long middle in common; texts meet only if they agree in it, so a phrase that many
texts use does not bring all of them together.  They are built up column by column, as for a
suffix array over many documents: each round takes one more byte of every
text, from right to left, and finds which windows beginning there are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.llm.storage import with_results
from tokomart.operators.lookup import fits_broadcast
from tokomart.session import run_folder

WINDOW = 400
ANCHOR = 32
#: Bytes of the code that stands for a word.
CODE = 4
#: Words whose code a worker remembers.
REMEMBERED_WORDS = 100_000
#: Bytes hashed at once; longer texts are taken in overlapping parts.
PART = 1 << 20
#: Windows compared together, in texts.
CELL = 4000
#: Groups of neighbouring windows around an anchor, each compared on its own.
SLICES = 2

_BASE = 0x9E3779B97F4A7C15
_RUN = "text_key long, first int, last int, anchor int, key long, region long"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, from runs of doubled length."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def window_runs(data: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: ``first`` and ``last`` start, anchor and its hash.

    ``data`` holds texts one after another, ending at ``bounds``; windows do
    not cross from one into the next.  ``data`` is under 16 MB long.
    """
    hashes, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < ANCHOR:
        power = np.uint64(pow(_BASE, size, 1 << 64))
        hashes = hashes[:-size] * power + hashes[size:]
        size *= 2
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    # the place in the low bits makes the leftmost of equal hashes the anchor
    ranked = (hashes & ~np.uint64(0xFFFFFF)) | np.arange(len(hashes), dtype=np.uint64)
    anchors = (_sliding_minimum(ranked, window - ANCHOR + 1) & np.uint64(0xFFFFFF)).astype(np.int64)
    inside = np.ones(len(anchors) + 1, dtype=bool)
    inside[-1] = False
    for end in bounds[:-1]:
        inside[max(0, end - window + 1) : end] = False
    starts = inside[:-1] & (np.diff(anchors, prepend=-1) != 0)
    starts |= inside[:-1] & ~np.concatenate([[False], inside[:-2]])
    first = np.flatnonzero(starts)
    ends = inside[:-1] & (np.concatenate([starts[1:], [True]]) | ~inside[1:])
    last = np.flatnonzero(ends)
    return first, last, anchors[first], hashes[anchors[first]].view(np.int64)


def _text_runs(docs: DataFrame, window: int) -> DataFrame:
    """The runs of all texts, with a hash of the region that each run's windows cover."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset :][: len(texts) + 1]
            data, keys = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8), batch.column(0).to_numpy()
            i = 0
            while i < len(texts):
                j = i + 1
                while j < len(texts) and offsets[j + 1] - offsets[i] <= PART:
                    j += 1
                begin, end = int(offsets[i]), int(offsets[j])
                for part in range(begin, max(begin + 1, end - window + 1), PART * 8):
                    piece = data[part : min(end, part + PART * 8 + window - 1)]
                    if len(piece) < window:
                        continue
                    bounds = offsets[i + 1 : j + 1] - part
                    first, last, anchor, key = window_runs(piece, bounds, window)
                    view = memoryview(piece)
                    region = [xxhash.xxh3_64_intdigest(view[a : b + window]) for a, b in zip(first.tolist(), last.tolist())]
                    text = np.searchsorted(bounds, first, side="right")
                    shift = part - offsets[i + text]
                    columns = keys[i + text], first + shift, last + shift, anchor + shift, key, np.array(region, dtype=np.uint64).view(np.int64)
                    kinds = pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()
                    names = [c.split()[0] for c in _RUN.split(", ")]
                    yield pa.record_batch([pa.array(c).cast(k) for c, k in zip(columns, kinds)], names=names)
                i = j

    return docs.where(F.octet_length("text") >= window).select("text_key", "text").mapInArrow(find, _RUN)


def _hash_columns(texts: list[bytes], anchors: np.ndarray, keys: np.ndarray, window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each distance before the anchor, the texts with a window there and its hash.

    Each round puts one byte of every text before its window and lets the
    last one go.
    """
    width = window - ANCHOR  # the farthest that an anchor lies from the start of its window
    table = np.zeros((len(texts), width + window), dtype=np.uint8)
    for row, text, anchor in zip(table, texts, anchors):
        row[width - anchor : width - anchor + len(text)] = np.frombuffer(text, dtype=np.uint8)
    table = np.ascontiguousarray(table.T)

    def column(at: int) -> np.ndarray:  # one at a time: as numbers for hashing they take eight times the room
        return table[at].astype(np.uint64) + np.uint64(1)

    base, top = np.uint64(_BASE), np.uint64(pow(_BASE, window - 1, 1 << 64))
    hashes = np.zeros(len(texts), dtype=np.uint64)
    for at in range(width + window - 1, width - 1, -1):
        hashes = hashes * base + column(at)
    lengths = np.array([len(t) for t in texts])
    for before in range(width + 1):
        if before:
            hashes = (hashes - column(width - before + window) * top) * base + column(width - before)
        there = np.flatnonzero((before <= anchors) & (anchors - before + window <= lengths))
        yield before, there, hashes[there] ^ keys[there]


def _equal_windows(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """Of texts around anchors, the stretches of windows that another text with the same ``key`` has too."""
    rows = rows[rows["key"].duplicated(keep=False)]
    anchors = rows["offset"].to_numpy().astype(np.int64)
    keys = rows["key"].to_numpy().view(np.uint64) * np.uint64(0x94D049BB133111EB)
    found = []
    for before, there, hashes in _hash_columns(rows["region_text"].tolist(), anchors, keys, window):
        order = np.argsort(hashes)
        equal = hashes[order][1:] == hashes[order][:-1]
        shared = np.zeros(len(there), dtype=bool)  # there may be no window at all
        shared[1:] = equal
        shared[:-1] |= equal
        twice = there[order[shared]]
        found.append(np.column_stack([twice, anchors[twice] - before]))
    windows = np.concatenate(found)
    windows = windows[np.lexsort((windows[:, 1], windows[:, 0]))]
    breaks = np.ones(len(windows) + 1, dtype=bool)
    breaks[1:-1] = (np.diff(windows[:, 0]) != 0) | (np.diff(windows[:, 1]) != 1)
    starts, ends = np.flatnonzero(breaks[:-1]), np.flatnonzero(breaks[1:])
    text, first = windows[starts, 0], rows["first"].to_numpy()
    spans = {"text_key": rows["text_key"].to_numpy()[text], "start": first[text] + windows[starts, 1], "end": first[text] + windows[ends, 1] + window}
    return pd.DataFrame(spans)


def _sized(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``text_key, starts, ends`` of the repeated passages of ``docs`` (text_key, text); they may overlap.

    Passages have ``window`` bytes or more, which is more than an anchor has.
    """
    folder = run_folder(docs.sparkSession, "window_runs")
    _text_runs(docs, window).write.parquet(folder)
    runs = docs.sparkSession.read.parquet(folder)
    place = F.struct("text_key", "first", "last", "anchor")
    one, twice = F.min(place).alias("one"), (F.min(place) != F.max(place)).alias("twice")
    regions = runs.groupBy("key", "region").agg(twice)
    keys = regions.groupBy("key").agg(F.count("*").alias("regions"), F.some("twice").alias("some"), F.every("twice").alias("all"))
    keys = keys.where("regions > 1 or some").checkpoint()
    # equal regions: all their windows occur twice
    again = runs.join(_sized(keys.where("some").select("key")), "key")
    again = again.groupBy("key", "region").agg(twice).where("twice").select("key", "region").checkpoint()
    whole = runs.join(_sized(again), ["key", "region"]).select("text_key", F.col("first").alias("start"), (F.col("last") + window).alias("end"))
    # an anchor in different regions: some of their windows may be equal
    mixed = runs.join(_sized(keys.where("regions > 1 and not all").select("key")), "key")
    mixed = mixed.groupBy("key", "region").agg(one).select("key", "one.*")
    # windows that begin up to so many bytes apart have the rest in common, from the last one's start on
    apart = -(-(window - ANCHOR + 1) // SLICES)
    mixed = mixed.withColumn("middle", F.explode(F.array([F.col("anchor") - i * apart for i in range(SLICES)])))
    mixed = mixed.withColumns({"first": F.greatest("first", F.col("middle") - apart + 1), "last": F.least("last", "middle")}).where("first <= last")
    wanted = mixed.groupBy("text_key").agg(F.collect_list(F.struct("key", "first", "last", "anchor", "middle")).alias("runs")).checkpoint()
    texts = docs.join(_sized(wanted), "text_key").withColumn("text", F.col("text").cast("binary"))

    def cut(run):
        region = F.substring("text", run["first"] + 1, run["last"] - run["first"] + window)
        middle = F.substring("text", run["middle"] + 1, F.lit(window - apart + 1))
        key = F.xxhash64(run["key"], run["anchor"] - run["middle"], middle)
        return F.struct(key.alias("key"), run["first"].alias("first"), (run["anchor"] - run["first"]).alias("offset"), region.alias("region_text"))

    around = texts.select("text_key", F.explode(F.transform("runs", cut)).alias("run")).select("text_key", "run.*")
    cells = max(1, -(-wanted.agg(F.sum(F.size("runs"))).first()[0] // CELL)) if wanted.take(1) else 1
    around = around.withColumn("cell", F.pmod(F.xxhash64("key"), F.lit(cells)))
    some = around.groupBy("cell").applyInPandas(lambda rows: _equal_windows(rows, window), "text_key long, start int, end int")
    spans = whole.union(some)
    return spans.groupBy("text_key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))


class _Codes(dict):
    """The code of a word."""

    def __missing__(self, word: bytes) -> bytes:
        code = xxhash.xxh32_digest(word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = code
        return code


def _word_codes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    codes = _Codes()
    for texts in batches:
        yield pd.Series([b"".join(map(codes.__getitem__, text.split())) for text in texts], dtype=object)


def _word_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the whole words of stretches of codes begin and end in the text."""
    inside = np.concatenate([[False], ~np.isin(data, np.frombuffer(b" \t\n\r\x0b\x0c", dtype=np.uint8)), [False]])
    begins, stops = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    return begins[-(-starts // CODE)], stops[ends // CODE - 1]


def _without(texts: pd.Series, starts: pd.Series, ends: pd.Series, word_starts: pd.Series, word_ends: pd.Series) -> pd.DataFrame:
    out = []
    for text, *spans in zip(texts, starts, ends, word_starts, word_ends):
        if text is None:
            out.append((0, 0, None, None))
            continue
        data = np.frombuffer(text, dtype=np.uint8)
        first, last, first_code, last_code = (np.array([] if s is None else s, dtype=np.int64) for s in spans)
        depth = np.zeros(len(data) + 1, dtype=np.int64)
        for begin, end in ((first, last), _word_spans(data, first_code, last_code) if len(first_code) else (first_code, last_code)):
            np.add.at(depth, begin, 1)
            np.add.at(depth, end, -1)
        gone = np.cumsum(depth[:-1]) > 0
        begins = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
        kept = data[~gone].tobytes()
        out.append((int(gone.sum()), int(begins), kept, kept.decode("utf-8", "ignore")))
    return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, words: int | None = None) -> DataFrame:
    """Add ``n_bytes, n_removed, n_spans, kept`` and ``kept_text`` to ``docs`` (doc_id, text, ...).

    Texts are taken as UTF-8 bytes.  A byte goes if it lies in a string of
    ``window`` bytes that also begins elsewhere in the corpus, be it in the same text.
    With ``words``, which is 9 or more, a run of so many words that also begins
    elsewhere goes too, however short it is and whatever space is between them.
    ``kept`` are the bytes that stay; at an edge they may hold part of a
    character, which ``kept_text`` lacks.  Null texts are empty.  Rows that are equal in ``doc_id`` and
    text are one document.
    """
    spark, text = docs.sparkSession, F.coalesce(F.col("text").cast("string"), F.lit(""))
    # the input row stays in a column of its own, so that its names don't matter
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", text).alias("text_key"), text.alias("text"))
    spans = repeated_spans(keyed.select("text_key", "text"), window)
    if words is None:
        nowhere = F.lit(None).cast("array<int>")
        spans = spans.withColumns({"word_starts": nowhere, "word_ends": nowhere})
    else:
        codes, folder = F.pandas_udf(_word_codes, "binary", F.PandasUDFType.SCALAR_ITER), run_folder(spark, "word_codes")
        keyed.select("text_key", codes(F.col("text").cast("binary")).alias("text")).write.parquet(folder)
        by_words = repeated_spans(spark.read.parquet(folder), words * CODE)
        spans = spans.join(by_words.withColumnsRenamed({"starts": "word_starts", "ends": "word_ends"}), "text_key", "full")
    joined = keyed.join(_sized(spans.withColumn("cut", F.lit(True)).checkpoint()), "text_key", "left")
    cut, data = F.col("cut").isNotNull(), F.col("text").cast("binary")
    without = F.pandas_udf(_without, "n_removed long, n_spans long, kept binary, kept_text string")
    joined = joined.withColumn("left", without(F.when(cut, data), "starts", "ends", "word_starts", "word_ends"))
    return with_results(
        joined,
        docs.columns,
        {
            "n_bytes": F.octet_length("text").cast("long"),
            "n_removed": F.when(cut, F.col("left.n_removed")).otherwise(0).cast("long"),
            "n_spans": F.when(cut, F.col("left.n_spans")).otherwise(0).cast("long"),
            "kept": F.when(cut, F.col("left.kept")).otherwise(data),
            "kept_text": F.when(cut, F.col("left.kept_text")).otherwise(F.col("text")),
        },
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to repeated passages, and what it keeps: a digest of its bytes, and its text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = remove_repeated_passages(docs)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.col("kept_text").alias("text"))
