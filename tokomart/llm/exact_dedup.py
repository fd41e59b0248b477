"""Exact de-duplication with an index of digests that takes insertions and deletions.

The index is a table of buckets by digest.  A bucket holds the digests it
knows, with the document that stands for each, and a cuckoo filter over
them.  A digest that the filter lacks is new for certain; a hit is compared
with the stored digests.  When a filter overflows, it is made anew, twice as
large, from the stored digests.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Distinct digests for which a bucket is meant: about 3 MB.
BUCKET_DIGESTS = 50_000
SLOTS = 4
MAX_KICKS = 200
WHITE_SPACE = r"[\x20\x09-\x0D]+"

_ENTRY = np.dtype([("digest", "S32"), ("keep_id", "<i8"), ("length", "<i8"), ("size", "<i8")])
INDEX_SCHEMA = "bucket long, filter binary, entries binary"


class CuckooFilter:
    """16-bit fingerprints in rows of four slots; each has two rows it may lie in."""

    def __init__(self, slots: np.ndarray | None = None, rows: int = 16):
        self.slots = np.zeros((rows, SLOTS), dtype="<u2") if slots is None else slots.copy()

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        word = int.from_bytes(digest[8:24].ljust(16, b"\0"), "little")
        print_, row = (word & 0xFFFF) or 1, (word >> 16) % len(self.slots)
        return print_, row, self._other(row, print_)

    def _other(self, row: int, print_: int) -> int:
        return row ^ (print_ * 0x5BD1E995 >> 7) % len(self.slots)  # the number of rows is a power of two

    def __contains__(self, digest: bytes) -> bool:
        print_, one, two = self._places(digest)
        return print_ in self.slots[one].tolist() or print_ in self.slots[two].tolist()

    def insert(self, digest: bytes) -> bool:
        """False if no room was found; the filter has to be made anew then."""
        print_, row, two = self._places(digest)
        for kick in range(MAX_KICKS):
            for at in (row, two) if kick == 0 else (row,):
                free = np.flatnonzero(self.slots[at] == 0)
                if len(free):
                    self.slots[at, free[0]] = print_
                    return True
            slot = kick % SLOTS
            print_, self.slots[row, slot] = int(self.slots[row, slot]), print_
            row = self._other(row, print_)
        return False

    def delete(self, digest: bytes) -> None:
        print_, one, two = self._places(digest)
        for row in (one, two):
            found = np.flatnonzero(self.slots[row] == print_)
            if len(found):
                self.slots[row, found[0]] = 0
                return


def _filter_over(digests: list[bytes], rows: int) -> CuckooFilter:
    while True:
        made = CuckooFilter(rows=rows)
        if all(map(made.insert, digests)):
            return made
        rows *= 2


def _apply(key: tuple, changes: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
    """One bucket's changes: deletions first, then insertions."""
    known: dict[bytes, list[int]] = {}
    rows = 16
    live = CuckooFilter()
    if len(state):
        entries = np.frombuffer(state["entries"].iloc[0], dtype=_ENTRY)
        known = {d.ljust(32, b"\0"): [k, n, s] for d, k, n, s in entries.tolist()}
        live = CuckooFilter(np.frombuffer(state["filter"].iloc[0], dtype="<u2").reshape(-1, SLOTS))
    changes = changes.sort_values("deleted", ascending=False, kind="stable")
    for digest, keep, length, size, deleted in changes[["digest", "keep_id", "length", "size", "deleted"]].itertuples(index=False, name=None):
        found = known.get(digest) if digest in live else None
        if deleted:
            if found:
                del known[digest]
                live.delete(digest)
        elif found:
            if (length, -keep) > (found[1], -found[0]):
                found[:2] = keep, length
            found[2] += size
        else:
            known[digest] = [keep, length, size]
            if not live.insert(digest):
                live = _filter_over(list(known), 2 * len(live.slots))
    entries = np.array([(d, *v) for d, v in known.items()], dtype=_ENTRY)
    return pd.DataFrame({"bucket": [key[0]], "filter": [live.slots.tobytes()], "entries": [entries.tobytes()]})


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, length, digest``: code points, and SHA-256 of the text without white space."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, "").cast("binary"), 256))
    return docs.select(F.col("doc_id").cast("long"), F.length(text).cast("long").alias("length"), digest.alias("digest"))


def update_index(index: DataFrame | None, inserted: DataFrame | None, deleted: DataFrame | None, buckets: int) -> DataFrame:
    """A new index from ``index`` without the digests of ``deleted`` and with those of ``inserted``.

    ``inserted`` has ``doc_id, length, digest``.  Of equal digests the longest
    text stands for all, then the smallest ``doc_id``.  Copies are counted
    before they move, at most one row for each digest and task.  ``buckets``
    has to stay the same over an index's life.
    """
    best = F.max(F.struct("length", (-F.col("doc_id")).alias("order")))
    parts = []
    if inserted is not None:
        grouped = inserted.groupBy("digest").agg(best.alias("best"), F.count("*").alias("size"))
        parts.append(grouped.select("digest", (-F.col("best.order")).alias("keep_id"), "best.length", "size", F.lit(False).alias("deleted")))
    if deleted is not None:
        zero = F.lit(0).cast("long")
        parts.append(deleted.select("digest").distinct().select("digest", zero.alias("keep_id"), zero.alias("length"), zero.alias("size"), F.lit(True).alias("deleted")))
    changes = parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0]
    changes = changes.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))
    state = changes.sparkSession.createDataFrame([], INDEX_SCHEMA) if index is None else index
    return changes.groupBy("bucket").cogroup(state.groupBy("bucket")).applyInPandas(_apply, INDEX_SCHEMA)


def index_entries(index: DataFrame) -> DataFrame:
    """The live digests: ``digest, keep_id, length, group_size``."""

    def unpack(batches):
        for batch in batches:
            for data in batch["entries"]:
                entries = np.frombuffer(data, dtype=_ENTRY)
                digests = [d.ljust(32, b"\0") for d in entries["digest"].tolist()]
                yield pd.DataFrame({"digest": digests, "keep_id": entries["keep_id"], "length": entries["length"], "group_size": entries["size"]})

    return index.mapInPandas(unpack, "digest binary, keep_id long, length long, group_size long")


def find_duplicates(docs: DataFrame) -> DataFrame:
    """Which documents are equal but for white space, and which of each group stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row
    of ``docs`` (doc_id, text).  Null texts count as empty, and empty texts as
    equal.  Rows that repeat a ``doc_id`` count each, and all of them are kept
    or dropped together.
    """
    digests = text_digests(docs).checkpoint()
    buckets = max(1, -(-digests.count() // BUCKET_DIGESTS))
    live = index_entries(update_index(None, digests, None, buckets))
    found = digests.select("doc_id", "digest").join(live, "digest", "left")
    kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return found.select("doc_id", "keep_id", "group_size", kept, F.lower(F.hex("digest")).alias("text_sha256"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return find_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
