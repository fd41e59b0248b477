"""Near-duplicate documents: a Jaccard join of word 5-gram sets over prefix trees.

A pair can only reach the threshold if most n-grams of either text occur in
other texts too.  So tasks first exchange short hashes of all n-grams, and
only texts with enough shared n-grams go on.  Their sets are put in one
global order, rare n-grams first.  Texts that meet in the rare part of their
sets are compared: the sets beside one text are read as a prefix tree, where
sets that begin alike share the overlap counted so far, and a branch ends as
soon as what is left of it cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.llm.components import components, join_around_pivots
from tokomart.operators.lookup import fits_broadcast

WORDS = 5
#: Least Jaccard similarity in hundredths.
SIMILARITY = 75
REMEMBERED_WORDS = 400_000
#: Texts hashed together, and sets compared together.
SLICE = 2000
CELL = 1000

_OWNER = np.dtype([("set_id", "<i8"), ("n", "<i4"), ("count", "<i4")])
_DOC = np.dtype([("doc_id", "<i8"), ("set_id", "<i8"), ("n", "<i4"), ("known", "?")])
_LOW = np.uint64((1 << 48) - 1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh64_intdigest(word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = found
        return found


def shingle_hashes(text: str | None, hashes: _WordHashes) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's word n-grams.

    A-Z are lower-cased and words are parted by ASCII white space.  A text of
    fewer words has their whole sequence as its one n-gram, and a text
    without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(WORDS, len(words))
    mixed = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + each[i : i + len(mixed)]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * np.uint64(0xBF58476D1CE4E5B9))


def _exchange(docs: DataFrame, buckets: int) -> DataFrame:
    """Each bucket's n-gram hashes with the sets they are from, packed by slices of texts."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordHashes()
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE):
                rows = batch.slice(begin, SLICE)
                sets = [shingle_hashes(t, words) for t in rows.column(1).to_pylist()]
                ids = np.array([xxhash.xxh64_intdigest(s.tobytes()) for s in sets], dtype=np.uint64).view(np.int64)
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                doc_ids = rows.column(0)
                found = np.zeros(len(sets), dtype=_DOC)
                found["doc_id"], found["known"] = doc_ids.fill_null(0).to_numpy(), doc_ids.is_valid().to_numpy(zero_copy_only=False)
                found["set_id"], found["n"] = ids, sizes
                once = np.unique(ids, return_index=True)[1]  # equal sets are sent once
                every = np.concatenate([sets[i] for i in once])
                owner = np.repeat(np.arange(len(once)), sizes[once])
                bucket = ((every >> np.uint64(48)) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                every, owner, bucket = every[order], owner[order], bucket[order]
                starts = np.flatnonzero(np.diff(bucket.astype(np.int64) * len(once) + owner, prepend=-1))
                owners = np.zeros(len(starts), dtype=_OWNER)
                owners["set_id"], owners["n"] = ids[once][owner[starts]], sizes[once][owner[starts]]
                owners["count"] = np.diff(starts, append=len(every))
                low = every.view(np.uint8).reshape(-1, 8)[:, :6].copy()
                at = np.searchsorted(bucket, np.arange(buckets + 1))
                at_owner = np.searchsorted(starts, at)
                columns = (
                    np.arange(buckets),
                    [owners[a:b].tobytes() for a, b in zip(at_owner, at_owner[1:])],
                    [low[a:b].tobytes() for a, b in zip(at, at[1:])],
                    [found[b::buckets].tobytes() for b in range(buckets)],
                )
                kinds = pa.int64(), pa.binary(), pa.binary(), pa.binary()
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["bucket", "owners", "hashes", "docs"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(send, "bucket long, owners binary, hashes binary, docs binary")


def _shared(rows: pd.DataFrame) -> pd.DataFrame:
    """One bucket: its documents, and for each set the n-grams that other sets have too.

    An n-gram's code is how many sets have it, then its hash: the global order.
    """
    docs = np.frombuffer(b"".join(rows["docs"]), dtype=_DOC)
    owners = np.frombuffer(b"".join(rows["owners"]), dtype=_OWNER)
    raw = np.frombuffer(b"".join(rows["hashes"]), dtype=np.uint8).reshape(-1, 6)
    hashes = np.zeros((len(raw), 8), dtype=np.uint8)
    hashes[:, :6] = raw
    hashes = hashes.view(np.int64).ravel()
    ordered = np.sort(hashes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    del ordered
    at = np.minimum(np.searchsorted(twice, hashes), max(len(twice) - 1, 0))
    some = np.flatnonzero(twice[at] == hashes) if len(twice) else np.empty(0, dtype=np.int64)
    owner = np.repeat(np.arange(len(owners)), owners["count"])[some]
    pairs = pd.DataFrame({"hash": hashes[some], "set_id": owners["set_id"][owner], "n": owners["n"][owner]})
    pairs = pairs.drop_duplicates(["hash", "set_id"])  # a set may come from several slices
    pairs["sets"] = pairs.groupby("hash")["set_id"].transform("size")
    pairs = pairs[pairs["sets"] > 1].sort_values("set_id", kind="stable")
    codes = (np.minimum(pairs["sets"].to_numpy(), 32767) << 48 | pairs["hash"].to_numpy()).astype("<i8")
    starts = np.flatnonzero(np.diff(pairs["set_id"].to_numpy(), prepend=~pairs["set_id"].iloc[0])) if len(pairs) else np.empty(0, dtype=np.int64)
    ends = np.append(starts[1:], len(pairs))
    shared = pd.DataFrame({"set_id": pairs["set_id"].to_numpy()[starts], "n": pairs["n"].to_numpy()[starts]})
    shared["codes"] = [codes[a:b].tobytes() for a, b in zip(starts, ends)]
    known = pd.DataFrame({"set_id": docs["set_id"], "n": docs["n"]})
    known["doc_id"] = pd.array(docs["doc_id"], dtype="Int64")
    known.loc[~docs["known"], "doc_id"] = pd.NA
    known["is_doc"], shared["is_doc"] = True, False
    return pd.concat([known, shared])[["is_doc", "doc_id", "set_id", "n", "codes"]]


def _least_overlap(n: np.ndarray | int) -> np.ndarray | int:
    """The overlap that any partner of a set of ``n`` needs at least."""
    return -(-SIMILARITY * n // 100)


def _ordered_sets(shared: DataFrame) -> DataFrame:
    """``set_id, n, codes``: the sets that can have partners, in global order."""

    def order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            codes = [np.sort(np.frombuffer(b"".join(parts), dtype="<i8")) for parts in rows["codes"]]
            yield pd.DataFrame({"set_id": rows["set_id"], "n": rows["n"], "codes": codes})

    size = F.sum(F.octet_length("codes") / 8)
    sets = shared.groupBy("set_id", "n").agg(size.alias("size"), F.collect_list("codes").alias("codes"))
    sets = sets.where(F.col("size") * 100 >= SIMILARITY * F.col("n")).select("set_id", "n", "codes")
    return sets.mapInPandas(order, "set_id long, n int, codes array<long>")


def tree_matches(query: np.ndarray, n: int, sets: list[np.ndarray], sizes: list[int]) -> list[int]:
    """Which of ``sets``, sorted as sequences, reach the similarity with ``query``.

    ``n`` and ``sizes`` count all n-grams, the arrays hold the shared ones in
    global order.  Sorted sequences are a prefix tree read depth first: each
    goes on from the overlap at the place where it leaves the one before.
    """
    found, path, overlap = [], np.empty(0, dtype=np.int64), np.zeros(1, dtype=np.int64)
    for i, (codes, size) in enumerate(zip(sets, sizes)):
        needed = -(-SIMILARITY * (n + size) // (100 + SIMILARITY))
        if needed > min(n, size):
            continue
        both = min(len(path), len(codes))
        differs = path[:both] != codes[:both]
        depth = int(differs.argmax()) if differs.any() else both
        if overlap[depth] + len(codes) - depth < needed:
            continue
        rest = codes[depth:]
        at = np.minimum(np.searchsorted(query, rest), len(query) - 1)
        overlap = np.concatenate([overlap[: depth + 1], overlap[depth] + np.cumsum(query[at] == rest)])
        path = codes
        if overlap[-1] >= needed:
            found.append(i)
    return found


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of sets that reach the similarity.

    Each cell has some queries ``b`` and the sets ``a`` beside them.  A query
    with many partners is spread over several cells.
    """

    def match(key: tuple, partners: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        asked = {b: (c, n) for b, c, n in zip(queries["b"], queries["codes"], queries["n"])}
        for b, rows in partners.groupby("b"):
            codes = rows["codes"].tolist()
            order = sorted(range(len(codes)), key=lambda i: codes[i].astype(">i8").tobytes())
            a, n = rows["a"].to_numpy(), rows["n"].to_numpy()
            matched = tree_matches(*asked[b], [codes[i] for i in order], n[order].tolist())
            out += [(a[order[i]], b) for i in matched]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    cells = max(1, -(-pairs.count() // CELL))
    many = pairs.groupBy("b").agg(F.ceil(F.count("*") / CELL).alias("parts"))
    placed = pairs.join(many, "b").withColumn("cell", F.pmod(F.xxhash64("b", F.pmod("a", "parts")), F.lit(cells)))
    content = sets.select(F.col("set_id"), "n", "codes")
    partners = placed.select("cell", "a", "b").join(content, F.col("a") == F.col("set_id")).drop("set_id")
    queries = placed.select("cell", "b").distinct().join(content, F.col("b") == F.col("set_id")).drop("set_id")
    queries = queries.select([F.col(c).alias(c) for c in queries.columns])  # apart from the same columns above
    return partners.groupBy("cell").cogroup(queries.groupBy("cell")).applyInPandas(match, "a long, b long")


def _rare(codes: str) -> Column:
    """The beginning of a set in global order of which any partner has a code in its own."""
    least = F.ceil(F.lit(SIMILARITY) * F.col("n") / 100)
    return F.slice(codes, 1, (F.size(codes) - least + 1).cast("int"))


def _can_reach(overlap: Column, m: Column) -> Column:
    """Whether an overlap is enough for sets of ``n`` and ``m`` n-grams."""
    return (100 + SIMILARITY) * overlap >= SIMILARITY * (F.col("n") + m)


def _set_components(sets: DataFrame) -> DataFrame:
    """``node, component`` for the sets with partners.

    After a few rounds around pivots, large groups of copies are one
    component each.  A link between two components can only rest on n-grams
    that both have, so only sets with enough of those are compared in pairs.
    Copies with too many edits to be linked to their original are left out
    here: what follows their first common n-gram is too little for a partner.
    """
    members = sets.select(F.explode(_rare("codes")).alias("key"), F.col("set_id").alias("item")).checkpoint()
    links, labelled = join_around_pivots(members, lambda pairs: _compare(pairs, sets))
    known = labelled.select(F.col("item").alias("set_id"), "component").distinct()
    every = sets.join(known, "set_id").select("set_id", "n", "component", F.explode("codes").alias("code"))
    across = every.groupBy("code").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    across = across.select("code").checkpoint()
    left = every.join(F.broadcast(across) if fits_broadcast(across) else across, "code")
    left = left.groupBy("set_id", "n", "component").agg(F.sort_array(F.collect_list("code")).alias("codes"))
    left = left.where(F.size("codes") * 100 >= SIMILARITY * F.col("n"))
    left = left.select("set_id", "n", "component", F.size("codes").alias("size"), F.posexplode(_rare("codes")).alias("pos", "code"))
    # at its first common n-gram, a pair can share no more than what follows there in either set
    left = left.select("set_id", "n", "component", "code", (F.col("size") - F.col("pos")).alias("rest")).checkpoint()
    smallest = left.groupBy("code").agg(F.min("n").alias("m"))
    left = left.join(smallest, "code").where(_can_reach(F.col("rest"), F.col("m"))).drop("m").checkpoint()
    renamed = {"set_id": "b", "n": "m", "rest": "other_rest", "component": "other"}
    near = (F.col("set_id") > F.col("b")) & (F.col("component") != F.col("other"))
    near &= _can_reach(F.least("rest", "other_rest"), F.col("m"))
    other = left.withColumnsRenamed(renamed)
    pairs = left.join(other, "code").where(near).select(F.col("set_id").alias("a"), "b").distinct().checkpoint()
    return components(links.union(_compare(pairs, sets)) if pairs.take(1) else links)


def near_duplicate_groups(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """Group ``docs`` (doc_id, text) by similar texts: ``doc_id, n_shingles, component_id``.

    Two texts are linked when the Jaccard similarity of their n-gram sets is
    at least 0.75; ``component_id`` is the smallest ``doc_id`` reachable over
    links.  Null texts and texts without words are linked with nothing.
    ``buckets`` is into how many parts the exchanged hashes are divided, by
    default the session's shuffle partitions.
    """
    buckets = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "is_doc boolean, doc_id long, set_id long, n int, codes binary"
    exchanged = _exchange(docs, buckets).groupBy("bucket").applyInPandas(_shared, schema).checkpoint()
    known = exchanged.where("is_doc").select("doc_id", "set_id", "n")
    sets = _ordered_sets(exchanged.where("not is_doc").select("set_id", "n", "codes")).checkpoint()
    found = _set_components(sets).withColumnRenamed("node", "set_id")
    grouped = known.join(found, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = grouped.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    joined = grouped.join(smallest, "component", "left")
    alone = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return joined.select("doc_id", F.col("n").cast("long").alias("n_shingles"), alone.alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar texts among all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
