"""Operators on texts against plain computations over the same small rows."""

import hashlib
import os
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tokomart.llm import exact_dedup, packing, repeated_passages, shingle_join, token_files, word_table
from tokomart.llm.components import components
from tokomart.llm.encoding import tokenizer_text
from tokomart.session import run_folder


def library_ids(name, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def groups_of(links, ids):
    """The smallest id reachable over ``links`` for each of ``ids``."""
    smallest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_exact_duplicates(docs, texts):
    normal = ["".join(c for c in t or "" if c not in " \t\n\x0b\x0c\r") for t in texts]
    for row in exact_dedup.find_duplicates(docs).collect():
        text = normal[row.doc_id // 10]
        same = [i for i, t in enumerate(normal) if t == text]
        keep = 10 * min(same, key=lambda i: (-len(texts[i] or ""), i))
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(same), row.doc_id == keep)
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_digest_index_takes_insertions_and_deletions(docs):
    digests = exact_dedup.text_digests(docs).checkpoint()
    index = exact_dedup.update_index(None, digests, None, 2).checkpoint()
    gone = digests.where("doc_id < 100").checkpoint()
    index = exact_dedup.update_index(index, None, gone, 2).checkpoint()
    live = {bytes(r.digest) for r in exact_dedup.index_entries(index).collect()}
    every, deleted = ({bytes(r.digest) for r in d.collect()} for d in (digests, gone))
    assert live == every - deleted
    again = exact_dedup.index_entries(exact_dedup.update_index(index, gone, None, 2))
    assert {bytes(r.digest) for r in again.collect()} == every


def test_cuckoo_filter_grows_and_forgets():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    made = exact_dedup._filter_over(digests, 16)
    assert all(d in made for d in digests)
    for d in digests[:1500]:
        made.delete(d)
    assert all(d in made for d in digests[1500:])
    assert sum(d in made for d in digests[:1500]) < 50


def test_token_files_hold_the_stream(spark, docs, texts):
    folder = run_folder(spark, "test")
    written = token_files.write_token_files(docs, folder, tokenizer_text("word_bpe_49k.json"), length=64).checkpoint()
    rows = sorted(token_files.stream_starts(token_files.read_token_files(written)).collect())
    start = 0
    for row, ids in zip(rows, library_ids("word_bpe_49k.json", texts), strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) + 1, crc(ids + [1]))
        start += row.n_tokens
    file = token_files.TokenFile(written.orderBy("part").first().file)
    ids, mask = file.sequence(1)
    assert len(ids) == 64 and mask.all() and (ids == file.tokens(64, 64)).all()


def test_packing_places_every_id_once(docs, texts):
    limits = packing.Limits(tokens=256, segments=5, loss_tokens=200)
    rows = packing.pack_examples(docs.withColumn("ask", F.lit("what is it")), tokenizer_text("word_bpe_49k.json"), limits=limits, prompt="ask").collect()
    asked = library_ids("word_bpe_49k.json", ["what is it"])[0]
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append((row.start, bytes(row.ids)))
        sequences.setdefault(row.sequence_id, []).append(row)
    for i, ids in enumerate(library_ids("word_bpe_49k.json", texts)):
        assert b"".join(p for _, p in sorted(pieces[10 * i])) == np.array(asked + ids + [2], dtype="<u4").tobytes()
    for held in sequences.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [sum(x.length for x in held[:i]) for i in range(len(held))]
        assert sum(r.length for r in held) <= 256 and len(held) <= 5
        assert sum(max(0, r.start + r.length - max(r.start, len(asked))) for r in held) <= 200


def test_documents_pack_without_padding(docs):
    rows = packing.pack_examples(docs, tokenizer_text("word_bpe_49k.json")).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert all(r.n == 1 << (r.n.bit_length() - 1) for r in rows)


def test_word_table_encodes_and_decodes(docs, texts):
    tokenizer = tokenizer_text("byte_bpe_50k.json")
    rows = word_table.decode_texts(word_table.encode_texts(docs, tokenizer, table_words=50), tokenizer).collect()
    expected = library_ids("byte_bpe_50k.json", texts)
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == expected[row.doc_id // 10]
        assert row.decoded == (texts[row.doc_id // 10] or "")


def test_similar_texts_are_grouped(docs, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        sets[10 * i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    smallest = groups_of(links, sets)
    assert len(links) > 10
    for row in shingle_join.near_duplicate_groups(docs, buckets=3).collect():
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), smallest[row.doc_id])


def test_tree_matches_count_overlaps():
    rng = np.random.default_rng(1)
    sets = sorted((np.unique(rng.integers(0, 40, 30)) for _ in range(60)), key=lambda s: s.tolist())
    found = shingle_join.tree_matches(sets[7], len(sets[7]), sets, [len(s) for s in sets])
    both = [len(np.intersect1d(s, sets[7])) for s in sets]
    assert found == [i for i, s in enumerate(sets) if 100 * both[i] >= 75 * (len(s) + len(sets[7]) - both[i])]


def test_repeated_passages_go(docs, texts):
    data = [(t or "").encode() for t in texts]
    windows = Counter(t[i : i + 400] for t in data for i in range(len(t) - 399))
    for row in repeated_passages.remove_repeated_passages(docs).collect():
        text = data[row.doc_id // 10]
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if windows[text[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        spans = len([part for part in bytes(gone).split(b"\0") if part])
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), sum(gone), spans)
        assert bytes(row.kept) == bytes(c for c, g in zip(text, gone) if not g)


def test_short_passages_of_many_words_go(spark):
    rng = np.random.default_rng(5)

    def words(n):
        return [f"{w:x}" for w in rng.integers(16, 1 << 16, n)]

    passage, shorter = words(51), words(50)
    texts = [" ".join(words(30) + part + words(30)) for part in (passage, shorter, shorter)] + ["\n".join(["é", *passage, "è"])]
    assert len(" ".join(passage)) < 300
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.kept_text for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").withColumnRenamed("text", "kept_text").collect()}
    assert kept == {0: texts[0].replace(" ".join(passage), ""), 1: texts[1], 2: texts[2], 3: "é\n\nè"}


def test_window_can_be_shorter(docs, texts):
    data = [(t or "").encode() for t in texts]
    windows = Counter(t[i : i + 150] for t in data for i in range(len(t) - 149))
    for row in repeated_passages.remove_repeated_passages(docs, window=150).collect():
        text = data[row.doc_id // 10]
        gone = {j for i in range(len(text) - 149) if windows[text[i : i + 150]] > 1 for j in range(i, i + 150)}
        assert bytes(row.kept) == bytes(c for j, c in enumerate(text) if j not in gone)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_documents_come_without_their_repeated_passages(spark):
    folder, passage = run_folder(spark, "test"), "".join(chr(97 + i * i % 23 % 19) + str(i) for i in range(200))  # made up for the test
    texts = [f"first {passage}", f"{passage} second", "third", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    rows = repeated_passages.documents_without_repeats(spark, folder).collect()
    assert {r.doc_id: r.text for r in rows} == {0: "first ", 1: " second", 2: "third", 3: ""}


def one_word_edits(a, b):
    """The edits between two lines of as many words."""
    return sum(edit_distance(x, y) for x, y in zip(a.split(), b.split()) if x != y)


def test_few_links_take_few_tasks(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (7, 8)], "a long, b long")
    wanted = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        found = components(links)
        assert found.rdd.getNumPartitions() < 2 * 40
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)]


def test_comparing_passages_takes_little_memory():
    rng = np.random.default_rng(9)
    texts = [rng.integers(97, 123, 760, dtype=np.uint8).tobytes() for _ in range(3000)]  # made up for the test
    texts[1] = texts[0]
    rows = pd.DataFrame({"text_key": range(3000), "first": 5, "offset": 360, "region_text": texts, "key": 1})
    tracemalloc.start()
    try:
        found = repeated_passages._equal_windows(rows, 400)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.values.tolist() == [[0, 5, 765], [1, 5, 765]]
    assert peak < 4 * sum(map(len, texts))
