"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  All but the last
return the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokomart.llm.encoding import tokenizer_text
from tokomart.llm.line_dedup import remove_repeated_lines
from tokomart.llm.packing import pack_examples
from tokomart.llm.repeated_passages import remove_repeated_passages
from tokomart.llm.shingle_join import near_duplicate_groups
from tokomart.llm.toxicity import score_severity, severity_grades, train_severity
from tokomart.operators.lookup import fits_broadcast
from tokomart.session import run_folder

#: Passages of so many words are cut where they occur again, even if they are short in bytes.
PASSAGE_WORDS = 51
#: Lines are cut from so many occurrences on; rarer ones may come from whole copies, which the next stage drops.
LINE_REPEATS = 10


def _with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """``docs`` with a new text and its length, in the order of ``columns``."""
    changed = {"text": F.col(text)} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in columns else {})
    return docs.withColumns(changed).select(columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose expected severity is that of toxic text."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train_severity(docs, severity_grades(labels))
    return score_severity(docs, model).where(~F.col("toxic")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that many documents repeat, and drop documents that held nothing else."""
    cut = remove_repeated_lines(docs, repeats=LINE_REPEATS)
    return _with_text(cut.where("n_removed_lines = 0 or length(text) > 0"), "text", docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones, the one with the smallest id."""
    groups = near_duplicate_groups(docs).checkpoint()
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(F.broadcast(dropped) if fits_broadcast(dropped) else dropped, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that occur more than once, and drop documents that held nothing else."""
    cut = remove_repeated_passages(docs, words=PASSAGE_WORDS)
    return _with_text(cut.where("n_removed = 0 or length(kept_text) > 0"), "kept_text", docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_examples(docs, tokenizer_text("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, saving what each one keeps."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
