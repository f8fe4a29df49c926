"""Turn raw documents into packed training sequences, one written table a stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecast.llm.exact_dedup import exact_groups, normalised
from slicecast.llm.ngram_join import similar_groups
from slicecast.llm.packing import pack, token_pieces
from slicecast.llm.quality import score_quality
from slicecast.llm.substring_dedup import remove_repeats
from slicecast.llm.tables import read, written
from slicecast.llm.tokens import tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality scorer accepts."""
    return score_quality(docs).where("good").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal text."""
    kept = exact_groups(docs).where("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256")
    rows = docs.withColumn("_digest", F.sha2(normalised(F.col("text")), 256))
    same = rows["doc_id"].eqNullSafe(kept["kept_id"]) & (rows["_digest"] == kept["text_sha256"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_digest"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of similar ones; a document without id stays."""
    gone = similar_groups(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand in an earlier one; those with nothing left go."""
    cut = remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    changed = F.col("n_removed") > 0
    columns = {"text": F.when(changed, F.col("kept_text")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(changed, F.length("kept_text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.withColumns(columns).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each piece of each document, and where it stands in which training sequence.

    Places are dealt to row numbers, so that the ids are shuffled only once.
    """
    pieces = written(token_pieces(docs, tokenizer_file("byte_bpe_50k.json")).withColumn("row", F.monotonically_increasing_id()), "packing")
    places = pack(pieces.select("row", "length")).select("row", "sequence_id", "offset")
    return pieces.join(places, "row").drop("row")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("substring dedup", cut_repeats),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each reads what the one before has written."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
