"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept: poor texts go, repeated lines
go, one document of each group of near-copies stays, personal data is masked,
and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm import jobs, line_copies, near_copies, packing, personal_data, quality_rules
from gaugeflow.llm.scratch import new_folder, stored


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` counted again after a change of the texts."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality_rules.keep_good_texts(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier document or line has; those left without words go."""
    return _counted(line_copies.drop_repeated_lines(docs)).where(F.col("text").rlike(r"\S"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return near_copies.drop_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _counted(personal_data.mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences with their token ids; those of one length share a ``bucket``."""
    pieces = jobs.packed_sequences(docs.select("doc_id", "text"))
    return pieces.select("doc_id", "piece", F.col("piece.length").alias("bucket"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("PII", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written before the next stage reads it.

    The sequences are written to one folder for each length.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    sequences, path = pack_sequences(spark, docs, sf_dir), new_folder(spark, "sequences")
    packing.write_buckets(sequences, path)
    return spark.read.schema(sequences.schema).parquet(path)
