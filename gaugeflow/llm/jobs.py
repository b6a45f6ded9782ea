"""The training-data operators applied to the tables of a folder.

Each job takes ``(spark, folder)``, reads whole tables and returns one row
for each document, piece, page or vector, with digests in place of long
texts where a digest is enough to compare results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm import (
    byte_pairs, credentials, curriculum, line_copies, manifest, packing, personal_data, quality_rules, shards,
    token_alignment, web_archives,
)
from gaugeflow.llm import near_copies as near_copies_of
from gaugeflow.llm import vector_copies as vector_copies_of
from gaugeflow.llm.scratch import new_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of each document."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = _table(spark, folder, "documents").select(
        "doc_id", byte_pairs.encode_text(ranks)("text").alias("ids")
    )
    decoded = encoded.select("doc_id", "ids", byte_pairs.decode_ids(ranks)("ids").alias("bytes"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def _span_list(spans: str) -> Column:
    """``kind:start:end`` of an array of spans, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def _count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: pattern matches by kind, and all spans with those of the field."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_entity_field(docs))
    return found.select("doc_id", "found.*").select(
        "doc_id",
        *(_count_of("base", kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(_span_list("base"), 256).alias("base_sha256"),
        _span_list("spans").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return quality_rules.judge_quality(docs).select("doc_id", "quality.*")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: pattern matches, and all spans with the live-looking tokens.

    A document's source is its owner, its source and language its repository.
    """
    found = credentials.find_secrets(
        _table(spark, folder, "documents"),
        owner="source", repository=F.concat_ws("/", "source", "lang"), keep=("doc_id",),
    )
    return found.select("doc_id", "secrets.*").select(
        "doc_id",
        *(_count_of("base", kind).alias(f"n_{kind}") for kind in credentials.KINDS[:3]),
        F.sha2(_span_list("base"), 256).alias("base_sha256"),
        _span_list("spans").alias("spans"),
        "n_live",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The binary-length pieces of each document's tokens, each a sequence of its own."""
    # Ids of sequences follow from the input's partitions and need no shuffle.
    return packed_sequences(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        "piece.start",
        "piece.length",
        F.crc32("piece.ids").alias("ids_crc32"),
        "piece.doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def packed_sequences(docs: DataFrame) -> DataFrame:
    """The packed pieces of ``docs`` with their token ids, in the column ``piece``."""
    return packing.pack_documents(docs, _tokenizer("word_bpe_49k.json"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of each document among texts that share 80 % of their five-word sequences."""
    groups = near_copies_of.near_copy_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", "class_id", "n_links", "kept")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that repeat an earlier line of the corpus, and how many those were."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_copies.drop_repeated_lines(docs, removed="n_removed_lines")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in forty shards of equal row counts that keep equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.md5(text.cast("binary")).alias("text_md5"),
    )
    return shards.assign_shards(docs, link="text_md5").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What compressed archives of all pages hold, read back: type, size and digest of each record."""
    path = new_folder(spark, "archives")
    web_archives.write_archives(_table(spark, folder, "pages"), path)
    return web_archives.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def vector_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of at least 0.9."""
    return vector_copies_of.near_vectors(_table(spark, folder, "embeddings"))


def row_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document in a Merkle tree, and whether its proof still holds for an altered copy.

    The altered copies, a third of all by id, have their text in lower case (A to Z).
    """
    letters = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    seen = F.when(altered, F.translate("text", letters, letters.lower())).otherwise(F.col("text"))
    values = ("doc_id", "source", "lang", "n_chars")
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        "lang",
        manifest.row_digest(*values, "text").alias("leaf"),
        F.when(altered, manifest.row_digest(*values, seen)).alias("seen_leaf"),
    )
    proved = manifest.prove_rows(docs, leaf="leaf", group="lang", order="doc_id")
    folded = manifest.fold(F.coalesce("seen_leaf", "leaf"), F.col("proof.path"))
    return proved.select(
        "doc_id",
        "leaf",
        "proof.subroot",
        "proof.root",
        manifest.path_digest(F.col("proof.path")).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a training mix takes from each document, in the order in which it first takes some."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = curriculum.mix_sources(docs).select("doc_id", "mix.*")
    first = F.get("draws", F.lit(0))["position"]
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", F.size("draws").alias("n_draws"), first.alias("position")
    ).orderBy(F.asc_nulls_last("position"), "doc_id")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how common the pairs are that end together."""
    summarise = token_alignment.summarise_tokens(_tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    tokens = _table(spark, folder, "documents").select("doc_id", summarise("text").alias("tokens"))
    return token_alignment.weigh_links(tokens.select("doc_id", "tokens.*")).select(
        "doc_id", "n_a", "n_b", "n_groups", "weights.*", "groups_sha256"
    )
