"""Corpus jobs over a folder of Parquet tables: each applies one operator and digests its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm import chat_format, decontamination, page_text, pieces, quality_classifier, quality_rules, sharding, simhash, token_files, token_pairs, url_filters
from tripwright.session import job_path, load

#: Addresses that are allowed or blocked whatever their pages hold.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Documents with a lower probability of good quality are rejected.
QUALITY_CUTOFF = 0.3


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(load(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is text of benchmark items, and of which."""
    found = decontamination.contamination(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
    ids = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and the verdict of the quality rules for every document."""
    found = quality_rules.quality_verdicts(load(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, whose labels are never learnt."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def quality_model(spark: SparkSession, folder: str) -> quality_classifier.QualityModel:
    """Quality model learnt from the labels outside the held-out fifth."""
    labels = load(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return quality_classifier.train(load(spark, folder, "documents"), labels)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality for every document, learnt from labels outside the held-out fifth."""
    docs, model = load(spark, folder, "documents"), quality_model(spark, folder)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_CUTOFF).cast("int"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block every page by its address; unwanted pages are those labelled poor or toxic."""
    labels = load(spark, folder, "labels").select(F.col("doc_id").alias("id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    return url_filters.judge_pages(load(spark, folder, "pages"), labels, URL_RULES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 24 and its place there, and its shard once a region with one more is added."""
    tree = sharding.even_tree(24)
    placed = sharding.shard_documents(load(spark, folder, "documents"), tree, sharding.with_new_region(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: turns, trained text and length of each."""
    def digest(texts: Column) -> Column:
        return F.sha2(F.array_join(texts, "").cast("binary"), 256)

    read = chat_format.format_conversations(turns).select(
        "conv_id",
        chat_format.formatted_text(F.col("segments")).alias("formatted"),
        chat_format.trained_texts(F.col("segments")).alias("trained"),
    ).withColumn("turns", chat_format.read_turns(F.col("formatted")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        digest(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))).alias("turns_sha256"),
        F.length(F.array_join("trained", "")).cast("bigint").alias("loss_chars"),
        digest(F.col("trained")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to SentencePiece ids and decode it again."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode(load(spark, folder, "documents").select("doc_id", "text"), model)
    return pieces.decode(encoded.select("doc_id", "ids"), model).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of all documents as binary files and read each document back."""
    target = job_path(spark, "token_files")
    token_files.write_token_files(load(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 2, target)
    n_tokens = (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens")
    return token_files.read_token_files(spark, target).select(F.col("id").alias("doc_id"), "start", n_tokens, F.crc32("tokens").alias("ids_crc32"))


def document_token_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Align the byte-level and SentencePiece tokens of every document, and weigh the pairs by their counts in all."""
    aligned = token_pairs.align_documents(load(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return aligned.select("doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page."""
    return page_text.extract_texts(load(spark, folder, "pages").select("page_id", "url", "html"))
