"""Queries that run each corpus operator with production settings on the full tables in a folder.

Where an operator outputs text or token ids, its query returns their SHA-256 instead, so runs
can be compared without storing another copy of the corpus.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lower, lpad, sha2, size

from pitchlake.llm.bpe import encode_and_decode
from pitchlake.llm.context_mixing import build_context_scorer, train_context_model
from pitchlake.llm.frames import assign_fold, text_bytes
from pitchlake.llm.line_dedup import drop_common_lines
from pitchlake.llm.neighbour_graph import build_graph
from pitchlake.llm.neighbour_search import search
from pitchlake.llm.packing import pack
from pitchlake.llm.quality_classifier import (
    is_held_out,
    score_quality,
    train_quality_model,
)
from pitchlake.llm.quality_rules import apply_quality_rules, train_line_crf
from pitchlake.llm.simhash import find_near_duplicate_groups
from pitchlake.llm.substring_dedup import remove_repeated_passages
from pitchlake.llm.tables import read_documents, read_table
from pitchlake.llm.token_counts import count_tokens
from pitchlake.llm.unigrams import count_words, score_unigrams
from pitchlake.llm.vocabulary import tokenizer_path

CONTEXT_TOKENS = 2048


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode each text with the 50k byte-level vocabulary, then decode the token ids."""
    vocab_path = tokenizer_path("byte_bpe_50k.json", tokenizers)
    return encode_and_decode(read_documents(spark, folder), vocab_path).select(
        "doc_id",
        expr("length(packed_ids) DIV 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 512 to 4,096 tokens, using the 49k word vocabulary."""
    vocab_path = tokenizer_path("word_bpe_49k.json", tokenizers)
    return pack(count_tokens(read_documents(spark, folder), vocab_path))


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count tokens with the 49k word vocabulary and flag texts that exceed the context window."""
    vocab_path = tokenizer_path("word_bpe_49k.json", tokenizers)
    return count_tokens(read_documents(spark, folder), vocab_path).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Compute SimHash over three-word shingles and group texts within Hamming distance 3."""
    groups = find_near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, folder, "embeddings")
    return search(
        build_graph(embeddings), embeddings.where(col("vec_id") % 20 == 0), k=20
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's quality metrics and whether it passes the quality rules."""
    docs = read_documents(spark, folder)
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_quality_rules(docs, train_line_crf(docs)).select(
        "doc_id", *metric_columns, "base_failed", "kept", "content_share"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text with context-mixing and unigram models trained on six of seven folds."""
    docs = read_documents(spark, folder).select(
        "doc_id", (assign_fold(7) == 2).alias("held_out"), "text"
    )
    train_docs = docs.where(~col("held_out"))
    joined, context_scorer = build_context_scorer(docs, train_context_model(train_docs))
    baseline_columns = ["n_tokens", "n_known", "train_tokens", "base_score"]
    return score_unigrams(
        joined, count_words(train_docs), alongside=context_scorer
    ).select("doc_id", "held_out", *baseline_columns, "score", "bits_per_byte")


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarise each result."""
    return remove_repeated_passages(read_documents(spark, folder)).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        (length(text_bytes()) - length("kept_bytes")).cast("long").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text's quality with a model trained on four of five folds."""
    docs = read_documents(spark, folder)
    held_out = is_held_out()
    model = train_quality_model(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate long lines shared by at least three documents, keeping each in only one."""
    return drop_common_lines(read_documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )
