"""Pipeline that turns a raw corpus into packed training sequences.

The input directory contains ``documents.parquet`` and ``labels.parquet``, which labels a subset
of the documents. Every stage except the last preserves its input columns. Each stage's output is
materialized as Parquet in the shared directory and read back by the next stage.

Empty input produces empty output. Columns other than ``doc_id``, ``text`` and ``n_chars`` pass
through unchanged regardless of name, including nulls. Long texts are never truncated. Duplicate
rows are processed identically until the third stage deduplicates them, and rows with a null ID
are retained unless they duplicate other rows. Tokenization uses ``word_bpe_49k.json`` from the
directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, struct, when

from pitchlake.llm.frames import materialize_to_parquet
from pitchlake.llm.line_dedup import drop_common_lines
from pitchlake.llm.packing import pack
from pitchlake.llm.quality_classifier import (
    is_held_out,
    score_quality,
    train_quality_model,
)
from pitchlake.llm.simhash import drop_near_duplicates
from pitchlake.llm.substring_dedup import remove_repeated_passages
from pitchlake.llm.tables import read_documents, read_table
from pitchlake.llm.token_counts import count_tokens
from pitchlake.llm.vocabulary import tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty text."""
    train_labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    scored = score_quality(_nest_columns(docs), train_quality_model(docs, train_labels))
    return _unnest_columns(scored.where("predicted = 1"), docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each common line in only one document. Documents left empty are retained."""
    return _replace_text(drop_common_lines(_nest_columns(docs)), col("kept_text"), docs)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, respecting character boundaries."""
    deduplicated = remove_repeated_passages(_nest_columns(docs), whole_characters=True)
    return _replace_text(deduplicated, col("kept_bytes").cast("string"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences. A document with no tokens gets a row but no position."""
    return pack(count_tokens(docs, tokenizer_path("word_bpe_49k.json")))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("suffix_array_dedup", dedup_passages),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so stage outputs cannot overwrite them."""
    escaped_names = [name.replace("`", "``") for name in docs.columns if name != "text"]
    return docs.select(
        "doc_id", "text", struct([f"`{name}`" for name in escaped_names]).alias("row")
    )


def _unnest_columns(df: DataFrame, docs: DataFrame, **overrides: Column) -> DataFrame:
    columns = {"text": col("text"), **overrides}
    return df.select(
        [columns.get(name, col("row")[name]).alias(name) for name in docs.columns]
    )


def _replace_text(df: DataFrame, new_text: Column, docs: DataFrame) -> DataFrame:
    """Replace ``text``, recompute ``n_chars`` and unnest the columns. Null text stays null."""
    df = df.withColumn("text", when(isnotnull("text"), new_text))
    return _unnest_columns(df, docs, n_chars=length("text").cast("long"))
