"""Queries that run each corpus operator on a full table, replacing large outputs with digests.

Each query takes a SparkSession and a directory with the Parquet tables ``documents`` (doc_id, text,
lang, source, n_chars), ``pages`` (page_id, url, html) and ``labels`` (doc_id, quality).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarscope.llm import fingerprints
from cellarscope.llm.bpe import decode_ids, encode_texts
from cellarscope.llm.frames import limit_arrow_batches
from cellarscope.llm.language import fit_language_model
from cellarscope.llm.near_duplicates import label_near_duplicates
from cellarscope.llm.outliers import fit_outlier_model
from cellarscope.llm.packing import SequenceLimits, pack_examples
from cellarscope.llm.pieces import tokenize_and_chunk
from cellarscope.llm.quality import fit_quality_model
from cellarscope.llm.repeats import remove_repeats
from cellarscope.llm.signatures import SimilarityConfig
from cellarscope.llm.statistics import with_statistics
from cellarscope.llm.templates import extract_main_text
from cellarscope.llm.urls import build_url_index
from cellarscope.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from cellarscope.runtime import checkpoint, create_local_df
from cellarscope.sources.catalog import get_table_path

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"

# URL filter rules as (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table, limiting the session's Arrow batch size to handle long texts."""
    limit_arrow_batches(spark)
    return spark.read.parquet(get_table_path(data_dir, table_name))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1024-token sequences and return each chunk's placement."""
    limits = SequenceLimits()
    chunks_df = tokenize_and_chunk(
        _texts(spark, data_dir), resolve_tokenizer_path(TOKENIZER), limits.tokens
    )
    checksums_df = chunks_df.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_examples(checksums_df, limits).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "segment",
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document statistics and flag failed checks and outliers by language and source."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "lang", "source")
    stats_df = checkpoint(with_statistics(docs).drop("text"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    flagged_df = fit_outlier_model(stats_df).flag(stats_df)
    return flagged_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    extracted_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_template")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    vocabulary = Vocabulary.read(resolve_tokenizer_path(RANKS))
    return decode_ids(
        encode_texts(_texts(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of four-word shingles."""
    return label_near_duplicates(
        _texts(spark, data_dir), SimilarityConfig(shingle_words=4)
    ).drop("text")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and compare it to a half-rewritten copy and the next document."""
    return fingerprints.measure_edit_response(_texts(spark, data_dir)).select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprints.sketch_to_hex(F.col("sketch")).alias("fingerprint"),
        fingerprints.sketch_to_hex(F.col("edited_sketch")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
        "in_edited",
        "in_next",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", "lang", _is_held_out(3, 1)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and summarize the result per document."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    rules_df = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts_df = build_url_index(rules_df).judge(read_corpus(spark, data_dir, "pages"))
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, holding out a quarter of the labels."""
    docs = _texts(spark, data_dir)
    held_out = _is_held_out(4, 2)
    model = fit_quality_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select("doc_id", held_out, "score", "predicted")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string maps to ``fold``. Null ids are never held out."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold).alias("held_out")
