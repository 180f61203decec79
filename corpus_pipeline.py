"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory. All but
the last preserve their input columns. Each stage's output is materialized as Parquet and read back,
so executor loss never recomputes an earlier stage. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarscope.llm.frames import AliasedFrame, limit_arrow_batches
from cellarscope.llm.language import UNDETERMINED, fit_language_model
from cellarscope.llm.near_duplicates import drop_near_duplicates
from cellarscope.llm.packing import SequenceLimits, pack_examples
from cellarscope.llm.pieces import tokenize_and_chunk
from cellarscope.llm.quality import fit_quality_model
from cellarscope.llm.queries import TOKENIZER, read_corpus
from cellarscope.llm.repeats import remove_repeats
from cellarscope.llm.vocabulary import resolve_tokenizer_path
from cellarscope.runtime import new_run_dir

MIN_LANGUAGE_SCORE = 0.05


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table.

    Null text is treated as empty, and duplicate rows get the same prediction. If there are no
    negative training examples, all documents are kept.
    """
    model = fit_quality_model(docs, read_corpus(spark, sf_dir, "labels"))
    aliased = _open(spark, docs)
    return aliased.finish(
        model.score(aliased.frame, text_col=aliased.name("text")).filter(
            "predicted = 1"
        )
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently identified as one of the languages in the ``lang`` column.

    Null texts and texts with no letters are dropped. Prediction uses only the text, so a document
    with a null or incorrect ``lang`` may be kept. If no document has a language, all are kept.
    """
    aliased = _open(spark, docs)
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return aliased.finish(
        model.predict(aliased.frame, aliased.name("text")).filter(is_confident)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (80% similarity on five-word shingles).

    Exact duplicate rows are reduced to one, null IDs sort last, and texts with no words are never
    grouped.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that also occur in a lower-ID document, and update ``n_chars``.

    Multi-byte characters are never split. Documents left with no words after removal are dropped;
    those with nothing to remove, including null texts, are unchanged. Null IDs sort last.
    """
    aliased = _open(spark, docs)
    column_kwargs = {"id_col": aliased.name("doc_id"), "text_col": aliased.name("text")}
    deduped_df = remove_repeats(aliased.frame, whole_characters=True, **column_kwargs)
    has_removals = F.size("removed_spans") > 0
    remaining_text = F.col("kept_bytes").cast("string")
    updates = {
        aliased.name(column): F.when(has_removals, value).otherwise(aliased[column])
        for column, value in (
            ("text", remaining_text),
            ("n_chars", F.length(remaining_text)),
        )
    }
    return aliased.finish(
        deduped_df.filter(~has_removals | remaining_text.rlike(r"\S")).withColumns(
            updates
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks into 1024-token sequences.

    All rows are packed, including duplicates and null IDs; null text yields only the end token.
    Each chunk has ``doc_id``, ``start``, ``length``, ``token_ids``, ``sequence_id`` and ``offset``
    columns. Use ``assemble_sequences`` to concatenate the chunks into padded rows.
    """
    aliased = _open(spark, docs)
    limits = SequenceLimits()
    texts_df = aliased.frame.select(
        aliased["doc_id"].alias("doc_id"), aliased["text"].alias("text")
    )
    return pack_examples(
        tokenize_and_chunk(texts_df, resolve_tokenizer_path(TOKENIZER), limits.tokens),
        limits,
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to a new shared directory."""
    docs = read_corpus(spark, sf_dir)
    run_dir = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{run_dir}/{name}")
    return docs


def _open(spark: SparkSession, docs: DataFrame) -> AliasedFrame:
    limit_arrow_batches(spark)
    return AliasedFrame(docs)
