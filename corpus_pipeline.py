"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input directory.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sojourn.llm.corpus import read_table, store
from sojourn.llm.decontamination import drop_contaminated
from sojourn.llm.harmonic import pack_harmonic
from sojourn.llm.jobs import WORD_END_ID, WORD_TOKENIZER, with_checksums
from sojourn.llm.language import drop_rejected, train_language_model
from sojourn.llm.pii import redact_personal_data
from sojourn.llm.simhash import drop_near_duplicates


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, a language not in ``lang``, or an even mix of languages."""
    return drop_rejected(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from ``benchmark.parquet``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def blank_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder labels and recompute ``n_chars`` if present."""
    redacted_df = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 4,096-token sequences, returning segments with their ids."""
    return with_checksums(pack_harmonic(docs, WORD_TOKENIZER, end_id=WORD_END_ID))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", blank_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet``, each written to the shared folder and reread."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir)).rows
    return docs
