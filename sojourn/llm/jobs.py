"""Jobs that run each operator on a full corpus with its production settings.

A job takes a SparkSession and a directory containing ``documents.parquet``. It returns a compact
summary of the operator's output, with large columns replaced by hashes, for comparing runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, length, lower, lpad, sha2, size

from sojourn.functions.columns import with_columns_evaluated_once
from sojourn.llm.corpus import doc_id, read_table
from sojourn.llm.decontamination import find_contamination
from sojourn.llm.harmonic import pack_harmonic
from sojourn.llm.language import identify_languages, train_language_model
from sojourn.llm.minhash import cluster_near_duplicates
from sojourn.llm.pii import find_personal_data
from sojourn.llm.repeats import remove_repeats
from sojourn.llm.secret_scan import find_secrets, learn_identifiers
from sojourn.llm.simhash import cluster_by_simhash
from sojourn.llm.spans import format_spans, filter_by_kind
from sojourn.llm.stored_levels import RepeatIndex
from sojourn.llm.token_matrices import pack_best_fit, write_matrices
from sojourn.llm.tokens import count_tokens
from sojourn.operators.joins import lookup_join, force_shuffle_join
from sojourn.sources.scratch import new_scratch_path

# Tokenizer files in TOKENIZER_DIR and their end-of-document token ids.
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 50256


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 100+ bytes; return per-document counts and a hash of the rest."""
    return remove_repeats(read_table(spark, data_dir), min_length=100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def cleaned_crawl(
    spark: SparkSession, data_dir: str, *, index: str, batch: int
) -> DataFrame:
    """Deduplicate passages in a new crawl, both within it and against earlier crawls.

    The ``index`` directory covers the crawls numbered below ``batch`` and is updated to include
    this one. The result contains the retained bytes rather than their hash.
    """
    return RepeatIndex(spark, index).add(batch, read_table(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain items from ``benchmark.parquet`` and count the matches.

    ``containment`` is the maximum over a document's matched items, or 0 if it has none.
    """
    docs = read_table(spark, data_dir)
    matches_by_doc = find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).groupBy("doc_id")
    totals = matches_by_doc.agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    return (
        lookup_join(docs.select(doc_id()), force_shuffle_join(totals), ["doc_id"])
        .fillna(0, ["n_items", "containment"])
        .select(
            "doc_id",
            (col("n_items") > 0).alias("contaminated"),
            "n_items",
            "containment",
        )
    )


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from language ID training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the documents that are not ``held_out``."""
    docs = read_table(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    pieces = pack_harmonic(
        read_table(spark, data_dir), WORD_TOKENIZER, end_id=WORD_END_ID
    )
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def token_counts(spark: SparkSession, data_dir: str, *, limit: int = 512) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than ``limit`` tokens."""
    counts = count_tokens(read_table(spark, data_dir), BYTE_TOKENIZER)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash for the four most common kinds."""
    detections = find_personal_data(read_table(spark, data_dir))
    return _summarize_spans(detections, ("email", "ip", "card", "phone"))


def token_matrices(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus as token id matrices and return a manifest of the rows written.

    If ``folder`` is omitted, the files are temporary and last until the application ends.
    """
    packed = pack_best_fit(
        read_table(spark, data_dir), BYTE_TOKENIZER, end_id=BYTE_END_ID
    )
    written_rows = write_matrices(packed, folder or new_scratch_path(spark))
    checksums = {f"{name}_crc32": crc32(name) for name in ("input_ids", "position_ids")}
    return written_rows.withColumns(checksums).drop("input_ids", "position_ids")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are linked if their fingerprints are within a Hamming distance of 2.
    """
    components = cluster_by_simhash(
        read_table(spark, data_dir), shingle_words=3, radius=2
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def minhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir), threshold=0.8)


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, with counts and a hash for those in a known format."""
    docs = read_table(spark, data_dir)
    return _summarize_spans(
        find_secrets(docs, learn_identifiers(docs)), ("assign", "access", "hex")
    )


def _summarize_spans(detections: DataFrame, kinds: Sequence[str]) -> DataFrame:
    spans = col("all_spans")
    return with_columns_evaluated_once(detections, all_spans=col("spans")).select(
        "doc_id",
        *(
            size(filter_by_kind(spans, kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(spans, *kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


JOBS = {
    job.__name__: job
    for job in (
        document_languages,
        repeated_passages,
        cleaned_crawl,
        simhash_components,
        minhash_classes,
        benchmark_contamination,
        personal_data,
        leaked_secrets,
        token_counts,
        packed_sequences,
        token_matrices,
    )
}
