"""Reports over a directory of corpus tables. Each runs one operator with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.llm.decontamination import flag_contamination
from reshelve.llm.frames import read_table, text_bytes
from reshelve.llm.license_templates import BASE_PHRASES
from reshelve.llm.licenses import scan_licenses
from reshelve.llm.near_duplicates import ChosenPathConfig, cluster_near_duplicates
from reshelve.llm.packing import pack_documents
from reshelve.llm.passages import remove_repeated_passages
from reshelve.llm.quality import fit_quality_model, score_quality
from reshelve.llm.spans import total_length
from reshelve.llm.suffix_array import remove_repeated_strings
from reshelve.llm.token_counts import length_histogram


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("long")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document segment after packing into 1024-token sequences."""
    return pack_documents(_read_documents(spark, data_dir), keep_ids=False)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base license phrase matches, plus the labels and coverage of all matched templates."""
    base_matches = F.filter(
        "matches",
        lambda match: match["template"].isin(*(phrase.name for phrase in BASE_PHRASES)),
    )
    scanned = scan_licenses(_read_documents(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        _array_size("base").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        F.col("coverage").alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the base rules and a model trained on ``labels``."""
    docs = _read_documents(spark, data_dir)
    scored = score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *stat_columns, "base_failed", "kept", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated, and by which benchmark item."""
    return flag_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).drop("text")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's passage overlap with other documents, and its text without previously seen passages."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        (F.size("repeated_spans") > 0).alias("has_repeats"),
        _array_size("repeated_spans").alias("n_passages"),
        total_length("repeated_spans").alias("n_repeated_bytes"),
        total_length("removed_spans").alias("n_removed_bytes"),
        F.col("kept_text").alias("text"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster at an 85% similarity threshold on three-word shingles."""
    return cluster_near_duplicates(
        _read_documents(spark, data_dir),
        ChosenPathConfig(shingle_words=3, min_percent=85),
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, and a digest of the remainder."""
    return remove_repeated_strings(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        total_length("removed_spans").alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report document counts by token length, with the totals, quantile and truncated total at each length."""
    return length_histogram(_read_documents(spark, data_dir))
