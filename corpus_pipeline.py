"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, pack.

Each stage consumes the output of the previous one. All but the last preserve their input columns, including extra
ones, and return an empty DataFrame for empty input. Nulls in columns other than ``text`` do not affect filtering.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.llm.decontamination import drop_contaminated
from reshelve.llm.frames import read_table, unpack_rows, working_steps
from reshelve.llm.near_duplicates import drop_near_duplicates
from reshelve.llm.packing import pack_documents
from reshelve.llm.quality import drop_low_quality, fit_quality_model
from reshelve.llm.suffix_array import remove_repeated_strings
from reshelve.storage.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the base rules and a quality model fit on the labels in ``sf_dir``. Drops null and empty texts."""
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per cluster (80% similarity on five-word shingles).

    Duplicate rows are collapsed too. Null and empty texts never match and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte substring, update ``n_chars``, and drop documents that become empty.

    All copies of a duplicate row of at least that length are therefore dropped. Texts with no repeated substring,
    including null and empty ones, are unchanged.
    """
    deduped_df = remove_repeated_strings(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_unchanged = F.size("removed_spans") == 0
    updates = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    columns = {
        name: F.when(is_unchanged, F.col("row")[name]).otherwise(value)
        for name, value in updates.items()
        if name in docs.columns
    }
    return unpack_rows(
        deduped_df.filter(is_unchanged | (F.col("kept_text") != "")), **columns
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's chunks, with their token ids, into 1024-token sequences. Null text is treated as empty."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_strings),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with working_steps(spark) as persist_result:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(packing_stage(spark, docs, sf_dir))
