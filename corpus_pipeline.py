"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source table directory.
All stages except the last preserve their input columns. Rows with null or duplicate IDs are processed
like any others, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.llm import language_id, line_dedup, near_dedup, pii
from backsight.llm.queries import build_packing_layout, read_table
from backsight.sources.scratch import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language ID models on the labelled documents, then drop texts that match no language or have no letters."""
    models = language_id.train_language_models(docs)
    return docs.where(~language_id.predict_language(spark, models)["rejected"])


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank as a result."""
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    deduped_df = line_dedup.remove_duplicate_line_runs(nested_df).where(
        (F.col("lines_deleted") == 0) | F.col("text").rlike(r"\S")
    )
    columns = [
        name if name == "text" else F.col("rest")[name].alias(name)
        for name in docs.columns
    ]
    return _recompute_char_counts(deduped_df.select(columns))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type. No documents are dropped, and null text stays null."""
    return _recompute_char_counts(
        pii.redact_pii(docs, pii.train_pii_tagger(pii.label_by_patterns(docs)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null text is treated as empty."""
    return build_packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared staging directory."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), stage_name)
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
