"""Queries that run each operator on a full table in a data directory, using production settings.

Large outputs, such as token ids and spans, are reduced to digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backsight.llm import (
    byte_bpe,
    exact_dedup,
    language_id,
    line_dedup,
    near_dedup,
    neighbours,
    packing,
    pii,
    token_files,
    url_filter,
)
from backsight.llm.tokenizing import vocabulary_path
from backsight.sources.scratch import new_folder

SEQUENCE_TOKENS = 4096
URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory `<table>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page with `URL_RULES`, falling back to a tree model trained on the rule-labelled URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.train_url_model(url_filter.label_by_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, model, URL_RULES).drop("url")


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's offset, length and checksum."""
    output_dir = new_folder(spark, "token-files")
    tokenizer_path = vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_path, end_id=0
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a PII summary per document: base span counts by kind, a base span digest, and all detected spans."""
    docs = read_table(spark, data_dir, "documents")
    pii_df = pii.find_pii(docs, pii.train_pii_tagger(pii.label_by_patterns(docs)))

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter("pii.base_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    digest = F.sha2(format_spans("pii.base_spans"), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_base_spans, pii.PII_KINDS),
        digest,
        format_spans("pii.spans").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language. A quarter of the documents, flagged `held_out`, are excluded from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    models = language_id.train_language_models(
        docs.where("doc_id IS NOT NULL AND NOT held_out")
    )
    return language_id.identify_languages(
        docs.select("doc_id", "held_out", "text"), models
    ).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its exact-duplicate group and that group's canonical document."""
    return exact_dedup.find_duplicate_groups(read_table(spark, data_dir, "documents"))


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    ranks_path = vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    token_ids = F.col("round_trip.token_ids")
    return byte_bpe.round_trip(
        read_table(spark, data_dir, "documents"), ranks_path
    ).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", token_ids.cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("round_trip.decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk after packing into 4096-token sequences."""
    return build_packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences, replacing each chunk's token ids with a checksum."""
    tokenizer_path = vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    chunks_df = packing.chunk_documents(
        docs, tokenizer_path, end_id=1, capacity=SEQUENCE_TOKENS
    )
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its near-duplicate cluster."""
    return near_dedup.cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the number of lines removed."""
    return line_dedup.remove_duplicate_line_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
