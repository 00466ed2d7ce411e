"""Queries that run each operator with its production settings, as functions of `(spark, data_dir)`.

`data_dir` contains `documents.parquet`, `labels.parquet` and `embeddings.parquet`. Where an operator
returns texts or token ids, its query reports their sizes and checksums. The `sql` directory has
reference SQL for some of the queries, and the tests compare the results.
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2

from hygrolake.llm import (
    exact_dedup,
    line_dedup,
    near_dedup,
    packing,
    piece_codec,
    quality,
    substring_dedup,
)
from hygrolake.llm.corpus import text_bytes
from hygrolake.llm.neighbours import find_nearest_neighbours
from hygrolake.llm.sharding import assign_hilbert_shards
from hygrolake.llm.tokens import tokenize_into_pieces
from hygrolake.llm.toxicity import ToxicityModel
from hygrolake.sources.scratch import materialize

PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the TOKENIZER_DIR environment variable."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}."
        )
    return os.path.join(directory, name)


def sql_definition(name: str) -> str:
    """Load the reference DuckDB SQL that computes the result `name` from the input tables."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout split excluded from training. Null ids are not held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return table(spark, data_dir, "labels").where(~is_held_out())


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each `vec_id` divisible by 50."""
    embeddings_df = table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df.where(col("vec_id") % 50 == 0), embeddings_df, k=5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier and score every document. Scores of 0.3 or more are classified as toxic."""
    docs_df = table(spark, data_dir, "documents")
    scored_df = ToxicityModel.train(docs_df, training_labels(spark, data_dir)).score(
        docs_df, threshold=0.3
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines that occur earlier in the corpus, and return each cleaned text with removal counts."""
    cleaned_df = line_dedup.remove_repeated_chunks(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned_df.select(
        "doc_id",
        "text",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into sequences of at most 2,048 tokens and return each piece's placement."""
    pieces_df = tokenize_into_pieces(
        table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    return packing.pack(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count along a Hilbert curve over language, source and length."""
    dimensions = ["lang", "source", "n_chars"]
    size = octet_length(text_bytes()).cast("long") + 1
    checksum = crc32(text_bytes())
    docs_df = table(spark, data_dir, "documents")
    metadata_df = docs_df.select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32"), *dimensions
    )
    return assign_hilbert_shards(
        metadata_df, dimensions, shards=16, ties=["text_crc32", "doc_id"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model and score every document. Scores of 0.7 or more are classified as high quality."""
    docs_df = table(spark, data_dir, "documents")
    model = quality.QualityModel.train(docs_df, training_labels(spark, data_dir))
    scored_df = quality.classify_quality(
        materialize(model.with_merit(docs_df).select("doc_id", "merit")), pass_score=0.7
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "merit"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 0.75 on five-word shingles."""
    components_df = near_dedup.near_duplicates(table(spark, data_dir, "documents"))
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return components_df.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical apart from whitespace, and flag the one to keep in each group."""
    groups_df = exact_dedup.find_exact_duplicates(table(spark, data_dir, "documents"))
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 100-byte substrings that occur earlier in the corpus, and report removal statistics per document."""
    docs_df = table(spark, data_dir, "documents").select("doc_id", "text")
    with_size_df = docs_df.withColumn(
        "n_bytes", octet_length(text_bytes()).cast("long")
    )
    return substring_dedup.remove_repeated_substrings(with_size_df, window=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece, and report checksums of the ids and the decoded text."""
    model = piece_codec.PieceModel.load(
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    encoded_df = piece_codec.encode(
        table(spark, data_dir, "documents"), model, packed=True
    )
    return piece_codec.decode(encoded_df, model).select(
        "doc_id",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


QUERIES = {
    query.__name__: query
    for query in (
        embedding_neighbours,
        toxicity_scores,
        repeated_line_removal,
        packed_pieces,
        document_shards,
        quality_scores,
        near_duplicate_groups,
        exact_duplicate_groups,
        repeated_substring_removal,
        piece_round_trip,
    )
}
