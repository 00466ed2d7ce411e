"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` contains the input tables. Every stage
except the last preserves its input columns, whatever their names. Edge cases are handled as documented in
`hygrolake.llm.corpus` and in each operator, and every stage accepts an empty DataFrame.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from hygrolake import runtime
from hygrolake.llm import (
    line_dedup,
    near_dedup,
    packing,
    quality,
    queries,
    substring_dedup,
)
from hygrolake.llm.corpus import filter_kept_documents
from hygrolake.llm.restarts import load_or_compute, fingerprint_paths
from hygrolake.llm.spans import trim_documents
from hygrolake.llm.tokens import tokenize_into_pieces
from hygrolake.sources.scratch import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality model on the labels in `sf_dir` and drop the documents it rejects.

    Rows are scored on text only, with null treated as empty. If there are no usable labels, all rows are kept.
    """
    return quality.filter_by_quality(
        docs, quality.QualityModel.train(docs, queries.training_labels(spark, sf_dir))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove chunks of lines that occur earlier in the corpus, and drop documents that become blank.

    Texts that were already null or empty are kept, and duplicate rows get the same result.
    """
    return trim_documents(docs, line_dedup.repeated_chunks(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates.

    Texts without words are not clustered and are kept. Duplicate rows are reduced to one.
    """
    return filter_kept_documents(docs, near_dedup.near_duplicates(docs))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus, and drop documents that become blank.

    A partially covered multi-byte character is removed entirely. Texts that were already null or empty
    are kept, and duplicate rows get the same result.
    """
    return trim_documents(docs, substring_dedup.repeated_spans(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in a 2,048-token sequence.

    A null or empty text becomes a single end token. `packing.sequences` assembles the pieces into full sequences.
    """
    pieces = tokenize_into_pieces(
        docs, queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    packed = packing.pack(pieces.withColumn("ids_crc32", crc32("ids")))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result as Parquet.

    Results go to a new directory under the cluster's shared scratch path unless `work_dir` is given. With
    `work_dir`, stages completed by an earlier run are reused as long as the documents and labels are unchanged.
    Use a new `work_dir` after changing the code or the tokenizer.
    """
    input_paths = [f"{sf_dir}/documents.parquet", f"{sf_dir}/labels.parquet"]
    checkpoint_dir = (
        f"{work_dir}/{fingerprint_paths(spark, input_paths)}"
        if work_dir
        else new_scratch_path(spark, "corpus")
    )
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{checkpoint_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write one row of token ids per sequence."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    parser.add_argument(
        "--work",
        help="shared folder for the stages' results, from which a stopped run goes on",
    )
    options = parser.parse_args(argv)
    pieces = run(runtime.session("hygrolake corpus"), options.data, options.work)
    packing.sequences(pieces).write.parquet(options.output)


if __name__ == "__main__":
    main()
