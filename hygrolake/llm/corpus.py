"""Document table helpers and the conventions shared by all operators.

A document table has an integer `doc_id` column and a `text` column. Unless an operator states otherwise:

- A null text is treated as empty, and a null `doc_id` sorts last.
- Rows with the same `doc_id` but different texts are distinct documents, ordered by text hash.
- Other columns may have any name. A column added by an operator replaces any column of the same name.
- Empty input produces empty output.
- The documents are scanned more than once, so they should be materialized.
- Texts are loaded in full. A task holds a few megabytes of text at a time, or a single text if that is larger.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from hygrolake.functions.columns import alias_columns
from hygrolake.operators.joins import hint_shuffle_join

# Internal columns that identify a document and define its sort order in the corpus.
DOC_KEY = ["id", "text_hash"]
NULL_ID_SENTINEL = 2**63 - 1


def doc_id_sort_key() -> Column:
    """Return `doc_id` as a long, replacing null with a sentinel that sorts last."""
    return coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))


def text_bytes(col_name: str = "text") -> Column:
    """Return the raw UTF-8 bytes of a text column."""
    return coalesce(col_name, lit("")).cast("binary")


def sanitize_utf8(col_name: str = "text") -> Column:
    """Replace invalid UTF-8 sequences in a text column with the Unicode replacement character."""
    return make_valid_utf8(coalesce(col_name, lit("")))


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select DOC_KEY and the given columns."""
    return docs.select(
        doc_id_sort_key().alias("id"), xxhash64("text").alias("text_hash"), *columns
    )


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Select DOC_KEY and `text` as bytes."""
    return select_with_key(docs, text_bytes().alias("text"))


def row_struct() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with internal columns."""
    return struct("*").alias("row")


def unpack_row(
    df: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the `row` struct in field order. `extra_columns` replace columns of the same name or are appended."""
    extra_columns = extra_columns or {}
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns |= {name: col("added")[name].alias(name) for name in extra_columns}
    # In a single projection, Spark could resolve an internal column to an input column of the same name.
    return df.select(
        "row", struct(*alias_columns(extra_columns)).alias("added")
    ).select(*columns.values())


def unpack_row_with_new_text(
    df: DataFrame, extra_columns: Mapping[str, Column]
) -> DataFrame:
    """Apply `unpack_row`, replacing `text` with `new_text`. If present, `n_chars` is recomputed for changed texts."""
    updates = {"text": col("new_text"), **extra_columns}
    row_type = df.schema["row"].dataType
    if "n_chars" in row_type.names:
        length = F.length("new_text").cast(row_type["n_chars"].dataType)
        updates["n_chars"] = when(col("new_text") != col("row.text"), length).otherwise(
            col("row.n_chars")
        )
    return unpack_row(df, updates)


def filter_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return one row per document marked as `kept` in the deduplication results."""
    kept_keys = dedup_results.where("kept").select(
        doc_id_sort_key().alias("id"), "text_hash"
    )
    return unpack_row(
        select_with_key(docs, row_struct())
        .dropDuplicates(DOC_KEY)
        .join(hint_shuffle_join(kept_keys), DOC_KEY, "left_semi")
    )
