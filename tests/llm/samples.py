"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "ve",
    "dor",
    "é",
    "ñi",
    "qua",
    "ße",
    "on",
    "ith",
    "bel",
    "zu",
]

# Names that collide with the operators' temporary columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "id",
    "text_hash",
    "row",
    "serial",
    "start",
    "stop",
    "runs",
    "data",
    "node",
    "root",
    "before",
    "a.b",
]


def prose(seed: int, words: int, words_per_line: int = 12) -> str:
    """Generate sentences of random synthetic words, one sentence per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + words_per_line]) + "."
        for start in range(0, words, words_per_line)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank and very long texts, a duplicate row, a duplicate ID and extreme IDs."""
    long_text = prose(900, 60_000)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "one"),
        (9005, prose(901, 60)),
        (9005, prose(901, 60)),
        (9006, prose(902, 60)),
        (9006, prose(903, 60)),
        (9007, prose(903, 60)),
        (9008, long_text),
        (9009, long_text[:200_000] + " other " + long_text[200_000:]),
        (9010, "日本語のテキスト🙂\x00 " * 30),
        (None, prose(904, 60)),
        (None, prose(901, 60)),
        (None, None),
        (-(2**63), prose(905, 60)),
        (2**63 - 2, prose(905, 60)),
    ]


def create_df(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from the rows, with at most three partitions."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(table).coalesce(3)


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of document IDs and texts, plus the `CONFLICTING_COLUMNS`."""
    docs = create_df(spark, rows, doc_id=pa.int64(), text=pa.string())
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def count_value_combinations(rows: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in the given columns."""
    return Counter(map(tuple, rows.select(*columns).collect()))


def keeps_other_columns(row) -> bool:
    """Return whether the row's `CONFLICTING_COLUMNS` still have the values set by `create_documents_df`."""
    return [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def nulls_last_key(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders document IDs ascending, with nulls last."""
    return doc_id is None, doc_id or 0
