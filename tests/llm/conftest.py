"""Sample corpus fixtures for Spark and DuckDB."""

from collections.abc import Iterator
from pathlib import Path

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path) -> str:
    """Return the directory of the 1,000-document sample corpus."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    """Yield a DuckDB connection with the corpus tables registered as views."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        yield connection


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> list[tuple[int, str]]:
    """Return the ID and text of every sample document."""
    return corpus.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()


@pytest.fixture(scope="session")
def scattered(session_with):
    """Return a session with AQE coalescing disabled, so small shuffles span multiple partitions as large ones do."""
    return session_with({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
