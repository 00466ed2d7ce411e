import random
import re
from collections import Counter
from datetime import date
from itertools import pairwise, product
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hygrolake.llm import queries
from hygrolake.llm.sharding import (
    assign_hilbert_shards,
    with_hilbert_index,
    write_shards,
)
from tests.llm.samples import (
    create_documents_df,
    create_df,
    keeps_other_columns,
    edge_case_rows,
)


def assert_shards_follow_curve_order(sharded_rows):
    sorted_rows = sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    shard_sizes = Counter(row.shard for row in sorted_rows)
    assert [row.slot for row in sorted_rows] == [
        slot for size in shard_sizes.values() for slot in range(size)
    ]
    assert all(
        row.curve_index <= next_row.curve_index
        for row, next_row in pairwise(sorted_rows)
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    axes = list("wxyz"[:dimensions])
    grid_df = create_df(
        spark,
        list(product(range(1 << bits), repeat=dimensions)),
        **dict.fromkeys(axes, pa.int32())
    )
    indexed_df = with_hilbert_index(
        grid_df.selectExpr("*", "array(*) AS cell"), axes, bits
    )
    indexes, cells = zip(*sorted(indexed_df.select("curve_index", "cell").collect()))

    assert indexes == tuple(range(1 << bits * dimensions))
    assert all(
        sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1
        for cell, next_cell in pairwise(cells)
    )


def test_sharding_edge_cases_and_duplicates_is_balanced_and_independent_of_partitioning(
    scattered,
):
    rows = (
        [(1, "same")] * 100
        + [(i, "x" * (i % 17)) for i in range(2, 203)]
        + edge_case_rows()
    )
    docs = create_documents_df(scattered, rows).selectExpr(
        "*", "length(text) AS n", "string(NULL) AS lang", "'old' AS shard"
    )
    sharded_rows = assign_hilbert_shards(
        docs, ["n", "lang", "doc_id"], shards=7
    ).collect()

    assert Counter(row[:2] for row in sharded_rows) == Counter(rows) and all(
        map(keeps_other_columns, sharded_rows)
    )
    assert set(Counter(row.shard for row in sharded_rows).values()) == {
        len(rows) // 7,
        len(rows) // 7 + 1,
    }
    assert_shards_follow_curve_order(sharded_rows)
    assert Counter(
        assign_hilbert_shards(
            docs.repartition(5), ["n", "lang", "doc_id"], shards=7
        ).collect()
    ) == Counter(sharded_rows)


def test_shard_weights_are_balanced_to_within_one_row(scattered):
    rng = random.Random(0)
    rows = [
        (i, date(2024, 1 + i % 12, 1), rng.choice([None, 0, *range(1, 200)]))
        for i in range(1000)
    ]
    df = create_df(scattered, rows, doc_id=pa.int64(), day=pa.date32(), size=pa.int64())
    sharded_rows = assign_hilbert_shards(
        df, ["day", "size"], shards=8, weight="size"
    ).collect()
    shard_weights = Counter()
    for row in sharded_rows:
        shard_weights[row.shard] += row.size or 1

    assert len(shard_weights) == 8 and all(
        abs(weight - shard_weights.total() / 8) < 200
        for weight in shard_weights.values()
    )
    assert_shards_follow_curve_order(sharded_rows)


def test_file_statistics_allow_data_skipping_on_each_dimension(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, rng.random(), rng.random()) for i in range(6400)]
    df = create_df(spark, rows, doc_id=pa.int64(), x=pa.float64(), y=pa.float64())
    write_shards(
        assign_hilbert_shards(df, ["x", "y"], shards=16),
        str(tmp_path / "shards"),
        rows_per_file=100,
    )
    row_groups = [
        pq.ParquetFile(path).metadata.row_group(0)
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]

    assert sum(row_group.num_rows for row_group in row_groups) == len(rows)
    for column_index in (1, 2):
        column_stats = [
            row_group.column(column_index).statistics for row_group in row_groups
        ]
        assert (
            sum(stats.min <= 0.3 <= stats.max for stats in column_stats)
            <= len(row_groups) / 4
        )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    sharded_rows = assign_hilbert_shards(
        create_documents_df(spark, [(None, None)] * count),
        ["doc_id", "text"],
        shards=16,
    ).collect()
    assert len({row.shard for row in sharded_rows}) == count and all(
        row.slot == 0 for row in sharded_rows
    )


def test_query_preserves_all_documents_and_uses_no_python_udfs(
    spark, corpus_dir, corpus_texts, capsys
):
    sharded_df = queries.document_shards(spark, corpus_dir)
    sharded_rows = sharded_df.collect()
    sharded_df.explain()

    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()), "rows")
        for doc_id, text in corpus_texts
    ]
    shard_sizes = Counter(row.shard for row in sharded_rows)
    assert sorted(row[:4] for row in sharded_rows) == expected
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert_shards_follow_curve_order(sharded_rows)
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
