"""Test histogram-based quantiles against quantiles computed from the sorted values."""

import math
import random
from collections import Counter
from statistics import median_low

import pytest

from hygrolake.operators.quantiles import (
    QUARTILES,
    compute_medians,
    quantile,
    with_ranks,
)
from tests.rows import create_df


def generate_groups():
    """Generate four groups: a single value, an even split, values across many buckets, and values in one bucket."""
    rng = random.Random(12)
    return {
        1: [7],
        2: [1, 1, 10**15, 10**15],
        3: [1 + int(rng.expovariate(1e-7)) for _ in range(2001)],
        4: [60_000_000 + rng.randrange(300) for _ in range(1000)],
    }


GROUPS = generate_groups()


@pytest.fixture(scope="module")
def histogram(spark):
    rows = [
        (key, *value_count)
        for key, values in GROUPS.items()
        for value_count in Counter(values).items()
    ]
    return create_df(spark, rows, "key int, value bigint, frequency bigint")


def test_quartiles_use_nearest_rank_method(histogram):
    quartiles_df = (
        with_ranks(histogram, ["key"])
        .groupBy("key")
        .agg(*map(quantile, QUARTILES.values()))
    )
    assert sorted(quartiles_df.collect()) == [
        (
            key,
            *(
                sorted(values)[math.ceil(fraction * len(values)) - 1]
                for fraction in QUARTILES.values()
            ),
        )
        for key, values in GROUPS.items()
    ]


def test_bucketed_median_is_exact(histogram):
    assert dict(compute_medians(histogram, ["key"]).collect()) == {
        key: median_low(values) for key, values in GROUPS.items()
    }
