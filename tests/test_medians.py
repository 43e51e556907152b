import random
import statistics

import pytest

from chattally.operators.medians import exact_medians
from tests.support import frame, collect_sorted_rows


@pytest.mark.parametrize("max_buckets", [8, 65_536], ids=["several passes", "one pass"])
def test_exact_medians_match_statistics_median(spark, max_buckets):
    rng = random.Random(5)
    groups = {
        "single": [-4],
        "two apart": [-(10**15), 10**15 + 1],
        "all equal": [7] * 50,
        "odd": [rng.randrange(-(10**6), 10**6) for _ in range(301)],
        "even with ties": [rng.randrange(20) for _ in range(300)],
        "crowded with outliers": [10**9 + rng.randrange(500) for _ in range(200)]
        + [0, 2 * 10**9],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    values_df = frame(spark, "name string, wait bigint", [*rows, ("only null", None)])
    actual = dict(
        collect_sorted_rows(exact_medians(values_df, ["name"], "wait", max_buckets))
    )
    assert actual == {
        name: statistics.median(values) for name, values in groups.items()
    }
