"""Hot-key joins give exactly the rows of a plain join."""

import pytest

from emporium.functions.joins import hot_keys, skew_join


@pytest.fixture(scope="module")
def frames(spark):
    # Made-up rows: key 1 is on half of the big side, key 9 has no match, and some keys are NULL.
    big = spark.createDataFrame(
        [(i, 1 if i % 2 == 0 else (None if i % 7 == 0 else i % 5 + 2)) for i in range(400)] + [(1000, 9)],
        "row_id long, key long",
    )
    small = spark.createDataFrame([(k, f"v{k}") for k in range(1, 8)], "key long, value string")
    return big, small


def test_hot_keys_are_the_heavy_ones(frames):
    big, _ = frames
    assert hot_keys(big, "key", hot_share=0.3) == [1]
    assert len(hot_keys(big, "key", hot_share=0.01)) <= 100


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_plain_join(frames, how):
    big, small = frames
    def rows(df):
        return sorted((tuple((v is None, v if v is not None else 0) for v in r) for r in df.collect()))

    split = skew_join(big, small, "key", how, hot_share=0.3)
    assert rows(split) == rows(big.join(small, "key", how))
    plan = split._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan and plan.count("row_id#") > 0
