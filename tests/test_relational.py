import random
from collections import Counter

import pytest

from blottermap.operators.relational import (
    join_around_hot_keys,
    drop_null_rows,
    rank_rows,
)
from blottermap.plans.models import Models
from tests.builders import collect_multiset, make_df, get_physical_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_hot_bytes", [1_000, 10], ids=["broadcast", "salted"])
def test_skew_join_matches_regular_join(spark, monkeypatch, how, max_hot_bytes):
    monkeypatch.setattr("blottermap.operators.relational.MAX_HOT_BYTES", max_hot_bytes)
    keys = (
        ["hot"] * 400
        + [None] * 300
        + ["unmatched"] * 200
        + [str(i) for i in range(300)]
    )
    skewed_df = make_df(spark, "key string, value int", [(key, 1) for key in keys])
    lookup_df = make_df(
        spark,
        "key string, label string",
        [(key, key) for key in ["hot", None, "7", "other"]],
    )
    joined_df = join_around_hot_keys(
        skewed_df, lookup_df, ["key"], how, hot_key_rows=100
    )
    assert "Union" in get_physical_plan(joined_df) and (
        "_salt" in get_physical_plan(joined_df)
    ) == (max_hot_bytes == 10)
    assert collect_multiset(joined_df) == collect_multiset(
        skewed_df.join(lookup_df, "key", how)
    )


def test_ranks_continue_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.choice("ab"), rng.randrange(60)) for _ in range(300)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = rank_rows(
        make_df(session, "kind string, value int", rows), "value", within=["kind"]
    )
    peers = {
        kind: [value for row_kind, value in rows if row_kind == kind] for kind in "ab"
    }
    expected = [
        (kind, value, 1 + sum(peer < value for peer in peers[kind]), len(peers[kind]))
        for kind, value in rows
    ]
    assert collect_multiset(ranked_df, "kind", "value", "rank", "peers") == Counter(
        expected
    )


def test_filtered_column_is_parsed_only_once(spark, small_dir):
    dates_df = drop_null_rows(
        Models.from_folder(spark, small_dir).offenses, "occur_date"
    ).select("occur_date")
    assert get_physical_plan(dates_df).count("RLIKE") == 1
