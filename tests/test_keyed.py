"""Compare the per-key helpers against the equivalent window functions and joins."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelmart.operators import keyed
from tests.support import make_df, collect_tuples


def readings(spark):
    rng = random.Random(5)
    rows = [
        {"key": key, "at": timestamp, "value": rng.choice([None, 1, 2, 30])}
        for key in ("hot", "", None)
        for timestamp in rng.sample(range(-50, 200), 60)
    ]
    return make_df(
        spark,
        "key string, at int, value int",
        [*rows, {"key": "single", "at": 7, "value": 1}],
    )


def test_running_totals_match_window_sum(spark):
    df = readings(spark)
    actual_df = keyed.with_running_totals(
        df, ["key"], ["at"], F.floor(F.col("at") / 8), so_far=F.col("value")
    )
    expected_df = df.withColumn(
        "so_far", F.sum("value").over(Window.partitionBy("key").orderBy("at"))
    )
    assert collect_tuples(actual_df) == collect_tuples(expected_df)


def test_with_lag_matches_window_lag(spark):
    df = readings(spark)
    actual_df = keyed.with_lag(
        df, ["key"], ["at"], F.floor(F.col("at") / 8), before=F.col("value")
    )
    expected_df = df.withColumn(
        "before", F.lag("value").over(Window.partitionBy("key").orderBy("at"))
    )
    assert collect_tuples(actual_df) == collect_tuples(expected_df)


def test_join_lookup_matches_null_keys_only_when_enabled(spark):
    df = make_df(spark, "key string", [{"key": "a"}, {"key": ""}, {}])
    lookup_df = make_df(
        spark, "key string, value int", [{"key": "", "value": 1}, {"value": 2}]
    )
    assert collect_tuples(keyed.join_lookup(df, lookup_df, ["key"])) == {
        ("a", None),
        ("", 1),
        (None, None),
    }
    assert collect_tuples(
        keyed.join_lookup(df, lookup_df, ["key"], match_nulls=True)
    ) == {
        ("a", None),
        ("", 1),
        (None, 2),
    }


def test_greatest_per_key_preserves_nulls(spark):
    df = make_df(
        spark,
        "key string, at int, value int",
        [{"at": 1, "value": 5}, {"at": 2}, {"value": 9}],
    )
    assert collect_tuples(keyed.greatest_per_key(df, ["key"], "at")) == {
        (None, 2, None)
    }


def test_label_changes_uses_null_safe_equality(spark):
    schema = "key string, value int"
    before_df = make_df(
        spark, schema, [{"key": "same"}, {"key": "filled"}, {"value": 1}]
    )
    after_df = make_df(
        spark,
        schema,
        [{"key": "same"}, {"key": "filled", "value": 1}, {"value": 1}, {"key": "new"}],
    )
    assert collect_tuples(
        keyed.label_changes(before_df, after_df, ["key"]), "key", "change"
    ) == {
        ("same", "kept"),
        ("filled", "updated"),
        (None, "kept"),
        ("new", "inserted"),
    }
