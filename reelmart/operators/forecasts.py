"""Daily play forecasts per video, with actuals for comparison."""

from collections import defaultdict
from collections.abc import Callable
from datetime import date, timedelta
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import total
from reelmart.operators.frames import filter_not_null
from reelmart.operators.viewing import count_daily_plays
from reelmart.scratch import materialize

_DAYS_PER_WEEK = 7
_DAILY_DECAY = 0.95

# Smoothing prior: above this many plays, a video's last week outweighs its long-run level.
_PRIOR_PLAYS = 15


def forecast_plays(
    events: DataFrame, start: date, days: int = _DAYS_PER_WEEK
) -> DataFrame:
    """Return forecast and actual plays for ``days`` days from ``start``, per video seen before it.

    Each video's daily level is scaled by the day-of-week seasonality of all videos. The forecast
    approximates the Poisson median for that mean, since the median minimises the absolute error.
    """
    daily = materialize(count_daily_plays(events))
    weekday_factors = _compute_weekday_factors(daily, start)
    horizon = [start + timedelta(days=offset) for offset in range(days)]

    days_ago = F.datediff(F.lit(start), "date")
    history_entry = F.when(days_ago > 0, F.struct("plays", days_ago.alias("ago")))
    actuals = [total(F.when(F.col("date") == day, F.col("plays"))) for day in horizon]
    videos = daily.groupBy("media_id").agg(
        F.max(F.when(days_ago > 0, days_ago)).alias("age"),
        F.array_sort(F.collect_list(history_entry)).alias("history"),
        F.array(*actuals).alias("actuals"),
    )
    forecasts = [
        F.struct(
            F.lit(day).alias("date"),
            F.col("actuals")[offset].alias("actual_plays"),
            F.floor(F.col("level") * weekday_factors[day.weekday()] + 0.25)
            .cast("double")
            .alias("forecast_plays"),
        )
        for offset, day in enumerate(horizon)
    ]
    return _with_level(filter_not_null(videos, "age")).select(
        "media_id", F.inline(F.array(*forecasts))
    )


def _with_level(videos: DataFrame) -> DataFrame:
    """Add ``level``, each video's expected daily plays, from its ``age`` and full ``history``.

    The last week is blended with an exponentially weighted average, so high-traffic videos follow
    their latest trend and low-traffic ones are not skewed by a single play. Spikes are capped at
    slightly more than twice the video's third-highest daily count.
    """
    third_highest = F.get(F.sort_array("history.plays", asc=False), 2)

    def sum_weighted_plays(weight_fn: Callable[[Column], Column]) -> Column:
        def add(acc: Column, day: Column) -> Column:
            return acc + F.least(day["plays"], F.col("ceiling")) * weight_fn(day["ago"])

        return F.aggregate("history", F.lit(0.0), add)

    decayed = sum_weighted_plays(lambda days_ago: _DAILY_DECAY ** (days_ago - 1))
    last_week = sum_weighted_plays(
        lambda days_ago: (days_ago <= _DAYS_PER_WEEK).cast("int")
    )
    weekly_baseline = F.col("long_run") * F.least("age", F.lit(_DAYS_PER_WEEK))
    trend = (last_week + _PRIOR_PLAYS) / (weekly_baseline + _PRIOR_PLAYS)
    return (
        videos.withColumn("ceiling", 2 * F.coalesce(third_highest, F.lit(0)) + 3)
        .withColumn(
            "long_run",
            decayed * (1 - _DAILY_DECAY) / (1 - _DAILY_DECAY ** F.col("age")),
        )
        .withColumn("level", F.col("long_run") * trend)
    )


def _compute_weekday_factors(daily: DataFrame, start: date) -> list[float]:
    """Return day-of-week factors from plays before ``start``, Monday first, with a mean of 1."""
    history = daily.filter(F.col("date") < start)
    totals = defaultdict(list)
    for day, plays in history.groupBy("date").agg(F.sum("plays")).collect():
        totals[day.weekday()].append(plays)
    smoothed_medians = [
        median(totals[weekday] or [0]) + 1 for weekday in range(_DAYS_PER_WEEK)
    ]
    return [
        _DAYS_PER_WEEK * plays / sum(smoothed_medians) for plays in smoothed_medians
    ]
