"""Bot and kiosk detection with a classifier trained on a reviewed traffic audit.

Most automated visitors have no more plays than a heavy human viewer, so detection relies on
behavioural features: very short or regular gaps between plays, a constant share watched, a few
looping videos, or a new IP address for every play. A random forest is trained on these features
for the reviewed visitors.
"""

import math

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.measures import clip_share
from reelmart.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_WEEK,
    seconds_between,
    time_bucket,
)
from reelmart.functions.urls import site
from reelmart.operators.behaviour import automation_scores
from reelmart.operators.events import with_time
from reelmart.operators.frames import filter_not_null
from reelmart.operators.keyed import (
    greatest_per_key,
    join_lookup,
    split_skewed_keys,
    with_lag,
)
from reelmart.scratch import materialize

VERDICTS = ("human", "bot", "kiosk")

# Each threshold yields one feature: the fraction of gaps between plays that fall below it.
_GAP_THRESHOLDS_SECONDS = (20, 120, 600, 1800, 6 * 3600, 30 * 3600, 4 * SECONDS_PER_DAY)
_SESSION_GAP_SECONDS = 1800
_CYCLE_SECONDS = (3600, SECONDS_PER_DAY, SECONDS_PER_WEEK)

_ORDER_COLUMNS = ("time", "event_key", "media_id")
_LAG_COLUMNS = ("time", "media_id", "ip", "share")

# Fixed so that the trained model does not depend on the cluster configuration.
_TRAINING_PARTITIONS = 8


def viewing_habits(events: DataFrame) -> DataFrame:
    """Compute ``views`` and the ``habits`` feature array per ``visitor_id`` with a parseable time.

    Duplicate events count once. Each visitor's features are computed in one task after a single
    shuffle. Only skewed visitors are split across tasks, by day.
    """
    non_skewed, skewed = split_skewed_keys(
        filter_not_null(events, "visitor_key"), "visitor_key"
    )
    features = _aggregate_habits_single_shuffle(_select_plays(non_skewed))
    return (
        features
        if skewed is None
        else features.union(_aggregate_habits_by_day(_select_plays(skewed)))
    )


def resolve_verdicts(reviews: DataFrame, audited: DataFrame) -> DataFrame:
    """Resolve reviews to one ``verdict`` for each reviewed ``visitor_id`` in ``audited``.

    Reviews with a verdict outside ``VERDICTS`` are ignored. A key with no exact match falls back to
    the case-insensitive match with the most views. The verdict is chosen by majority vote, with
    ties broken by the latest review.
    """
    key = F.col("visitor_key")
    verdict = F.lower(F.trim("verdict")).alias("verdict")
    normalised = reviews.select(
        key, F.lower(key).alias("folded"), verdict, "reviewed_at", "review_id"
    )
    visitors = audited.select(
        "visitor_id", "views", F.lower("visitor_id").alias("folded")
    )
    fallback_lookup = greatest_per_key(visitors, ["folded"], "views", "visitor_id")
    exact_lookup = visitors.select("visitor_id", "visitor_id").toDF(
        "visitor_key", "exact"
    )
    matched = join_lookup(
        join_lookup(normalised, exact_lookup, ["visitor_key"]),
        fallback_lookup,
        ["folded"],
    )
    votes = (
        filter_not_null(matched, "visitor_id")
        .filter(F.col("verdict").isin(*VERDICTS))
        .groupBy(F.coalesce("exact", "visitor_id").alias("visitor_id"), "verdict")
        .agg(
            F.count("*").alias("votes"),
            F.max(F.struct("reviewed_at", "review_id")).alias("last"),
        )
    )
    return greatest_per_key(votes, ["visitor_id"], "votes", "last").select(
        "visitor_id", "verdict"
    )


def fit_automation(
    audit_events: DataFrame,
    reviews: DataFrame,
    *,
    max_examples: int = 200_000,
    seed: int = 7,
) -> RandomForestClassificationModel | None:
    """Train a ``VERDICTS`` classifier on at most ``max_examples`` reviewed visitors.

    Returns ``None`` unless the examples include both human and automated visitors.
    """
    if reviews.isEmpty():
        return None
    audited = materialize(viewing_habits(audit_events))
    label = F.array_position(F.lit(list(VERDICTS)), F.col("verdict")) - 1
    examples = materialize(
        audited.join(resolve_verdicts(reviews, audited), "visitor_id")
        .select("visitor_id", "habits", label.cast("double").alias("label"))
        .orderBy(F.xxhash64("visitor_id"), "visitor_id")
        .limit(max_examples)
    )
    if not all(examples.agg(F.count_if(examples.label == 0), F.max("label")).first()):
        return None
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(VERDICTS)}}
    training_data = (
        examples.repartition(_TRAINING_PARTITIONS, "visitor_id")
        .sortWithinPartitions("visitor_id")
        .withMetadata("label", label_metadata)
    )
    classifier = RandomForestClassifier(
        numTrees=60, maxDepth=10, minInstancesPerNode=4, seed=seed
    )
    return classifier.fit(
        training_data.withColumn("features", array_to_vector("habits"))
    )


def predict_automation_scores(
    events: DataFrame, model: RandomForestClassificationModel | None
) -> DataFrame:
    """Combine each visitor's rule-based ``automation_scores`` with the prediction from ``model``.

    ``score`` becomes the probability of a bot or a kiosk. At 0.5 or above, the more likely class is
    appended to ``reasons``. Visitors flagged by a fixed threshold stay flagged, since an audit has
    few such outliers to train on. Without a model, only the thresholds apply.
    """
    rule_scores = automation_scores(events)
    if model is None:
        return rule_scores
    features = viewing_habits(events).withColumn("features", array_to_vector("habits"))
    predictions = model.transform(features)
    probabilities = predictions.select(
        "visitor_id", vector_to_array("probability").alias("p")
    )
    p_human, p_bot, p_kiosk = (F.col("p")[n] for n in range(len(VERDICTS)))
    model_score = F.coalesce(1 - p_human, F.lit(0.0))
    reason = F.when(
        model_score >= 0.5,
        F.when(p_bot >= p_kiosk, "bot_habits").otherwise("kiosk_habits"),
    )
    updated_cols = {
        "score": F.greatest(model_score, F.when(F.col("is_automated"), F.col("score"))),
        "is_automated": F.col("is_automated") | reason.isNotNull(),
        "reasons": F.concat_ws(",", F.nullif(F.col("reasons"), F.lit("")), reason),
    }
    return (
        rule_scores.join(probabilities, "visitor_id", "left")
        .withColumns(updated_cols)
        .drop("p")
    )


def _select_plays(events: DataFrame) -> DataFrame:
    return with_time(events, "time").select(
        F.col("visitor_key").alias("visitor_id"),
        *_ORDER_COLUMNS,
        clip_share(F.col("percent_viewed")).alias("share"),
        "ip",
        "country",
        site(F.col("embed_url")).alias("site"),
    )


def _deduplicate_plays(plays: DataFrame) -> DataFrame:
    max_aggs = (F.max(name).alias(name) for name in ("share", "ip", "country", "site"))
    return plays.groupBy("visitor_id", *_ORDER_COLUMNS).agg(*max_aggs)


def _with_time_gap(lagged_plays: DataFrame) -> DataFrame:
    return lagged_plays.withColumn(
        "pause", seconds_between(F.col("before.time"), F.col("time"))
    )


def _aggregate_habits_single_shuffle(plays: DataFrame) -> DataFrame:
    """Compute ``viewing_habits`` in one shuffle, for visitors whose plays fit in an array."""
    previous_play = F.lag(F.struct(*_LAG_COLUMNS)).over(
        Window.partitionBy("visitor_id").orderBy(*_ORDER_COLUMNS)
    )
    lagged_plays = _with_time_gap(
        _deduplicate_plays(plays.repartition("visitor_id")).withColumn(
            "before", previous_play
        )
    )
    facet_arrays = {
        f"facet_{n}": F.sort_array(F.collect_list(f))
        for n, f in enumerate(_hashed_facets())
    }
    visitors = lagged_plays.groupBy("visitor_id").agg(
        F.count("*").alias("views"),
        _to_feature_array(_pace_and_depth_aggs()).alias("pace"),
        *(values.alias(name) for name, values in facet_arrays.items()),
    )
    concentration = _to_feature_array(
        [
            value
            for name in facet_arrays
            for value in _concentration_from_sorted(F.col(name))
        ]
    )
    return visitors.select(
        "visitor_id", "views", F.concat("pace", concentration).alias("habits")
    )


def _aggregate_habits_by_day(plays: DataFrame) -> DataFrame:
    """Compute ``viewing_habits`` for any number of plays per visitor by sorting within each day."""
    day = time_bucket(F.col("time"), SECONDS_PER_DAY)
    lagged_plays = with_lag(
        _deduplicate_plays(plays),
        ["visitor_id"],
        _ORDER_COLUMNS,
        day,
        before=F.struct(*_LAG_COLUMNS),
    )
    lagged_plays = materialize(_with_time_gap(lagged_plays))
    pace = lagged_plays.groupBy("visitor_id").agg(
        F.count("*").alias("views"),
        _to_feature_array(_pace_and_depth_aggs()).alias("pace"),
    )
    features = F.concat("pace", "sameness").alias("habits")
    return pace.join(_facet_concentration(lagged_plays), "visitor_id").select(
        "visitor_id", "views", features
    )


def _pace_and_depth_aggs() -> list[Column]:
    """Return per-visitor aggregate expressions for watch depth, play frequency and periodicity."""
    share = F.col("share")
    gap = F.col("pause")
    epoch_seconds = F.unix_seconds("time")
    in_session = gap < _SESSION_GAP_SECONDS

    def rate(condition: Column) -> Column:
        return F.avg(condition.cast("double"))

    def periodicity(cycle: int) -> Column:
        """Return the mean resultant length: 1 if all plays share a phase, near 0 if scattered."""
        angle = epoch_seconds % cycle * (2 * math.pi / cycle)
        return F.hypot(F.avg(F.cos(angle)), F.avg(F.sin(angle)))

    metrics = [share, F.abs(share - F.col("before.share"))]
    metrics += [
        F.when(condition, F.log1p(gap)) for condition in (in_session, ~in_session)
    ]
    return [
        F.count("*"),
        (F.max(epoch_seconds) - F.min(epoch_seconds)) / SECONDS_PER_DAY,
        *(agg_func(metric) for metric in metrics for agg_func in (F.avg, F.stddev)),
        rate(share >= 0.9),
        rate(share <= 0.1),
        *(rate(gap < threshold) for threshold in _GAP_THRESHOLDS_SECONDS),
        *map(periodicity, _CYCLE_SECONDS),
        *(
            rate(F.when(in_session, F.col(c) == F.col(f"before.{c}")))
            for c in ("media_id", "ip")
        ),
    ]


def _hashed_facets() -> list[Column]:
    """Return a hash of each facet of a play, preserving nulls."""
    facets = [
        *map(F.col, ("media_id", "ip", "country", "site", "share")),
        time_bucket(F.col("time"), SECONDS_PER_DAY),
        F.floor(5 * F.log1p("pause")),
    ]
    return [F.when(facet.isNotNull(), F.xxhash64(facet)) for facet in facets]


def _facet_concentration(lagged_plays: DataFrame) -> DataFrame:
    """Compute the distinct-value ratio and Simpson index per visitor and facet."""
    facets = _hashed_facets()
    exploded = lagged_plays.select(
        "visitor_id", F.posexplode(F.array(*facets)).alias("facet", "value")
    )
    counts = (
        filter_not_null(exploded, "value")
        .groupBy("visitor_id", "facet", "value")
        .count()
    )

    def concentration_aggs(facet: int) -> list[Column]:
        n = F.when(F.col("facet") == facet, F.col("count").cast("double"))
        simpson_index = F.try_divide(F.sum(n * (n - 1)), F.sum(n) * (F.sum(n) - 1))
        return [F.try_divide(F.count(n), F.sum(n)), simpson_index]

    concentration = [
        agg for facet in range(len(facets)) for agg in concentration_aggs(facet)
    ]
    return counts.groupBy("visitor_id").agg(
        _to_feature_array(concentration).alias("sameness")
    )


def _concentration_from_sorted(values: Column) -> list[Column]:
    """Compute the two ``_facet_concentration`` metrics from one facet's sorted values."""

    def update_state(acc: Column, value: Column) -> Column:
        prior_matches = F.when(value == acc["value"], acc["equals"] + 1).otherwise(0)
        return build_state(value, prior_matches, acc["pairs"] + prior_matches)

    def build_state(value: Column, prior_matches: Column, pairs: Column) -> Column:
        return F.struct(
            value.alias("value"), prior_matches.alias("equals"), pairs.alias("pairs")
        )

    initial_state = build_state(F.lit(None).cast("long"), F.lit(0), F.lit(0.0))
    pairs = F.aggregate(values, initial_state, update_state)["pairs"]
    n = F.size(values).cast("double")
    return [
        F.try_divide(F.size(F.array_distinct(values)), n),
        F.try_divide(2 * pairs, n * (n - 1)),
    ]


def _to_feature_array(values: list[Column]) -> Column:
    """Build an array of doubles with -1 for nulls, rounded to remove summation-order noise."""
    return F.array(
        *(F.coalesce(F.round(value.cast("double"), 6), F.lit(-1.0)) for value in values)
    )
