"""Ridge regression of the share watched on additive video, visitor and embedding site effects.

There is one coefficient per entity, far too many for one machine. The *cells*, the distinct (video,
visitor, site) triples, are therefore hash-partitioned into *blocks* by visitor. Given the other
effects, a visitor's effect depends only on their own cells, so only videos and sites remain as
unknowns. Those are hash-partitioned into *parts* and solved by conjugate gradients (CG).

The cells are packed into arrays once and are not shuffled between iterations. In each iteration,
every part sends every block one value per entity in that block and receives one back. The driver
collects only a few sums, in a single reduction per iteration (Chronopoulos and Gear, 1989).
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.measures import hash_bucket, sum_columns
from reelmart.functions.urls import site
from reelmart.operators.frames import filter_not_null
from reelmart.operators.keyed import join_lookup
from reelmart.scratch import materialize, materialize_partitions
from reelmart.shipping import ship_library

ENTITY_KINDS = ("video", "visitor", "site")

_SHARED_KINDS = ("video", "site")
_MAX_ITERATIONS = 1_000

# Target minimum and maximum row counts per block or part.
_MIN_ROWS, _MAX_ROWS = 50_000, 1_000_000

# A video or site ID stores its slot within a part in these low bits, and the part in the high bits.
_SLOT_BITS = 32

# Arrays are serialized to bytes: indices as 32-bit integers, everything else as doubles. Each block
# has one row with a null part for its cells, plus one row per part that holds any of its entities.
_CELL_COLUMNS = ("video", "visitor", "site", "plays")
_PACKED_SCHEMA = """block int, part int, slots binary, values binary, weights binary,
    video binary, visitor binary, site binary, plays binary, share_sum binary,
    visitor_keys array<string>"""
_MESSAGE_SCHEMA = "block int, part int, slots binary, values binary"
_VECTOR_NAMES = (
    "weight",
    "effect",
    "residual",
    "image",
    "direction",
    "direction_image",
)
_STATE_SCHEMA = (
    "part int, vectors binary, left double, progress double, curvature double"
)
_EFFECTS_SCHEMA = "entity_id string, plays bigint, share_sum double, effect double"
_ARROW_TYPES = {
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}


class NotConvergedError(RuntimeError):
    """Raised when the solver does not reach the tolerance within the iteration limit."""


def fit_engagement_effects(
    events: DataFrame, penalty: float = 5, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``plays``, the unadjusted mean share and ``effect`` per ``kind`` and ``entity_id``.

    Only events with a video, a visitor and a share in [0, 1] are used. A null site is its own
    category. Each share is modelled as the global mean plus its three effects, minimising squared
    error plus ``penalty`` times the sum of squared effects. Each effect is within ``tolerance`` of
    the optimum, as its error is bounded by the system's residual norm divided by the penalty.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("The penalty and the tolerance must be above 0")
    share = F.col("percent_viewed")
    cell_totals = materialize(
        filter_not_null(events, "media_id", "visitor_key")
        .filter(share.between(0, 1))
        .groupBy("media_id", "visitor_key", site(F.col("embed_url")))
        .agg(F.count("*"), F.sum(share))
        .toDF(*ENTITY_KINDS, "plays", "share_sum")
    )
    num_cells, total_plays, total_share, num_videos = cell_totals.agg(
        F.count("*"),
        F.sum("plays"),
        F.sum("share_sum"),
        F.approx_count_distinct("video"),
    ).first()
    spark = events.sparkSession
    mean = total_share / total_plays if num_cells else 0.0
    num_cores = spark.sparkContext.defaultParallelism
    num_blocks = _pieces(num_cells, num_cores)
    num_parts = _pieces(num_videos, num_cores)
    ship_library(spark)

    slot = (
        F.row_number().over(Window.partitionBy("part").orderBy("kind", "entity_id")) - 1
    )
    entities = materialize_partitions(
        cell_totals.unpivot(
            ["plays", "share_sum"], list(_SHARED_KINDS), "kind", "entity_id"
        )
        .groupBy("kind", "entity_id")
        .agg(*sum_columns("plays", "share_sum"))
        .withColumn("part", hash_bucket("entity_id", num_parts))
        .withColumn(
            "number", F.shiftleft(F.col("part").cast("long"), _SLOT_BITS) + slot
        ),
        "kind",
        _SHARED_KINDS,
    )
    indexed = cell_totals
    for kind in reversed(_SHARED_KINDS):
        id_lookup = entities[kind].select(F.col("entity_id").alias(kind), "number")
        indexed = join_lookup(indexed, id_lookup, [kind], match_nulls=True)
        indexed = indexed.drop(kind).withColumnRenamed("number", kind)
    packed = materialize(
        indexed.withColumn("block", hash_bucket("visitor", num_blocks))
        .repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(lambda rows: _pack_block(rows, mean, penalty), _PACKED_SCHEMA)
    )

    state = _solve(packed, num_blocks, num_parts, penalty, tolerance)
    routes = filter_not_null(packed, "part").select("block", "part", "slots")
    messages = _cogroup_apply(
        state, routes, "part", num_parts, _scatter_effects, _MESSAGE_SCHEMA
    )
    packed_cells = packed.filter(F.isnull("part")).drop(
        "part", "slots", "values", "weights"
    )
    solve_visitors = partial(_compute_visitor_effects, mean=mean, penalty=penalty)
    visitor_effects = _cogroup_apply(
        packed_cells, messages, "block", num_blocks, solve_visitors, _EFFECTS_SCHEMA
    )
    shared_entities = entities["video"].unionByName(entities["site"])
    shared_effects = _cogroup_apply(
        state,
        shared_entities,
        "part",
        num_parts,
        _extract_shared_effects,
        f"kind string, {_EFFECTS_SCHEMA}",
    )
    avg_share = (F.col("share_sum") / F.col("plays")).alias("avg_percent_viewed")
    effects = shared_effects.unionByName(
        visitor_effects.withColumn("kind", F.lit("visitor"))
    )
    return effects.select("kind", "entity_id", "plays", avg_share, "effect")


def _pieces(rows: int, num_cores: int) -> int:
    return max(
        1, min(num_cores, math.ceil(rows / _MIN_ROWS)), math.ceil(rows / _MAX_ROWS)
    )


def _cogroup_apply(
    left: DataFrame, right: DataFrame, key: str, num_partitions: int, func, schema: str
):
    """Cogroup two DataFrames by ``key`` and apply ``func`` to each pair of Arrow tables."""
    groups = (df.repartition(num_partitions, key).groupBy(key) for df in (left, right))
    return (
        next(groups).cogroup(next(groups)).applyInArrow(lambda a, b: func(a, b), schema)
    )


def _solve(
    packed: DataFrame, num_blocks: int, num_parts: int, penalty: float, tolerance: float
) -> DataFrame:
    """Run preconditioned CG to convergence and return the final ``vectors`` per ``part``.

    The visitor equations hold exactly in every iteration, so the residual covers the full system.
    """
    contributions = filter_not_null(packed, "part").select(
        "block", "part", "slots", "values", "weights"
    )
    routes = (
        contributions.drop("values", "weights").repartition(num_parts, "part").persist()
    )
    cells = packed.filter(F.isnull("part")).select("block", *_CELL_COLUMNS)
    cells = cells.repartition(num_blocks, "block").persist()
    state = materialize(
        contributions.groupBy("part").applyInArrow(
            lambda rows: _init_state(rows, penalty), _STATE_SCHEMA
        )
    )
    rho, beta, alpha = math.inf, 0.0, 0.0
    try:
        for _ in range(_MAX_ITERATIONS):
            messages = _cogroup_apply_cached(
                routes,
                state,
                "part",
                num_parts,
                _scatter_guesses,
                _MESSAGE_SCHEMA,
                beta,
                alpha,
            )
            products = _cogroup_apply_cached(
                cells,
                messages,
                "block",
                num_blocks,
                _multiply_block,
                _MESSAGE_SCHEMA,
                penalty,
            )
            update = partial(_update_state, carry=beta, length=alpha, penalty=penalty)
            state = materialize(
                _cogroup_apply(
                    state, products, "part", num_parts, update, _STATE_SCHEMA
                )
            )
            totals = (
                state.agg(*sum_columns("left", "progress", "curvature"))
                .fillna(0)
                .first()
            )
            if math.sqrt(totals.left) <= penalty * tolerance:
                return state
            prev_rho, rho = rho, totals.progress
            beta = rho / prev_rho
            alpha = rho / (totals.curvature - beta * rho / (alpha or 1.0))
    finally:
        routes.unpersist()
        cells.unpersist()
    raise NotConvergedError(
        f"Not within {tolerance} after {_MAX_ITERATIONS} steps; raise the penalty"
    )


def _cogroup_apply_cached(
    cached: DataFrame,
    rows: DataFrame,
    key: str,
    num_partitions: int,
    func,
    schema,
    *values,
):
    """Like ``_cogroup_apply``, but ``cached`` is pre-partitioned by ``key`` and is not shuffled."""
    groups = cached.groupBy(key).cogroup(
        rows.repartition(num_partitions, key).groupBy(key)
    )
    return groups.applyInArrow(lambda a, b: func(a, b, *values), schema)


def _pack_block(rows: pa.Table, mean: float, penalty: float) -> pa.Table:
    """Pack a block's cells and their contributions to the right-hand side and matrix diagonal."""
    keys = rows["visitor"].combine_chunks().dictionary_encode()
    order = np.argsort(keys.indices.to_numpy(), kind="stable")
    visitor = keys.indices.to_numpy()[order]
    plays, shares = (
        rows[name].to_numpy()[order].astype(float) for name in ("plays", "share_sum")
    )
    entity_ids = np.concatenate(
        [rows[kind].to_numpy()[order] for kind in _SHARED_KINDS]
    )
    unique_ids, local_indices = np.unique(entity_ids, return_inverse=True)
    cells = (*np.split(local_indices, 2), visitor, plays)
    rhs = _sum_entity_residuals(shares - plays * mean, *cells, penalty)

    pairs, pair_indices = np.unique(
        local_indices << _SLOT_BITS | np.tile(visitor, 2), return_inverse=True
    )
    pair_entity, pair_visitor = np.divmod(pairs, 1 << _SLOT_BITS)
    pair_plays = np.bincount(pair_indices, np.tile(plays, 2))
    absorbed_fraction = (
        pair_plays / (np.bincount(visitor, plays) + penalty)[pair_visitor]
    )
    diagonal = np.bincount(pair_entity, pair_plays * (1 - absorbed_fraction))

    block = {"block": rows["block"][0].as_py()}
    cell_row = {
        name: _encode_array(a)
        for name, a in zip(("video", "site", "visitor", "plays"), cells)
    }
    cell_row |= {
        "share_sum": _encode_array(shares),
        "visitor_keys": keys.dictionary.to_pylist(),
    }
    part, slots = np.divmod(unique_ids, 1 << _SLOT_BITS)
    part_rows = [
        {"part": int(part[indices[0]]), "slots": _encode_array(slots[indices])}
        | {
            "values": _encode_array(rhs[indices]),
            "weights": _encode_array(diagonal[indices]),
        }
        for indices in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1)
    ]
    return _to_arrow_table(
        [block | row for row in (cell_row, *part_rows)], _PACKED_SCHEMA
    )


def _sum_entity_residuals(
    targets, video, site, visitor, plays, penalty: float
) -> np.ndarray:
    """Subtract visitor effects from the cells' ``targets`` and sum residuals per video and site."""
    effects = np.bincount(visitor, targets) / (np.bincount(visitor, plays) + penalty)
    residuals = targets - plays * effects[visitor]
    return np.bincount(np.concatenate([video, site]), np.tile(residuals, 2))


def _init_state(contributions: pa.Table, penalty: float) -> pa.Table:
    vectors = dict.fromkeys(
        _VECTOR_NAMES, np.zeros_like(residual := _sum_by_slot(contributions, "values"))
    )
    vectors |= {
        "weight": _sum_by_slot(contributions, "weights") + penalty,
        "residual": residual,
    }
    return _build_state_row(contributions, vectors)


def _advance_vectors(
    state: pa.Table, carry: float = 0.0, length: float = 0.0
) -> dict[str, np.ndarray]:
    """Return a part's vectors after one CG step, with the preconditioned residual as ``guess``.

    ``length`` is the step size (alpha) and ``carry`` weights the previous direction (beta).
    """
    stored = _decode_array(state, "vectors").reshape(len(_VECTOR_NAMES), -1)
    diagonal, effect, residual, product, direction, direction_product = stored
    direction = residual / diagonal + carry * direction
    direction_product = product + carry * direction_product
    residual = residual - length * direction_product
    updated = (
        diagonal,
        effect + length * direction,
        residual,
        product,
        direction,
        direction_product,
    )
    return dict(zip(_VECTOR_NAMES, updated), guess=residual / diagonal)


def _scatter_guesses(
    routes: pa.Table, state: pa.Table, carry: float, length: float
) -> pa.Table:
    return _scatter_vector(routes, _advance_vectors(state, carry, length)["guess"])


def _scatter_effects(state: pa.Table, routes: pa.Table) -> pa.Table:
    return _scatter_vector(routes, _advance_vectors(state)["effect"])


def _scatter_vector(routes: pa.Table, vector: np.ndarray) -> pa.Table:
    rows = routes.select(["block", "part", "slots"]).to_pylist()
    payloads = (
        _encode_array(vector[np.frombuffer(row["slots"], np.int32)]) for row in rows
    )
    return _to_arrow_table(
        [row | {"values": payload} for row, payload in zip(rows, payloads)],
        _MESSAGE_SCHEMA,
    )


def _compute_fitted_values(
    cells: pa.Table, sent: pa.Table
) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Return each cell's play-weighted sum of video and site values, and the decoded arrays."""
    values = _decode_array(sent.sort_by("part"), "values")
    video, site, visitor = (
        _decode_array(cells, kind, np.int32) for kind in (*_SHARED_KINDS, "visitor")
    )
    plays = _decode_array(cells, "plays")
    return plays * (values[video] + values[site]), (video, site, visitor, plays)


def _multiply_block(cells: pa.Table, sent: pa.Table, penalty: float) -> pa.Table:
    """Compute a block's contribution to the matrix-vector product, as one message per part."""
    fitted, arrays = _compute_fitted_values(cells, sent)
    rows = sent.sort_by("part").to_pylist()
    end_offsets = np.cumsum([len(np.frombuffer(row["values"])) for row in rows])
    products = np.split(
        _sum_entity_residuals(fitted, *arrays, penalty), end_offsets[:-1]
    )
    return _to_arrow_table(
        [
            row | {"values": _encode_array(product)}
            for row, product in zip(rows, products)
        ],
        _MESSAGE_SCHEMA,
    )


def _update_state(
    state: pa.Table, images: pa.Table, carry: float, length: float, penalty: float
) -> pa.Table:
    vectors = _advance_vectors(state, carry, length)
    vectors["image"] = _sum_by_slot(images, "values") + penalty * vectors["guess"]
    return _build_state_row(state, vectors)


def _build_state_row(rows: pa.Table, vectors: dict[str, np.ndarray]) -> pa.Table:
    residual = vectors["residual"]
    preconditioned = vectors["residual"] / vectors["weight"]
    row = {
        "part": rows["part"][0].as_py(),
        "vectors": _encode_array(np.stack([vectors[name] for name in _VECTOR_NAMES])),
        "left": residual @ residual,
        "progress": residual @ preconditioned,
        "curvature": vectors["image"] @ preconditioned,
    }
    return _to_arrow_table([row], _STATE_SCHEMA)


def _compute_visitor_effects(
    cells: pa.Table, sent: pa.Table, mean: float, penalty: float
) -> pa.Table:
    fitted, (_, _, visitor, plays) = _compute_fitted_values(cells, sent)
    measures = (plays, _decode_array(cells, "share_sum"), fitted)
    plays, shares, fitted = (np.bincount(visitor, measure) for measure in measures)
    keys = cells["visitor_keys"].combine_chunks().flatten()
    columns = {"entity_id": keys, "plays": plays.astype(np.int64), "share_sum": shares}
    return pa.table(
        columns | {"effect": (shares - plays * mean - fitted) / (plays + penalty)}
    )


def _extract_shared_effects(state: pa.Table, entities: pa.Table) -> pa.Table:
    effects = _advance_vectors(state)["effect"][
        entities["number"].to_numpy() % (1 << _SLOT_BITS)
    ]
    entity_totals = entities.select(["kind", "entity_id", "plays", "share_sum"])
    return entity_totals.append_column("effect", pa.array(effects))


def _sum_by_slot(messages: pa.Table, column: str) -> np.ndarray:
    """Sum ``column`` per slot, in block order so that the result is deterministic."""
    messages = messages.sort_by("block")
    return np.bincount(
        _decode_array(messages, "slots", np.int32), _decode_array(messages, column)
    )


def _decode_array(rows: pa.Table, column: str, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(rows[column].to_pylist()), kind)


def _encode_array(array: np.ndarray) -> bytes:
    return array.astype(np.int32 if array.dtype.kind == "i" else np.float64).tobytes()


def _to_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    fields = (field.split() for field in schema.split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    )
