"""Rank and select a video's renditions (assets)."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# API asset types suitable for a playback URL, in order of preference.
ASSET_PREFERENCE = ("Mp4VideoFile", "HdMp4VideoFile", "OriginalFile")


def asset_rank(
    asset_type: Column, preference: Sequence[str] = ASSET_PREFERENCE
) -> Column:
    """Return the 1-based rank of a type in ``preference``; unlisted and null types tie for last."""
    position = F.array_position(F.lit(list(preference)), asset_type)
    return F.coalesce(F.nullif(position, F.lit(0)), F.lit(len(preference) + 1)).cast(
        "int"
    )


def best_asset(assets: Column, preference: Sequence[str] = ASSET_PREFERENCE) -> Column:
    """Return ``(rank, position, url)`` of the first top-ranked asset, or null if there are none."""

    def rank_asset(asset: Column, position: Column) -> Column:
        rank = asset_rank(asset["type"], preference)
        return F.struct(
            rank.alias("rank"), position.alias("position"), asset["url"].alias("url")
        )

    return F.array_min(F.transform(assets, rank_asset))
