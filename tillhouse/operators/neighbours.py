"""Exact nearest-neighbour search for stores, avoiding pairwise comparison in dense areas.

Coordinates are quantised to voxels and indexed in a 3D grid whose cell size doubles at each level.
The smallest cell that a store shares with another bounds the distance to its nearest neighbour, so
only a few nearby cells of similar size are searched: metres in dense areas, the full search radius
in sparse ones. A dense cell is searched only from voxels that are isolated at that scale, and few
of those fit near it, which limits join fan-out.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillhouse.functions.geo import great_circle_km, is_valid_location, to_cartesian_km
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize

DISTANCE_DECIMALS = 3

# Each store is exploded into one row per grid level, so memory use far exceeds the input size.
STORES_PER_TASK = 20_000

# Voxel edge length, small enough that any distance within a voxel rounds to zero.
_SPOT_KM = 0.25 * 10**-DISTANCE_DECIMALS
# Extra search radius, in voxels, to include stores that tie with the nearest after rounding.
_TIE_MARGIN = 5
_FINEST_LEVEL = 2

_SPOT = ("x", "y", "z")
_CELL = ("level", "cell_x", "cell_y", "cell_z")


def _keep_two_smallest_ids(stores: DataFrame, *group_cols: str) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("store_id")
    )
    return stores.withColumn("position", row_number).where(col("position") <= 2)


def _assign_grid_cells(rows: DataFrame, levels: range) -> DataFrame:
    """Explode each row by grid level and add the cell containing its voxel."""
    cell_cols = {f"cell_{axis}": expr(f"shiftright({axis}, level)") for axis in _SPOT}
    return rows.withColumn("level", explode(lit(list(levels)))).withColumns(cell_cols)


def _shuffle_join(
    rows: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Force a sort-merge lookup join so that parallelism reflects the actual data size.

    Spark's size estimates ignore the rows added by explode. Without the hint it would broadcast
    them and run all downstream steps in the few tasks sized for the unexploded stores.
    """
    return lookup_join(rows, lookup_df.hint("merge"), *keys, how=how)


def _get_candidate_cells(
    voxels: DataFrame, max_radius: int, max_level: int
) -> DataFrame:
    """Return the grid cells to search for the nearest neighbours of each voxel's stores."""
    voxel_cells = _assign_grid_cells(voxels, range(_FINEST_LEVEL, max_level))
    shared_cells = (
        voxel_cells.groupBy(*_CELL)
        .agg(F.sum("stores").alias("crowd"))
        .where("crowd > 1")
    )
    min_shared_levels = (
        _shuffle_join(voxel_cells, shared_cells, *_CELL)
        .groupBy(*_SPOT, "second_id")
        .agg(F.min(when(col("crowd").isNotNull(), col("level"))).alias("shared_level"))
    )
    diagonal = ceil(math.sqrt(3) * F.pow(2, "shared_level"))
    cells = min_shared_levels.withColumns(
        {
            "radius": least(diagonal, lit(max_radius)) + _TIE_MARGIN,
            "level": coalesce(col("shared_level") + 1, lit(max_level)),
        }
    )
    for axis in _SPOT:
        bounds = (expr(f"shiftright({axis} {sign} radius, level)") for sign in "-+")
        cells = cells.withColumn(f"cell_{axis}", explode(sequence(*bounds)))
    return cells


def _nearest_store_aggs(distance: Column) -> list[Column]:
    nearest = F.min(struct(distance.alias("distance_km"), col("rival_id")))
    return [
        nearest["rival_id"].alias("nearest_store_id"),
        nearest["distance_km"].alias("distance_km"),
    ]


def nearest_stores(stores: DataFrame, radius_km: float) -> DataFrame:
    """Return ``nearest_store_id`` and ``distance_km`` for each store with valid coordinates.

    Both are null if no other store is within ``radius_km``. Distances are rounded to metres before
    comparison, and ties are broken by the smallest store id.
    """
    max_radius = math.ceil(radius_km / _SPOT_KM)
    max_level = max(max_radius.bit_length(), _FINEST_LEVEL + 1)
    location = col("place")
    store_locations = materialize(
        stores.select("store_id", struct("latitude", "longitude").alias("place"))
        .where(is_valid_location(location))
        .withColumns(
            {
                axis: floor(km / _SPOT_KM)
                for axis, km in to_cartesian_km(location).items()
            }
        ),
        "located-stores",
    )
    num_partitions = store_locations.count() // STORES_PER_TASK + 1
    voxels = (
        _keep_two_smallest_ids(store_locations, *_SPOT)
        .groupBy(*_SPOT)
        .agg(
            count("*").alias("stores"),
            F.max(when(col("position") == 2, col("store_id"))).alias("second_id"),
        )
        .repartition(num_partitions)
    )
    # Among stores with identical coordinates, only the two smallest ids can be a nearest neighbour.
    neighbours = _keep_two_smallest_ids(store_locations, "place").repartition(
        num_partitions
    )
    neighbours = _assign_grid_cells(neighbours, range(_FINEST_LEVEL + 1, max_level + 1))
    neighbours = neighbours.select(
        *_CELL, col("store_id").alias("rival_id"), location.alias("rival_place")
    )
    # Stores in the same voxel are already at distance zero, so only a smaller id can win the tie.
    candidates = (
        _shuffle_join(
            neighbours,
            _get_candidate_cells(voxels, max_radius, max_level),
            *_CELL,
            how="inner",
        )
        .where(col("second_id").isNull() | (col("rival_id") <= col("second_id")))
        .select(*_SPOT, "rival_id", "rival_place")
    )
    distance = F.round(great_circle_km(location, col("rival_place")), DISTANCE_DECIMALS)
    nearest = (
        _shuffle_join(store_locations, candidates, *_SPOT, how="inner")
        .where(col("rival_id") != col("store_id"))
        .groupBy("store_id")
        .agg(*_nearest_store_aggs(distance))
        .where(col("distance_km") <= radius_km)
    )
    return store_locations.select("store_id").join(nearest, "store_id", "left")
