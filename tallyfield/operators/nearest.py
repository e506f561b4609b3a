"""Exact nearest-neighbour search on a sphere without a cross join.

The n sites are partitioned along a Z-order curve into about sqrt(n) tiles, each with a bounding ball. A point is
compared only with tiles whose ball could contain a site closer than the nearest tile centre. Distances are chord
lengths between unit vectors, so the date line and the poles need no special handling.
"""

from math import isqrt

from pyspark.sql import DataFrame

from tallyfield.functions.expressions import aliased_exprs_once, aliased_exprs
from tallyfield.operators.joins import lookup_join
from tallyfield.operators.ordered import add_row_numbers
from tallyfield.session import materialize, repartition_across_tasks

EARTH_RADIUS_KM = 6371
Z_ORDER_BITS = 24
# Every task receives one bounding ball per tile, about 60 bytes each.
MAX_TILES = 65_536

_LATITUDE = "radians(latitude)"
_LONGITUDE = "radians(longitude)"
_UNIT_VECTOR_SQL = (
    f"struct(cos({_LATITUDE}) * cos({_LONGITUDE}) AS x, cos({_LATITUDE}) * sin({_LONGITUDE}) AS y, "
    f"sin({_LATITUDE}) AS z)"
)


def _chord_distance(a: str, b: str) -> str:
    return f"sqrt({' + '.join(f'pow({a}.{axis} - {b}.{axis}, 2)' for axis in 'xyz')})"


def _z_order_sql() -> str:
    """Return SQL that interleaves the bits of both coordinates; parsing binary as base 4 spaces the bits out."""
    normalised_coords = ("(latitude + 90) / 180", "(longitude + 180) / 360")
    return "2 * {} + {}".format(
        *(
            f"bigint(conv(bin(bigint({coord} * {2**Z_ORDER_BITS})), 4, 10))"
            for coord in normalised_coords
        )
    )


def _build_tiles(sites_df: DataFrame, key: str) -> DataFrame:
    """Return each ``tile`` with its ``members``, one member as the ``centre`` and the bounding ``radius``."""
    locations_df = materialize(
        sites_df.groupBy("latitude", "longitude").agg(
            *aliased_exprs(site=f"min({key})")
        )
    )
    n_tiles = min(isqrt(locations_df.count()) + 1, MAX_TILES)
    z_ordered_df = add_row_numbers(
        locations_df.select(
            "site", *aliased_exprs(at=_UNIT_VECTOR_SQL, curve=_z_order_sql())
        ),
        [],
        ["curve", "site"],
        "place",
        "n",
    )
    tiles_df = z_ordered_df.groupBy(
        *aliased_exprs(tile=f"(place - 1) * {n_tiles} DIV n")
    ).agg(*aliased_exprs(members="sort_array(collect_list(struct(place, site, at)))"))
    with_centre_df = tiles_df.selectExpr(
        "*", "members[int(size(members) DIV 2)].at AS centre"
    )
    radius_sql = (
        f"array_max(transform(members, m -> {_chord_distance('m.at', 'centre')}))"
    )
    return materialize(with_centre_df.select("*", *aliased_exprs(radius=radius_sql)))


def find_nearest_sites(
    points_df: DataFrame, sites_df: DataFrame, key: str
) -> DataFrame:
    """Return each point's ``key`` with the key of the ``nearest`` site and its ``distance_km``.

    Ties go to the smallest site key. Both inputs must have a unique ``key`` and a valid ``latitude`` and
    ``longitude``. The result is empty if there are no sites.
    """
    tiles_df = _build_tiles(sites_df, key)
    bounding_balls = (
        tiles_df.selectExpr("collect_list(struct(tile, centre, radius))")
        .scalar()
        .alias("balls")
    )
    centre_distances_sql = f"transform(balls, b -> struct(b.tile AS tile, {_chord_distance('at', 'b.centre')} AS gap, b.radius AS radius))"
    vectors_df = repartition_across_tasks(
        points_df.select(key, "latitude", "longitude"), key
    ).select(key, bounding_balls, aliased_exprs_once(at=_UNIT_VECTOR_SQL))
    distances_df = vectors_df.select(
        key, "at", aliased_exprs_once(gaps=centre_distances_sql)
    )
    search_radius_df = distances_df.select(
        "*", aliased_exprs_once(reach="array_min(gaps.gap) + 1e-12")
    )
    candidate_tiles_df = search_radius_df.selectExpr(
        key, "at", "explode(filter(gaps, g -> g.gap - g.radius <= reach).tile) AS tile"
    )
    nearest_in_tile_sql = f"array_min(transform(members, m -> struct({_chord_distance('at', 'm.at')} AS chord, m.site AS site)))"
    # min() over structs uses a sort-based aggregate, so drop the tile's members array before aggregating.
    candidate_sites_df = lookup_join(
        candidate_tiles_df, tiles_df.select("tile", "members"), ["tile"]
    ).select(key, aliased_exprs_once(closest=nearest_in_tile_sql))
    nearest_df = candidate_sites_df.groupBy(key).agg(
        *aliased_exprs(best="min(closest)")
    )
    great_circle_sql = f"2 * {EARTH_RADIUS_KM} * asin(least(best.chord / 2, 1))"
    return nearest_df.select(
        key, *aliased_exprs(nearest="best.site", distance_km=great_circle_sql)
    )
