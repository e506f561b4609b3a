"""Access to care: the distance from each unit to the nearest top-level hospital."""

from pyspark.sql import DataFrame

from tallyfield.functions.expressions import aliased_exprs
from tallyfield.operators.joins import lookup_join
from tallyfield.operators.nearest import find_nearest_sites
from tallyfield.session import materialize

_HAS_VALID_COORDINATES = (
    "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
)


def compute_referral_distances(
    catalog_df: DataFrame, facilities_df: DataFrame
) -> DataFrame:
    """Find each unit's nearest unit with a level-3 institution, in any parent, and the great-circle distance to it.

    A unit with its own level-3 institution matches itself. The result is null for units without valid coordinates,
    and for all units if no unit with valid coordinates has such an institution.
    """
    level3_df = facilities_df.where("has_level3 = 1").selectExpr(
        "unit", "true AS refers"
    )
    units_df = materialize(
        catalog_df.select("unit", "parent", "latitude", "longitude").join(
            level3_df, "unit", "left"
        )
    )
    referral_sites_df = units_df.where(f"{_HAS_VALID_COORDINATES} AND refers")
    nearest_df = find_nearest_sites(
        units_df.where(f"{_HAS_VALID_COORDINATES} AND refers IS NULL"),
        referral_sites_df,
        "unit",
    )
    matches_df = nearest_df.unionByName(
        referral_sites_df.select(
            "unit", *aliased_exprs(nearest="unit", distance_km="0D")
        )
    )
    enriched_df = lookup_join(
        matches_df,
        referral_sites_df.select(
            *aliased_exprs(nearest="unit", nearest_parent="parent")
        ),
        ["nearest"],
    )
    return units_df.join(enriched_df, "unit", "left").selectExpr(
        "unit", "parent", "nearest AS nearest_unit", "nearest_parent", "distance_km"
    )
