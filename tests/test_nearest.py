from tallyfield.operators.nearest import find_nearest_sites
from tests.support import get_physical_plan


def test_min_aggregation_excludes_tile_members_column(spark):
    points_df = spark.range(40).selectExpr(
        "id", "double(id) AS latitude", "0D AS longitude"
    )
    nearest_df = find_nearest_sites(points_df, points_df.where("id % 5 = 0"), "id")
    min_aggregates = [
        line
        for line in get_physical_plan(nearest_df).splitlines()
        if "Aggregate" in line and "min(" in line
    ]
    assert min_aggregates and not any("members" in line for line in min_aggregates)
    assert {row.id: row.nearest for row in nearest_df.collect()} == {
        key: min(5 * round(key / 5), 35) for key in range(40)
    }
