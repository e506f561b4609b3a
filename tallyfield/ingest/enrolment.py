"""Ingest health insurance enrolment per unit from monthly snapshots by scheme."""

from pyspark.sql import DataFrame

from tallyfield.functions.expressions import literal, aliased_exprs
from tallyfield.functions.numbers import divide_half_even, total, parse_integer
from tallyfield.functions.text import trim_whitespace, zero_pad
from tallyfield.operators.profiling import content_digest
from tallyfield.operators.ranking import first_per_key
from tallyfield.session import concurrently
from tallyfield.sources.documents import records, write_manifest
from tallyfield.sources.parquet import write_table
from tallyfield.sources.tables import require_non_empty

# Maps each insurance scheme to its code in the source data.
SCHEME_CODES = {
    "contributory": "C",
    "subsidised": "S",
    "exception": "E",
    "indigenous": "I",
}
SCHEMES_WITH_SHARES = ("subsidised", "contributory", "exception")


def _parse_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(
        *aliased_exprs(
            unit=parse_integer("codmunicipio"),
            scheme=trim_whitespace("idregimen"),
            year=parse_integer("ano"),
            month=parse_integer("mes"),
            persons=f"coalesce({parse_integer('numpersonas')}, 0)",
        )
    )


def get_latest_enrolment(snapshots: DataFrame) -> DataFrame:
    """Return each unit's latest enrolment count per scheme, the total and the main schemes' percentages.

    A snapshot with a null date is treated as the latest. Ties within a month go to the larger count.
    """
    valid_df = _parse_snapshots(snapshots).where(
        "unit IS NOT NULL AND scheme IS NOT NULL"
    )
    latest_df = first_per_key(
        valid_df,
        ["unit", "scheme"],
        "year DESC NULLS FIRST, month DESC NULLS FIRST, persons DESC",
    )
    count_exprs = {
        f"n_{name}": f"sum(IF(scheme = {literal(code)}, persons, 0))"
        for name, code in SCHEME_CODES.items()
    }
    unit_totals = latest_df.groupBy("unit").agg(
        *aliased_exprs(**count_exprs, enrolled=" + ".join(count_exprs.values()))
    )
    share_exprs = {
        f"pct_{name}": divide_half_even(f"n_{name}", "enrolled", places=3, per=100)
        for name in SCHEMES_WITH_SHARES
    }
    return unit_totals.select("*", *aliased_exprs(**share_exprs))


def store_enrolment(snapshots: DataFrame, path: str) -> DataFrame:
    """Write the latest enrolment sorted by unit. The manifest lists the snapshot months in the input."""
    require_non_empty(snapshots, "the enrolment snapshots")
    period_sql = f"concat({zero_pad('year', 4)}, '-', {zero_pad('month', 2)})"
    table, period_counts = concurrently(
        snapshots.sparkSession,
        [
            lambda: write_table(
                get_latest_enrolment(snapshots), path, sorted_by=["unit"]
            ),
            lambda: dict(
                _parse_snapshots(snapshots)
                .groupBy(*aliased_exprs(period=period_sql))
                .count()
                .collect()
            ),
        ],
    )
    summary = table.agg(
        *aliased_exprs(
            rows="count(*)",
            enrolled=total("enrolled"),
            digest=content_digest(table.columns),
        )
    )
    (stats,) = records(summary)
    write_manifest(
        table,
        path,
        raw_rows=sum(period_counts.values()),
        periods=sorted(filter(None, period_counts)),
        units=stats["rows"],
        **stats,
    )
    return table
