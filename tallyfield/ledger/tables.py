"""The four ledger tables and incremental ingestion of overlapping monthly payloads."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyfield.functions.calendar import format_month_index, utc_month_index
from tallyfield.functions.expressions import literal, aliased_exprs
from tallyfield.functions.numbers import finite_or_null
from tallyfield.functions.text import pack_hex
from tallyfield.operators.joins import lookup_join
from tallyfield.operators.ranking import first_per_key
from tallyfield.session import new_scratch_path
from tallyfield.sources.documents import escape_glob
from tallyfield.sources.json_files import read_json
from tallyfield.sources.parquet import write_table
from tallyfield.sources.segments import RANGE_WIDTH, SegmentStore, TableLayout
from tallyfield.sources.tables import SCHEMAS, read_table, create_local_df

# The base coin on one side of every pool, the mint/burn address, and a burn-only address.
BASE_COIN = "0xba5eba5eba5eba5eba5eba5eba5eba5eba5eba5e"
ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"
DEAD_ADDRESS = "0x000000000000000000000000000000000000dead"

# Pool activity classes, from least to most active.
STRATA = {"low": "bajo", "medium": "medio", "high": "alto"}

LOG_POSITION = ("block_number", "log_index")
EVENT_COUNTS = {
    f"{kind}s": f"count_if(event_type = '{kind}')" for kind in ("sync", "mint", "burn")
}
BASE_SIDE = f"IF(lower(token0) = {literal(BASE_COIN)}, 0, 1)"
TRANSFER_VALUE = f"coalesce({finite_or_null('value')}, 0) AS value"

# Maps each table to the payload array field that holds its rows.
PAYLOAD_ARRAYS = {
    "pools": "pools",
    "tokens": "metadata",
    "pool_events": "events",
    "transfers": "transfers",
}

# Deduplication keys for each table: only exact duplicates share a key.
ROW_KEYS = {
    "pools": ("pair_address", "batch_no"),
    "tokens": ("token_address",),
    "pool_events": LOG_POSITION,
    "transfers": LOG_POSITION,
}

LOGS = ("pool_events", "transfers")

# Tables with more loads than this are compacted, to limit the number of directories a read opens.
MAX_LOADS = 8

_LOG_CONTENTS = {
    "n_rows": "count(*)",
    "min_block": "min(block_number)",
    "max_block": "max(block_number)",
    "n_transactions": f"count(DISTINCT {pack_hex('transaction_hash')})",
}

_FILES = TableLayout(
    "path STRING, length BIGINT, modificationTime TIMESTAMP",
    ("path", "length", "modificationTime"),
)


class Ledger(NamedTuple):
    """The ledger tables. They may contain duplicate rows, which each job must handle."""

    pools: DataFrame
    tokens: DataFrame
    pool_events: DataFrame
    transfers: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, source: str, version: int | None = None
    ) -> "Ledger":
        """Read all tables from a source directory, or from a ledger store at ``version`` (default latest)."""
        version = get_ledger_store(spark, source).manifest(version).version
        return cls(
            *(read_ledger_table(spark, source, name, version) for name in cls._fields)
        )


def get_ledger_store(
    spark: SparkSession, folder: str, range_width: int = RANGE_WIDTH
) -> SegmentStore:
    """Return the store for the four tables and the list of ingested files, with logs partitioned by block range."""
    layouts = {
        name: TableLayout(SCHEMAS[name], keys) for name, keys in ROW_KEYS.items()
    }
    log_layouts = {
        name: layouts[name]._replace(position="block_number") for name in LOGS
    }
    return SegmentStore(
        spark, folder, layouts | log_layouts | {"payloads": _FILES}, range_width
    )


def open_ledger_store(spark: SparkSession, folder: str) -> SegmentStore:
    """Open an existing ledger store, raising ``FileNotFoundError`` if there is none."""
    if not (store := get_ledger_store(spark, folder)).is_started:
        raise FileNotFoundError(f"{folder} holds no stored ledger")
    return store


def read_ledger_table(
    spark: SparkSession, source: str, name: str, version: int | None = None
) -> DataFrame:
    """Read one table from a source directory or a ledger store (see :func:`get_ledger_store`)."""
    if not (store := get_ledger_store(spark, source)).is_started:
        return read_table(spark, source, name)
    df = store.read(name, version=version)
    return deduplicate_pools(df) if name == "pools" else df


def deduplicate_pools(pools: DataFrame) -> DataFrame:
    """Keep the record from the earliest batch for each pool."""
    return first_per_key(pools, ["pair_address"], "batch_no")


def deduplicate_log(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate events or transfers, projecting to the log position and ``columns`` (SQL) before the shuffle."""
    return log.selectExpr(*LOG_POSITION, *columns).distinct()


def with_token_creation(pools: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add the earliest ``token_creation_block`` of each pool's token, matching addresses case-insensitively."""
    join_key = aliased_exprs(lower_address="lower(token_address)")
    creation_blocks = tokens.groupBy(*join_key).agg(
        *aliased_exprs(token_creation_block="min(token_creation_block)")
    )
    return lookup_join(
        pools.select("*", *join_key), creation_blocks, ["lower_address"], "left"
    ).drop("lower_address")


def merge_payloads(
    spark: SparkSession, payloads: str, target: str, multi_line: bool = False
) -> Ledger:
    """Merge a directory of nested JSON payloads into the ledger store at ``target``, skipping duplicates.

    Each load inserts only new rows and commits all tables atomically. Previously ingested files are skipped, and
    new ones are parsed once. Events and transfers of unknown pools are retained. The merge is idempotent:
    redelivering or reloading a payload has no effect.
    """
    store = get_ledger_store(spark, target)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(payloads)
        .select(*_FILES.keys)
    )
    if store.is_started:
        files = files.subtract(store.read("payloads"))
        if files.isEmpty():
            return Ledger.read(spark, target)

    files = write_table(files, new_scratch_path(spark, "payload-files"))
    paths = [escape_glob(row.path) for row in files.collect()]
    schema = ", ".join(
        f"{array} ARRAY<STRUCT<{SCHEMAS[table]}>>"
        for table, array in PAYLOAD_ARRAYS.items()
    )
    # Zip and explode the arrays to one element per row, so stored row size does not grow with payload size.
    exploded = read_json(spark, paths or payloads, schema, multi_line).selectExpr(
        f"inline(arrays_zip({', '.join(f'coalesce({array}, array())' for array in PAYLOAD_ARRAYS.values())}))"
    )
    parsed = write_table(
        exploded.toDF(*PAYLOAD_ARRAYS), new_scratch_path(spark, "payloads")
    )
    tables = {
        table: parsed.where(f"{table} IS NOT NULL").select(f"{table}.*")
        for table in Ledger._fields
    }
    store.append(
        (
            tables | {"pools": deduplicate_pools(tables["pools"]), "payloads": files}
        ).items(),
        only_new=True,
    )
    store.compact(MAX_LOADS)
    return Ledger.read(spark, target)


def describe_block_ranges(store: SegmentStore) -> DataFrame:
    """Return current row, transaction and segment counts and block bounds for each log table and block range."""
    manifest = store.manifest()
    keys = ["table_name", "block_range"]
    segment_counts = Counter(
        (log, range_id)
        for log in LOGS
        for part in manifest.parts[log]
        for range_id in part.ranges
    )
    schema = "table_name STRING, block_range BIGINT, n_segments INT"
    segment_counts_df = create_local_df(
        store.spark, [(*key, count) for key, count in segment_counts.items()], schema
    )

    def read_with_block_range(log: str) -> DataFrame:
        key_columns = aliased_exprs(
            table_name=literal(log), block_range=store.range_of(log, manifest.width)
        )
        return store.read(log, version=manifest.version).select(
            *key_columns, "block_number", "transaction_hash"
        )

    return (
        DataFrame.union(*map(read_with_block_range, LOGS))
        .groupBy(*keys)
        .agg(*aliased_exprs(**_LOG_CONTENTS))
        .join(segment_counts_df, keys)
    )


def summarize_monthly_additions(
    store: SegmentStore, since: int, until: int | None = None
) -> DataFrame:
    """Summarise the rows, blocks and transactions added between two versions, by log table and UTC month.

    ``n_late`` counts late-arriving rows: those at or below the log's high-water mark (its maximum block at
    ``since``). Previously published metrics are stale for any month with late rows.
    """
    start_manifest, until = store.manifest(since), store.manifest(until).version

    def read_added_rows(log: str) -> DataFrame:
        high_water_mark = max(
            (part.high for part in start_manifest.parts[log]), default="NULL"
        )
        key_columns = aliased_exprs(
            table_name=literal(log),
            month=format_month_index(utc_month_index("block_timestamp")),
        )
        added_df = store.added(log, since, until)
        return added_df.select(
            *key_columns,
            "block_number",
            "transaction_hash",
            *aliased_exprs(is_late=f"block_number <= {high_water_mark}"),
        )

    by_month = DataFrame.union(*map(read_added_rows, LOGS)).groupBy(
        "table_name", "month"
    )
    return by_month.agg(*aliased_exprs(**_LOG_CONTENTS, n_late="count_if(is_late)"))


def build_pool_overview(ledger: Ledger) -> DataFrame:
    """Return each pool of a merged ledger with its base side, token creation block, and event and transfer counts."""
    event_counts = ledger.pool_events.groupBy("pair_address").agg(
        *aliased_exprs(n_events="count(*)")
    )
    transfer_counts = ledger.transfers.groupBy("token_address").agg(
        *aliased_exprs(n_transfers="count(*)")
    )
    pools = lookup_join(
        with_token_creation(ledger.pools, ledger.tokens),
        transfer_counts,
        ["token_address"],
        "left",
    )
    return pools.join(event_counts, "pair_address", "left").select(
        *"pair_address batch_no token_address pair estrato".split(),
        *aliased_exprs(base_side=BASE_SIDE),
        "token_creation_block",
        *aliased_exprs(
            n_events="coalesce(n_events, 0)", n_transfers="coalesce(n_transfers, 0)"
        ),
    )
