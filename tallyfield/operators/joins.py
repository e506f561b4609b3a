"""Skew-resistant many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tallyfield.functions.expressions import identifier, aliased_exprs
from tallyfield.session import materialize

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 500_000
MAX_HOT_KEYS = 20_000


def _estimate_field_bytes(field: StructField) -> str:
    """Return SQL that estimates a field's size in bytes in a broadcast row."""
    column = identifier(field.name)
    if isinstance(field.dataType, StringType | BinaryType):
        return f"16 + coalesce(octet_length({column}), 0)"
    return (
        "16"
        if isinstance(field.dataType, AtomicType)
        else f"16 + octet_length(to_json(struct({column})))"
    )


def lookup_join(
    fact_df: DataFrame, dim_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``fact_df`` to a dimension table with one row per key, using an inner, left, semi or anti join.

    The dimension is materialized and its size estimated. A small dimension is broadcast, which avoids
    shuffling the fact table; otherwise the join is salted.
    """
    dim_df = materialize(dim_df)
    size_bytes = (
        dim_df.selectExpr(
            f"sum({' + '.join(map(_estimate_field_bytes, dim_df.schema))})"
        ).first()[0]
        or 0
    )
    if size_bytes <= BROADCAST_BYTES:
        return fact_df.join(F.broadcast(dim_df), list(keys), how)
    return salted_join(fact_df, dim_df, keys, how)


def salted_join(
    fact_df: DataFrame, dim_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts each hot key in proportion to its number of fact rows.

    Only the dimension rows of hot keys are replicated. Keys outside the top ``MAX_HOT_KEYS`` are joined
    unsalted; each holds less than ``1 / MAX_HOT_KEYS`` of the fact rows.
    """
    keys = list(keys)
    salt_counts_df = fact_df.groupBy(*keys).agg(
        *aliased_exprs(_salts=f"int(ceil(count(*) / {ROWS_PER_SALT}))")
    )
    hot_keys_df = F.broadcast(
        materialize(
            salt_counts_df.where("_salts > 1")
            .orderBy(F.desc("_salts"))
            .limit(MAX_HOT_KEYS)
        )
    )
    # Salt by input partition ID: this spreads even identical rows and is stable across task retries.
    salt = F.expr("pmod(spark_partition_id(), coalesce(_salts, 1))")
    salted_df = (
        fact_df.join(hot_keys_df, keys, "left").withColumn("_salt", salt).drop("_salts")
    )
    replicated_df = dim_df.join(hot_keys_df, keys, "left").selectExpr(
        "*", "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return salted_df.join(
        replicated_df.drop("_salts").hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def find_orphan_keys(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` in ``children`` that is missing from ``parents``, with its ``n_rows``.

    Aggregating before the join avoids skew.
    """
    counts_df = children.groupBy(key).agg(*aliased_exprs(n_rows="count(*)"))
    return counts_df.join(parents.select(key).distinct(), key, "left_anti")
