"""Audit filter interactions: rows kept, removed and redundantly rejected at each step of every filter order.

Each row is reduced to a *bitmask* of the filters it fails. Each bitmask maps to one packed integer with a 64-bit
counter for every outcome, step and order. Adding packed integers adds all their counters at once. A counter cannot
exceed the row count, which fits in a long, so it never overflows into the next one.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfield.functions.expressions import (
    aliased_exprs_once,
    identifier,
    aliased_exprs,
)
from tallyfield.llm.batches import stored
from tallyfield.llm.text import count_characters, split_words_sql
from tallyfield.operators.joins import salted_join

COUNTER_DTYPE = np.dtype("<i8")
MAX_FILTERS = 7

OUTCOMES = ("kept", "removed", "redundant", "unique_fails")

# SQL failure conditions over a document's ``text`` and ``words``. DUPLICATE_FILTER rejects copies of earlier documents.
TEXT_FILTERS = {
    "A": "size(words) < 50",
    "B": "100L * size(array_distinct(words)) < 65L * size(words)",
    "C": f"100 * {count_characters('text', '[A-Z]')} > 5L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
DUPLICATE_FILTER = "E"
LABEL_LOSSES = {"good_lost": "quality = 1", "toxic_lost": "toxic = 1"}


@dataclass
class PackedCounters:
    """Counters packed into big integers: one bank per outcome and per loss, each with a counter per order and step.

    The low ``n_filters`` bits of a mask flag the filters a row fails; the higher bits flag the loss conditions it meets.
    """

    n_filters: int
    n_losses: int
    _banks: dict[int, tuple[int, int]] = field(default_factory=dict)

    @cached_property
    def orders(self) -> np.ndarray:
        """Return all filter permutations as an array of filter indices, indexed by order and step."""
        return np.array(list(permutations(range(self.n_filters))))

    def _outcomes(self, failure_mask: int) -> tuple[int, int]:
        """Return one row's packed counters for all outcomes, and for the ``removed`` outcome alone."""
        fails = failure_mask >> self.orders & 1
        n_failed = fails.cumsum(axis=1)
        removed = fails * (n_failed == 1)
        banks = np.array(
            [
                n_failed == 0,
                removed,
                fails - removed,
                fails * (failure_mask.bit_count() == 1),
            ],
            COUNTER_DTYPE,
        )
        return int.from_bytes(banks.tobytes(), "little"), int.from_bytes(
            banks[1].tobytes(), "little"
        )

    def of(self, mask: int) -> int:
        """Return the packed counters for a single row with the given bitmask."""
        loss_mask, failure_mask = divmod(mask, 2**self.n_filters)
        if failure_mask not in self._banks:
            self._banks[failure_mask] = self._outcomes(failure_mask)
        (outcomes, removed), bank_bits = (
            self._banks[failure_mask],
            8 * COUNTER_DTYPE.itemsize * self.orders.size,
        )
        loss_indices = (i for i in range(self.n_losses) if loss_mask >> i & 1)
        return outcomes + sum(
            removed << bank_bits * (len(OUTCOMES) + i) for i in loss_indices
        )

    def total(self, mask_counts: Iterable[tuple[int, int]]) -> int:
        """Sum the packed counters over (mask, row count) pairs."""
        return sum(self.of(mask) * n_rows for mask, n_rows in mask_counts)

    def unpack(self, counters: int) -> np.ndarray:
        """Unpack the counters into an array indexed by bank, order and step."""
        shape = (len(OUTCOMES) + self.n_losses, *self.orders.shape)
        return np.frombuffer(
            counters.to_bytes(np.prod(shape) * COUNTER_DTYPE.itemsize, "little"),
            COUNTER_DTYPE,
        ).reshape(shape)


def _bitmask_sql(conditions: Iterable[str]) -> str:
    return " + ".join(
        [
            "0L",
            *(
                f"IF({condition}, {2**bit}L, 0L)"
                for bit, condition in enumerate(conditions)
            ),
        ]
    )


def _bits(mask_col: str, names: Sequence[str]) -> dict[str, str]:
    return {name: f"getbit({mask_col}, {bit}) = 1" for bit, name in enumerate(names)}


def audit_filters(
    df: DataFrame,
    failure_conditions: Mapping[str, str],
    group_expr: str,
    loss_conditions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count filter outcomes per ``part``, ``filter_order`` (concatenated filter names) and 1-based ``step``.

    ``group_expr`` is the SQL expression for ``part``. ``failure_conditions`` maps each filter name to the SQL condition
    under which a row fails it; a null result passes. The output counts the rows ``kept`` after the step, ``removed`` by
    it, ``redundant`` (failing it but already removed) and ``unique_fails`` (failing only this filter). Each entry of
    ``loss_conditions`` adds a count of the rows removed by the step that meet that condition. ``shapley`` is the total
    removed by the step's ``filter`` across all orders; divide it by the number of orders to get the Shapley value.

    Steps with zero counts are included. A null ``part`` becomes an empty string, duplicate rows are counted
    individually, and empty input returns no rows.
    """
    names = list(failure_conditions)
    loss_conditions = dict(loss_conditions or {})
    if not 0 < len(names) <= MAX_FILTERS:
        raise ValueError(f"all orders can be listed for 1 to {MAX_FILTERS} filters")
    counters = PackedCounters(len(names), len(loss_conditions))
    metric_names = [*OUTCOMES, *loss_conditions]

    def build_report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filter_ids = counters.orders.ravel()
        order_labels = ["".join(names[i] for i in order) for order in counters.orders]
        step_cols = {
            "filter_order": pa.array(np.repeat(order_labels, len(names))),
            "step": pa.array(
                np.arange(len(filter_ids), dtype=np.int32) % len(names) + 1
            ),
        }
        for row in (row for batch in batches for row in batch.to_pylist()):
            metrics = dict(
                zip(
                    metric_names,
                    counters.unpack(counters.total(row["masks"])).reshape(
                        len(metric_names), -1
                    ),
                )
            )
            total_removed = pa.array(
                [
                    sum(metrics["removed"][filter_ids == i].tolist())
                    for i in range(len(names))
                ]
            )
            filter_cols = {
                "shapley": total_removed.take(filter_ids),
                "filter": pa.array(names).take(filter_ids),
            }
            yield pa.record_batch(
                {"part": pa.repeat(row["part"], len(filter_ids))}
                | step_cols
                | metrics
                | filter_cols
            )

    keys = aliased_exprs(
        part=f"coalesce(string({group_expr}), '')",
        mask=_bitmask_sql([*failure_conditions.values(), *loss_conditions.values()]),
    )
    # Partial aggregation means each task shuffles at most one count per (part, mask), however large the group is.
    mask_counts_df = df.select(*keys).groupBy("part", "mask").count()
    grouped_df = mask_counts_df.groupBy("part").agg(
        *aliased_exprs(masks="collect_list(array(mask, count))")
    )
    metrics_ddl = ", ".join(
        f"{identifier(name)} long" for name in [*metric_names, "shapley"]
    )
    return grouped_df.mapInArrow(
        build_report,
        f"part string, filter_order string, step int, {metrics_ddl}, filter string",
    )


def audit_documents(
    docs_df: DataFrame,
    labels_df: DataFrame,
    group_expr: str = "source",
    text_filters: Mapping[str, str] = TEXT_FILTERS,
    duplicate_filter: str = DUPLICATE_FILTER,
    loss_conditions: Mapping[str, str] = LABEL_LOSSES,
) -> DataFrame:
    """Run :func:`audit_filters` on documents with ``text_filters`` and an exact-duplicate filter.

    A document is a duplicate if one with a smaller id, in any group, has the same text. Texts are read once, without
    truncation, and compared by SHA-256; null text is treated as empty. Identical texts tied for the smallest id all
    pass. A null id is neither smaller nor larger than any other and matches no labels. A document counts towards a
    loss if any of its rows in ``labels_df`` meets the condition. Extra columns in either DataFrame are ignored.
    """
    texts_df = docs_df.select(
        "doc_id", *aliased_exprs(part=group_expr, text="coalesce(text, '')")
    )
    evaluated_df = texts_df.select(
        "*", aliased_exprs_once(words=split_words_sql("text"))
    ).select(
        "doc_id",
        "part",
        *aliased_exprs(
            failed=_bitmask_sql(text_filters.values()), digest="unhex(sha2(text, 256))"
        ),
    )
    results_df = stored(evaluated_df, "filter-facts")
    duplicates_df = (
        results_df.groupBy("digest")
        .agg(*aliased_exprs(original="min(doc_id)", last="max(doc_id)"))
        .where("original < last")
    )
    label_masks_df = labels_df.select(
        "doc_id", *aliased_exprs(marks=_bitmask_sql(loss_conditions.values()))
    ).where("marks > 0")
    doc_labels_df = label_masks_df.groupBy("doc_id").agg(
        *aliased_exprs(marks="bit_or(marks)")
    )
    joined_df = salted_join(
        salted_join(results_df, doc_labels_df, ["doc_id"], "left"),
        duplicates_df,
        ["digest"],
        "left",
    )
    failure_conditions = _bits("failed", list(text_filters)) | {
        duplicate_filter: "original < doc_id"
    }
    return audit_filters(
        joined_df, failure_conditions, "part", _bits("marks", list(loss_conditions))
    )
