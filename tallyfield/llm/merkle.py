"""Merkle manifest of a table: a root hash that commits to every row, and a short inclusion proof for each row.

The leaves of each source are sorted by id and hashed ``fanout`` at a time, level by level, into a *subroot*. The
subroots, sorted by source, are hashed the same way into the *root*.

Leaves are split into aligned *partitions*, each of which is one subtree, so a source of any size is distributed
across all tasks. The partitions then run a butterfly exchange. In round r, partitions whose numbers differ only in
digit r form a group and exchange their current subtree roots; every member computes the same ancestor hash and appends
the sibling hashes to its proof. After the last round each partition has the root and its complete upper proof, so no
top-down pass is needed.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfield.functions.expressions import (
    aliased_exprs_once,
    identifier,
    aliased_exprs,
)
from tallyfield.llm.batches import stored
from tallyfield.operators.joins import lookup_join, salted_join
from tallyfield.operators.ordered import add_row_numbers
from tallyfield.session import materialize, repartition_across_tasks
from tallyfield.sources.documents import exists, read_document, write_document
from tallyfield.sources.parquet import write_table

LEAVES = "leaves.parquet"
PARTITIONS = "partitions.parquet"
DESCRIPTION = "manifest.json"

# A proof has one step per level: the concatenated sibling digests ``before`` and ``after`` the node.
_EMPTY_PROOF = "CAST(array() AS ARRAY<STRUCT<before STRING, after STRING>>)"


@dataclass(frozen=True)
class TreeLayout:
    """Tree configuration: the ``fields`` hashed into a leaf, the leaf sort columns, and the shape of the tree.

    A partition holds ``fanout ** partition_levels`` leaves. Partition size affects task size but never a digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    source: str = "source"
    fanout: int = 16
    partition_levels: int = 3

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.partition_levels < 1:
            raise ValueError(
                "a node needs room for two children, and a partition at least one level"
            )

    def leaves_of(self, df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``source`` and ``leaf`` hash. Fields are encoded as 'bytes:value', or '-' if null."""
        values = (f"string({identifier(name)})" for name in self.fields)
        encoded_fields = ", ".join(
            f"coalesce(concat(octet_length({value}), ':', {value}), '-')"
            for value in values
        )
        source = f"string({identifier(self.source)})"
        return df.select(
            *aliased_exprs(
                doc_id=identifier(self.key),
                source=source,
                leaf=f"sha2(concat({encoded_fields}), 256)",
            )
        )


def _parent_hash_sql(digests: str) -> str:
    return f"sha2(concat_ws('', {digests}), 256)"


def _proof_step_sql(digests: str, index: str) -> str:
    """Return SQL for the one-step proof of the node at zero-based ``index`` in an array of sibling digests."""
    before = f"slice({digests}, 1, {index})"
    after = f"slice({digests}, {index} + 2, size({digests}))"
    return f"array(struct(concat_ws('', {before}) AS before, concat_ws('', {after}) AS after))"


def root_from_proof_sql(leaf: str, proof: str) -> str:
    """Return SQL that recomputes the root from a leaf and its proof. A null leaf gives null."""
    return f"aggregate({proof}, {leaf}, (node, step) -> sha2(concat(step.before, node, step.after), 256))"


def summarize_verification(verification_df: DataFrame) -> DataFrame:
    """Summarize :meth:`MerkleManifest.verify` output, replacing each proof with the SHA-256 of its siblings in order."""
    digest = aliased_exprs(
        proof_sha256=_parent_hash_sql(
            "flatten(transform(proof, step -> array(step.before, step.after)))"
        )
    )
    return verification_df.select(
        "doc_id", "leaf", "subroot", "root", *digest, "folded_root", "verified"
    )


def _build_subtrees(
    leaves: DataFrame, layout: TreeLayout, payload_cols: Sequence[str]
) -> DataFrame:
    """Return one row per partition, with its subtree root in ``node`` and all lower levels nested in ``children``."""
    keys = ["tree", "partition", "n_leaves"]
    nodes = repartition_across_tasks(leaves, "tree", "partition").select(
        *keys,
        "position",
        *aliased_exprs(node="leaf", children=f"struct({', '.join(payload_cols)})"),
    )
    for level in range(layout.partition_levels):
        sibling_groups = nodes.groupBy(
            *keys, *aliased_exprs(above=f"position DIV {layout.fanout}")
        ).agg(
            *aliased_exprs(
                children="sort_array(collect_list(struct(position, node, children)))"
            )
        )
        node_sql = f"IF(n_leaves > {layout.fanout**level}, {_parent_hash_sql('children.node')}, children[0].node)"
        nodes = sibling_groups.select(
            *keys, *aliased_exprs(position="above", node=node_sql), "children"
        )
    return nodes


def _exchange(partitions: DataFrame, fanout: int, span: int) -> DataFrame:
    """Run one butterfly round, given that each partition's ``node`` covers ``span`` ranks.

    ``circle`` identifies an independent exchange among ``n_ranks`` ranks, and ``speaks`` marks the one partition that
    sends for each ``rank``. An incomplete last subtree has no member in some groups, so its existing ranks also send
    to those groups.
    """
    child_index = f"int(rank DIV {span} % {fanout})"
    parent_start = f"rank - rank % {span * fanout}"
    subtree_size = f"least({span}, n_ranks - (rank - rank % {span}))"
    members = partitions.select(
        "*", *aliased_exprs(group=f"{parent_start} + rank % {span}")
    )
    messages = members.where(f"speaks AND n_ranks > {span}").select(
        "circle",
        "node",
        *aliased_exprs(
            seat=child_index,
            group=f"explode(sequence(group, {parent_start} + {span - 1}, {subtree_size}))",
        ),
    )
    sibling_groups = messages.groupBy("circle", "group").agg(
        *aliased_exprs(run="sort_array(collect_list(struct(seat, node))).node")
    )
    updated_cols = {
        "node": F.expr(f"IF(run IS NULL, node, {_parent_hash_sql('run')})"),
        "proof": F.expr(
            f"IF(run IS NULL, proof, concat(proof, {_proof_step_sql('run', child_index)}))"
        ),
    }
    with_siblings = lookup_join(members, sibling_groups, ["circle", "group"], "left")
    return materialize(
        with_siblings.withColumns(updated_cols).select(*partitions.columns)
    )


def _butterfly_exchange(
    partitions: DataFrame, fanout: int, max_ranks: int, **column_exprs: str
) -> DataFrame:
    """Run rounds until one node covers ``max_ranks`` ranks. ``column_exprs`` is the SQL for the :func:`_exchange` columns."""
    members = partitions.select("*", *aliased_exprs(**column_exprs))
    span = 1
    while span < max_ranks:
        members = _exchange(members, fanout, span)
        span = span * fanout
    return members.select(*partitions.columns)


def _build_upper_proofs(leaves: DataFrame, layout: TreeLayout) -> DataFrame:
    """Return each partition's ``subroot``, ``root`` and the ``proof`` from its top node to the root."""
    partition_size = layout.fanout**layout.partition_levels
    partition_roots = materialize(
        _build_subtrees(leaves, layout, ["position"]).select(
            "tree",
            "partition",
            "node",
            *aliased_exprs(
                n_partitions=f"(n_leaves - 1) DIV {partition_size} + 1",
                proof=_EMPTY_PROOF,
            ),
        )
    )
    max_partitions, n_trees = partition_roots.selectExpr(
        "coalesce(max(n_partitions), 0)", "count_if(partition = 0)"
    ).first()
    within_sources = {
        "circle": "tree",
        "rank": "partition",
        "n_ranks": "n_partitions",
        "speaks": "true",
    }
    partition_roots = _butterfly_exchange(
        partition_roots, layout.fanout, max_partitions, **within_sources
    )

    tree_ranks = add_row_numbers(
        partition_roots.where("partition = 0").select("tree"),
        [],
        ["tree"],
        "place",
        "n_trees",
    )
    partition_roots = lookup_join(partition_roots, tree_ranks, ["tree"]).selectExpr(
        "*", "node AS subroot"
    )
    across_sources = {
        "circle": "0",
        "rank": "place - 1",
        "n_ranks": "n_trees",
        "speaks": "partition = 0",
    }
    partition_roots = _butterfly_exchange(
        partition_roots, layout.fanout, n_trees, **across_sources
    )
    return partition_roots.selectExpr(
        "tree", "partition", "subroot", "node AS root", "proof"
    )


@dataclass(frozen=True)
class MerkleManifest:
    """A persisted manifest: the leaves with their positions, one upper proof per partition, and the root."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls, df: DataFrame, folder: str, layout: TreeLayout = TreeLayout()
    ) -> Self:
        """Hash every row and store the manifest. A folder that already holds one is refused.

        Texts of any length are hashed whole, and null differs from empty. Null ids and the null source come first;
        sources follow in the order of their UTF-8 bytes. Rows that share an id are ordered by their leaves, and a
        repeated row has a leaf each time. An empty table has a null root. Columns outside the layout are ignored.
        """
        spark = df.sparkSession
        if exists(spark, f"{folder}/{DESCRIPTION}"):
            raise FileExistsError(f"{folder} already holds a manifest")
        # ``tree`` is a non-null key for the source that preserves its sort order.
        hashed = stored(layout.leaves_of(df), "leaves").selectExpr(
            "*", "coalesce('+' || source, '') AS tree"
        )
        positioned = add_row_numbers(
            hashed, ["tree"], ["doc_id", "leaf"], "place", "n_leaves"
        ).select(
            *hashed.columns,
            "n_leaves",
            *aliased_exprs(
                position="place - 1",
                partition=f"(place - 1) DIV {layout.fanout**layout.partition_levels}",
            ),
        )
        leaves = write_table(positioned, f"{folder}/{LEAVES}")
        root = (
            write_table(_build_upper_proofs(leaves, layout), f"{folder}/{PARTITIONS}")
            .selectExpr("max(root)")
            .first()[0]
        )
        metadata = {"root": root, "n_leaves": leaves.count(), "layout": asdict(layout)}
        write_document(spark, f"{folder}/{DESCRIPTION}", metadata)
        return cls(spark, folder)

    @cached_property
    def _description(self) -> dict:
        return read_document(self.spark, f"{self.folder}/{DESCRIPTION}")

    @property
    def root(self) -> str | None:
        """The root digest to publish."""
        return self._description["root"]

    @property
    def layout(self) -> TreeLayout:
        """The layout that the manifest was built with."""
        return TreeLayout(**self._description["layout"])

    def _leaves(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{LEAVES}")

    def _with_proofs(self, leaves: DataFrame, payload_cols: Sequence[str]) -> DataFrame:
        """Add each leaf's proof. Proofs are large, so they are assembled last, within each partition, to avoid a shuffle."""
        layout = self.layout
        upper_proofs = self.spark.read.parquet(f"{self.folder}/{PARTITIONS}")
        nodes = _build_subtrees(leaves, layout, payload_cols).join(
            upper_proofs.hint("shuffle_hash"), ["tree", "partition"]
        )
        for level in reversed(range(layout.partition_levels)):
            passthrough_cols = ["n_leaves", "subroot", "root"]
            exploded = nodes.selectExpr(
                *passthrough_cols, "proof", "children.node AS run", "children"
            ).selectExpr(
                *passthrough_cols,
                "proof",
                "run",
                "posexplode(children) AS (seat, child)",
            )
            proof_sql = f"IF(n_leaves > {layout.fanout**level}, concat({_proof_step_sql('run', 'seat')}, proof), proof)"
            nodes = exploded.select(
                *passthrough_cols, "child.*", *aliased_exprs(proof=proof_sql)
            )
        return nodes.selectExpr(
            "children.*", "position", "node AS leaf", "subroot", "root", "proof"
        )

    def proofs(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``position`` in the source, ``leaf``, ``subroot``, ``root`` and ``proof``.

        If a short list of ``doc_ids`` is given, only those rows are returned and only their partitions are rebuilt.
        """
        leaves = self._leaves()
        if doc_ids is None:
            return self._with_proofs(leaves, ["doc_id", "source"])
        is_requested = F.col("doc_id").isin(*doc_ids)
        partition_leaves = leaves.join(
            leaves.where(is_requested).select("tree", "partition"),
            ["tree", "partition"],
            "left_semi",
        )
        return self._with_proofs(partition_leaves, ["doc_id", "source"]).where(
            is_requested
        )

    def verify(self, copy_df: DataFrame) -> DataFrame:
        """Verify a copy of the table, returning the :meth:`proofs` with a root recomputed from each row's original proof.

        ``found_leaf`` is the leaf of the row in ``copy_df`` with the same id: an unchanged leaf if there is one,
        otherwise the minimum. ``folded_root`` is recomputed from it, and the row is ``verified`` if that equals the
        root. Both are null for a missing row, which fails verification.
        """
        copy_leaves = stored(
            self.layout.leaves_of(copy_df).drop("source"), "found-leaves"
        )
        join_key = aliased_exprs(id="coalesce('+' || string(doc_id), '')")
        distinct_leaves = copy_leaves.selectExpr(
            "leaf", "true AS is_unchanged"
        ).distinct()
        min_leaf_by_id = copy_leaves.groupBy(*join_key).agg(
            *aliased_exprs(least_leaf="min(leaf)")
        )
        leaves = salted_join(
            self._leaves().select("*", *join_key), min_leaf_by_id, ["id"], "left"
        )
        leaves = salted_join(materialize(leaves), distinct_leaves, ["leaf"], "left")
        with_found_leaf = leaves.select(
            "*", *aliased_exprs(found_leaf="IF(is_unchanged, leaf, least_leaf)")
        )
        with_proofs = self._with_proofs(
            with_found_leaf, ["doc_id", "source", "found_leaf"]
        )
        with_folded_root = with_proofs.select(
            "*",
            aliased_exprs_once(folded_root=root_from_proof_sql("found_leaf", "proof")),
        )
        return with_folded_root.selectExpr("*", "folded_root <=> root AS verified")

    def changes(self, newer: "MerkleManifest") -> DataFrame:
        """Return each ``doc_id`` that was 'added', 'removed' or 'changed' in a newer manifest, using only the two manifests.

        Sources with equal subroots are skipped. ``n_removed`` and ``n_added`` count the id's leaves, so dropping one
        of several duplicates is a removal, and moving to another source is a change. Null ids share one row.
        """
        if [*self.layout.fields, self.layout.key] != [
            *newer.layout.fields,
            newer.layout.key,
        ]:
            raise ValueError(
                "manifests can only be compared if their leaves cover the same fields under the same key"
            )
        old_partitions, new_partitions = (
            self.spark.read.parquet(f"{manifest.folder}/{PARTITIONS}")
            for manifest in (self, newer)
        )
        unchanged_trees = (
            old_partitions.select("tree", "subroot")
            .intersect(new_partitions.select("tree", "subroot"))
            .select("tree")
        )
        signed_leaves = (
            self._leaves()
            .withColumn("n", F.lit(-1))
            .unionByName(newer._leaves().withColumn("n", F.lit(1)))
        )
        deltas = (
            lookup_join(signed_leaves, unchanged_trees, ["tree"], "left_anti")
            .groupBy("doc_id", "leaf")
            .agg(*aliased_exprs(n="sum(n)"))
        )
        counts = (
            deltas.where("n != 0")
            .groupBy("doc_id")
            .agg(
                *aliased_exprs(
                    n_removed="sum(greatest(-n, 0))", n_added="sum(greatest(n, 0))"
                )
            )
        )
        change_sql = "CASE WHEN n_removed = 0 THEN 'added' WHEN n_added = 0 THEN 'removed' ELSE 'changed' END"
        return counts.select(
            "doc_id", *aliased_exprs(change=change_sql), "n_removed", "n_added"
        )

    def unlisted(self, copy_df: DataFrame) -> DataFrame:
        """Return the ``doc_id``, ``source`` and ``leaf`` of each distinct row in ``copy_df`` that was added or changed."""
        return self.layout.leaves_of(copy_df).subtract(
            self._leaves().select("doc_id", "source", "leaf").distinct()
        )
