"""Build a Merkle tree manifest of a dataset and generate inclusion proofs for its documents.

Based on Merkle, "A Digital Signature Based on a Conventional Encryption Function" (1987). The
leaves of each source form a subtree, and the roots of those subtrees (subroots) form the top-level
tree. Internal nodes are content-addressed records that map a digest to its children, so identical
subtrees share a record.

A leaf's address is its source's rank followed by its own rank, encoded in base ``fan_out``. A proof
request traverses the tree from the root, following the child indexed by each digit and collecting
its siblings. Requests with a common prefix are traversed together, so full proofs are only built
by the final join.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    conv,
    expr,
    get,
    instr,
    length,
    lit,
    lpad,
    octet_length,
    reverse,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from halfstar.llm.rows import unpack_row, pack_row
from halfstar.operators.frames import create_small_df, union_all
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import add_running_total
from halfstar.storage.scratch import (
    materialize,
    materialize_with_metrics,
    drop_scratch_tables,
    tidies_up,
)
from halfstar.storage.tables import read_table, write_table

BASE36_DIGITS = string.digits + string.ascii_uppercase
PROOF_SCHEMA = "array<struct<before: array<string>, after: array<string>>>"
HEADER_PART, LEAVES_PART = -1, 0


def sha256_concat(*parts: Column | str) -> Column:
    """Return the lowercase hex SHA-256 of the concatenated strings and string arrays."""
    return sha2(concat_ws("", *parts), 256)


def leaf_digest(*columns: str) -> Column:
    """Hash the columns, encoding each as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    string_cols = [F.col(name).cast("string") for name in columns]
    length_prefixed = [
        concat(octet_length(col).cast("string"), lit(":"), col) for col in string_cols
    ]
    return sha256_concat(*(coalesce(field, lit("-")) for field in length_prefixed))


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and proof. It matches the manifest only if both are valid."""
    return aggregate(
        proof,
        leaf,
        lambda acc, siblings: sha256_concat(siblings["before"], acc, siblings["after"]),
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash a proof's siblings, ordered from the leaf up and left to right within each level."""
    return sha256_concat(
        transform(
            proof, lambda siblings: concat_ws("", siblings["before"], siblings["after"])
        )
    )


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree whose ``levels`` hold the ``digest, children`` records for each address digit.

    The first ``source_digits`` digits identify a subroot. ``root`` is None if there are no leaves.
    """

    root: str | None
    source_digits: int
    leaves: DataFrame
    levels: Sequence[DataFrame]

    @tidies_up
    def prove(self, requests_df: DataFrame) -> DataFrame:
        """Add the ``leaf``, ``subroot`` and inclusion ``proof`` for each ``address``.

        A proof lists the siblings ``before`` and ``after`` the path, from the leaf up. Null or
        unknown addresses get nulls. Duplicate requests each produce a row. Other columns are
        preserved unless they share a name with an added column. Empty input returns no rows.
        """
        address = when(length("address") == len(self.levels), F.col("address"))
        packed_df = requests_df.select(pack_row(), address.alias("prefix"))
        frontier_df = create_small_df(
            requests_df.sparkSession,
            [("", self.root, self.root, [])],
            f"prefix string, digest string, subroot string, path {PROOF_SCHEMA}",
        )
        for depth in range(1, len(self.levels)):
            prefixes_df = packed_df.select(
                substring("prefix", 1, depth).alias("prefix")
            ).distinct()
            parents_df = _with_parent(prefixes_df, depth).join(
                self._opened(frontier_df, depth), "parent"
            )
            children_df = self._descended(parents_df, depth).select(
                *frontier_df.columns
            )
            previous_df = frontier_df
            frontier_df = materialize(children_df)
            drop_scratch_tables(previous_df)

        depth = len(self.levels)
        parents_df = lookup(
            _with_parent(packed_df, depth), self._opened(frontier_df, depth), ["parent"]
        )
        leaf_exists = F.col("digest").isNotNull()
        return unpack_row(
            self._descended(parents_df, depth),
            leaf=F.col("digest"),
            subroot=when(leaf_exists, F.col("subroot")),
            proof=when(leaf_exists, reverse("path")),
        )

    def save(self, path: str) -> Manifest:
        """Write the node records and each leaf's ``doc_id, source, leaf, address``, then reload.

        Uses a single write, so an existing manifest at ``path`` is only replaced by a complete one.
        """
        spark = self.leaves.sparkSession
        header = [(self.root, self.source_digits, len(self.levels))]
        partitions = {
            HEADER_PART: create_small_df(
                spark, header, "root string, source_digits int, depth int"
            ),
            LEAVES_PART: self.leaves.select("doc_id", "source", "leaf", "address"),
            **dict(enumerate(self.levels, 1)),
        }
        manifest_df = union_all(
            df.withColumn("part", lit(part)) for part, df in partitions.items()
        )
        write_table(manifest_df, path, partition_by=["part"])
        return load_manifest(spark, path)

    def _opened(self, frontier_df: DataFrame, depth: int) -> DataFrame:
        parents_df = frontier_df.withColumnRenamed("prefix", "parent")
        return lookup(parents_df, self.levels[depth - 1], ["digest"])

    def _descended(self, parents_df: DataFrame, depth: int) -> DataFrame:
        """Descend one level by following the address digit at ``depth``.

        The root of a shallower subtree has no record at this level, so its digest is carried
        through the address's zero padding.
        """
        digit = instr(lit(BASE36_DIGITS), substring("prefix", depth, 1)) - 1
        is_padding = F.col("children").isNull() & (digit == 0)
        child = get("children", digit)
        siblings = struct(
            F.slice("children", 1, digit).alias("before"),
            F.slice("children", digit + 2, len(BASE36_DIGITS)).alias("after"),
        )
        extended_path = when(child.isNotNull(), concat("path", array(siblings)))
        digest = when(is_padding, F.col("digest")).otherwise(child)
        subroot = digest if depth == self.source_digits else F.col("subroot")
        return parents_df.withColumns(
            {
                "digest": digest,
                "subroot": subroot,
                "path": extended_path.otherwise(F.col("path")),
            }
        )


def build_manifest(leaves_df: DataFrame, fan_out: int = 16) -> Manifest:
    """Build a manifest from rows with ``source``, ``doc_id`` and a ``leaf`` digest.

    Sources are sorted by UTF-8 bytes, and leaves within a source by ID and then digest, all
    ascending with nulls first. Each group of ``fan_out`` consecutive nodes, including a smaller
    final group, is hashed into a parent until one node remains. Ranks are computed with a
    range-partitioned sort, so large sources don't cause skew.

    Every row becomes a leaf, including duplicates, and a null digest is treated as an empty string.
    The manifest's ``leaves`` preserve other columns, but an existing ``address`` is overwritten.
    """
    if not 2 <= fan_out <= len(BASE36_DIGITS):
        raise ValueError(f"fan_out must be from 2 to {len(BASE36_DIGITS)}")
    ranked_df, n_sources, max_width = _rank_leaves(leaves_df.fillna("", ["leaf"]))
    source_digits = _count_digits(n_sources, fan_out)
    leaf_digits = max(_count_digits(max_width, fan_out), 1)
    nodes_df = ranked_df.select(
        "tree", "rank", "width", F.col("row.leaf").alias("digest")
    )
    lower_levels, subroots_df = _build_tree_levels(nodes_df, leaf_digits, fan_out)
    nodes_df = subroots_df.selectExpr(
        "0L AS tree", "tree AS rank", f"{n_sources}L AS width", "digest"
    )
    upper_levels, roots_df = _build_tree_levels(nodes_df, source_digits, fan_out)

    def encode_rank(column: str, n_digits: int) -> Column:
        return lpad(conv(F.col(column).cast("string"), 10, fan_out), n_digits, "0")

    address = concat(
        encode_rank("tree", source_digits), encode_rank("rank", leaf_digits)
    )
    root = roots_df.agg(F.max("digest")).first()[0]
    levels = [*upper_levels, *lower_levels]
    return Manifest(root, source_digits, unpack_row(ranked_df, address=address), levels)


def load_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load the latest manifest saved at ``path``."""
    manifest_df = read_table(spark, path)

    def read_partition(part: int, *columns: str) -> DataFrame:
        return manifest_df.filter(F.col("part") == part).select(*columns)

    root, source_digits, depth = read_partition(
        HEADER_PART, "root", "source_digits", "depth"
    ).first()
    leaves_df = read_partition(LEAVES_PART, "doc_id", "source", "leaf", "address")
    levels = [
        read_partition(level, "digest", "children") for level in range(1, depth + 1)
    ]
    return Manifest(root, source_digits, leaves_df, levels)


def _rank_leaves(leaves_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Assign each ``row`` a ``tree``, a ``rank`` within it and the tree's leaf count as ``width``.

    Returns the ranked DataFrame, the number of trees and the maximum width.
    """
    packed_df = materialize(leaves_df.select(pack_row(), "source"))
    ordered_df, _ = add_running_total(
        packed_df, ["source", "row.doc_id", "row.leaf"], lit(1), "position"
    )
    ordered_df = materialize(ordered_df)
    source_aggs = F.min("position").alias("first"), F.count("*").alias("width")
    sources_df, metrics = materialize_with_metrics(
        ordered_df.groupBy("source").agg(*source_aggs), widest=F.max("width")
    )
    trees_df, n_trees = add_running_total(sources_df, ["first"], lit(1), "number")
    joined_df = lookup(
        ordered_df, materialize(trees_df), ["source"], "inner", nullable=["source"]
    )
    ranked_df = materialize(
        joined_df.selectExpr(
            "row", "number - 1 AS tree", "position - first AS rank", "width"
        )
    )
    drop_scratch_tables(packed_df, ordered_df)
    return ranked_df, n_trees, metrics["widest"] or 0


def _build_tree_levels(
    nodes_df: DataFrame, height: int, fan_out: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the node records of all trees by level, top-down, and the root of each tree."""
    levels, root_dfs = [], []
    for _ in range(height):
        root_dfs.append(nodes_df.filter("width = 1"))
        sibling_groups = nodes_df.filter("width > 1").groupBy(
            "tree",
            expr(f"rank div {fan_out} AS rank"),
            expr(f"(width - 1) div {fan_out} + 1 AS width"),
        )
        children = sort_array(collect_list(struct("rank", "digest")))["digest"]
        parents_df = sibling_groups.agg(children.alias("children")).withColumn(
            "digest", sha256_concat("children")
        )
        nodes_df = materialize(parents_df)
        levels.insert(0, nodes_df.select("digest", "children").distinct())
    return levels, union_all(
        df.select("tree", "digest") for df in [*root_dfs, nodes_df]
    )


def _count_digits(count: int, base: int) -> int:
    """Return the number of digits needed to index ``count`` items, or 0 for a single item."""
    return next(n_digits for n_digits in itertools.count() if base**n_digits >= count)


def _with_parent(prefixes_df: DataFrame, depth: int) -> DataFrame:
    return prefixes_df.withColumn("parent", substring("prefix", 1, depth - 1))
