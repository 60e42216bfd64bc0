"""A Merkle manifest of a dataset: a root hash over all rows, and an inclusion proof for each row.

Every row is a leaf. The leaves of a group, ordered by id, form a tree whose root is the group's
subroot. The subroots, ordered by group, form the root tree. A parent is the SHA-256 of its
children's concatenated hex digests, even if it has only one child. In a single-node tree, that node
is the root.

Each tree is split into aligned blocks, which store each level as one hex string. Parents hash
fixed-width substrings, and a node's siblings are the substrings on either side of it. The block
roots are the nodes of the next tier, so no task holds more than one block, regardless of group
size. Texts are hashed before any shuffle, and a row's proof is assembled after the last shuffle.

Nulls and empty strings hash differently. Null ids sort first within their group, and the null group
sorts first. Rows that share an id are ordered by leaf digest, and duplicate rows each get a leaf.
Texts are hashed in full. Columns outside ``fields`` are ignored. Empty input produces no leaves and
no root.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwing.functions.numeric import integer_divide
from wordwing.plans.ordering import with_running_totals
from wordwing.plans.scratch import materialize, materialize_and_measure
from wordwing.plans.skew import (
    count_rows_per_key,
    lookup_join,
    salted_join,
    join_on_unique_keys,
)
from wordwing.sources import files
from wordwing.sources.outputs import write_parquet

# Length of a SHA-256 digest in hex characters.
DIGEST_LENGTH = 64
# A proof has one step per level, holding the sibling digests to the left and right of the node.
PROOF_SCHEMA = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class MerkleScheme:
    """Configuration of the columns hashed into each leaf and the shape of the trees.

    A block spans ``block_levels`` levels. This controls task size and does not affect any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    group_column: str = "lang"
    arity: int = 8
    block_levels: int = 3

    def __post_init__(self):
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "a tree needs an arity of at least 2, and a block at least 1 level"
            )

    @property
    def block_size(self) -> int:
        """The number of nodes in the lowest level of a full block."""
        return self.arity**self.block_levels

    def leaf(self) -> Column:
        """Return the expression for a row's leaf digest.

        A field is encoded as ``-`` if null, otherwise as its byte length, a colon and its value.
        """
        values = [F.col(name).cast("string") for name in self.fields]
        encoded = [
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
            for value in values
        ]
        return F.sha2(
            F.concat(*(F.coalesce(field, F.lit("-")) for field in encoded)), 256
        )

    def leaves(self, df: DataFrame) -> DataFrame:
        """Return each row's ``id``, ``leaf`` and ``tree`` key, which sorts as its group string."""
        tree_key = F.coalesce(
            F.concat(F.lit(":"), F.col(self.group_column).cast("string")), F.lit("")
        )
        return df.select(self.id_column, self.leaf(), tree_key).toDF(
            "id", "leaf", "tree"
        )


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a dataset. Create one with ``build_manifest`` or ``load``.

    Both lists start with the indexed nodes (leaves for ``group_tiers``, subroots for
    ``root_tiers``), followed by the tiers of blocks above them.
    """

    scheme: MerkleScheme
    group_tiers: list[DataFrame]
    root_tiers: list[DataFrame]

    def root(self) -> str | None:
        """Return the root digest to publish, or None if the dataset is empty."""
        root_row = self.root_tiers[-1].select("node").first()
        return root_row.node if root_row else None

    def proofs(self) -> DataFrame:
        """Return the row id, ``leaf``, ``subroot``, ``root`` and ``proof`` for every leaf."""
        return self._with_proofs(self.group_tiers[0])

    def proofs_of(self, ids: DataFrame) -> DataFrame:
        """Return the ``proofs`` for a single-column DataFrame of ids, skipping null or unknown ids.

        Nearly all blocks are in the lowest tier, where only those containing a requested leaf are
        shuffled.
        """
        leaves, blocks, *upper_tiers = self.group_tiers
        requested = materialize(lookup_join(leaves, ids.toDF("id").distinct(), ["id"]))
        block_keys = requested.select(
            "tree", self._block().alias("position")
        ).distinct()
        tiers = [
            requested,
            join_on_unique_keys(blocks, block_keys, block_keys.columns, "semi"),
            *upper_tiers,
        ]
        return replace(self, group_tiers=tiers).proofs()

    def updated(
        self, df: DataFrame, removed_ids: DataFrame | None = None
    ) -> "Manifest":
        """Return a new manifest with ``removed_ids`` deleted and the rows of ``df`` upserted by id.

        The result equals a full rebuild, but only ``df`` is hashed. Other rows reuse their stored
        leaves, so their texts are not needed. A null id never replaces or deletes a row.
        """
        new_leaves = materialize(self.scheme.leaves(df))
        ids = (
            new_leaves.select("id")
            if removed_ids is None
            else new_leaves.select("id").union(removed_ids)
        )
        stale_ids = ids.distinct().withColumn("gone", F.lit(True))
        unchanged = lookup_join(self.group_tiers[0], stale_ids, ["id"], "left").filter(
            "gone is null"
        )
        return _build_from_leaves(
            new_leaves.union(unchanged.select("id", "node", "tree")), self.scheme
        )

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return the ``differences`` from a previous manifest without reading the source rows.

        Blocks with the same root and position have identical leaves, which are pruned before the
        shuffle. Inserting or deleting a row shifts the later rows of its group into other blocks.
        """
        if json.dumps(asdict(self.scheme)) != json.dumps(asdict(previous.scheme)):
            raise ValueError("manifests of different schemes cannot be compared")

        def get_changed_block_leaves(
            left: Manifest, right: Manifest, sign: int
        ) -> DataFrame:
            block_roots = [
                side.group_tiers[1].select("tree", "position", "node")
                for side in (left, right)
            ]
            changed_blocks = block_roots[0].join(
                block_roots[1].hint("merge"), block_roots[0].columns, "left_anti"
            )
            block_keys = changed_blocks.select("tree", F.col("position").alias("block"))
            keyed_leaves = left.group_tiers[0].withColumn("block", left._block())
            leaves = join_on_unique_keys(
                keyed_leaves, block_keys, block_keys.columns, "semi"
            )
            return leaves.select(
                "id", F.col("node").alias("leaf"), F.lit(sign).alias("surplus")
            )

        return self._net(
            get_changed_block_leaves(self, previous, 1).union(
                get_changed_block_leaves(previous, self, -1)
            )
        )

    def audit(self, df: DataFrame) -> DataFrame:
        """Return the ``proofs``, each with a ``folded_root`` recomputed from the current row.

        A leaf is ``verified`` if the recomputed root matches the manifest's root. If no current row
        hashes to the leaf, the row with the same id is used instead (the one with the smallest leaf
        digest, if there are several). If there is no such row, ``folded_root`` is null. Use
        ``differences`` to find added rows.
        """
        current_leaves = materialize(self.scheme.leaves(df))
        by_digest = current_leaves.select(
            F.col("leaf").alias("node"), F.col("leaf").alias("intact")
        ).distinct()
        by_id = current_leaves.groupBy("id").agg(F.min("leaf").alias("changed"))
        leaves = stored_leaves = self.group_tiers[0]
        for lookup, join_key in ((by_digest, ["node"]), (by_id, ["id"])):
            leaves = salted_join(
                leaves,
                lookup,
                join_key,
                "left",
                count_rows_per_key(stored_leaves, join_key),
            )
        folded_root = fold(F.coalesce("intact", "changed"), F.col("proof")).alias(
            "folded_root"
        )
        audited = self._with_proofs(leaves, folded_root)
        return audited.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def differences(self, df: DataFrame) -> DataFrame:
        """Return the id, ``leaf`` and net count change (``surplus``) of added or removed rows."""
        stored_leaves = self.group_tiers[0].select("id", "node", F.lit(-1))
        current_leaves = self.scheme.leaves(df).select(
            "id", "leaf", F.lit(1).alias("surplus")
        )
        return self._net(current_leaves.union(stored_leaves))

    def save(self, path: str) -> None:
        """Write the manifest to a new directory, storing about two digests a row and no proofs."""
        spark = self.group_tiers[0].sparkSession
        tiers = {"groups": self.group_tiers, "root": self.root_tiers}
        tier_counts = {name: len(tables) for name, tables in tiers.items()}
        metadata = {
            "root": self.root(),
            "scheme": asdict(self.scheme),
            "tiers": tier_counts,
        }
        with files.new_output(spark, path) as staging_path:
            for name, tables in tiers.items():
                for index, table in enumerate(tables):
                    write_parquet(table, f"{staging_path}/{name}/{index}")
            files.write_note(
                spark, f"{staging_path}/manifest.json", json.dumps(metadata)
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest written by ``save``."""
        metadata = json.loads(files.read_small_file(spark, f"{path}/manifest.json"))
        tiers = [
            [spark.read.parquet(f"{path}/{name}/{index}") for index in range(n_tiers)]
            for name, n_tiers in metadata["tiers"].items()
        ]
        return cls(MerkleScheme(**metadata["scheme"]), *tiers)

    def _block(self) -> Column:
        return integer_divide("position", F.lit(self.scheme.block_size))

    def _net(self, deltas: DataFrame) -> DataFrame:
        grouped = deltas.groupBy(F.col("id").alias(self.scheme.id_column), "leaf")
        return grouped.agg(F.sum("surplus").alias("surplus")).filter("surplus != 0")

    def _with_proofs(self, leaves: DataFrame, *extra_columns: Column) -> DataFrame:
        def init_root_proof(root_node: DataFrame) -> DataFrame:
            return root_node.withColumns(
                {"root": F.col("node"), "proof": F.array().cast(PROOF_SCHEMA)}
            )

        subroots = _build_proofs(self.root_tiers, init_root_proof, self.scheme).select(
            F.col("id").alias("tree"), F.col("node").alias("subroot"), "root", "proof"
        )
        leaf_proofs = _build_proofs(
            [leaves, *self.group_tiers[1:]],
            lambda group_roots: group_roots.join(subroots.hint("merge"), "tree"),
            self.scheme,
        )
        leaf_columns = F.col("id").alias(self.scheme.id_column), F.col("node").alias(
            "leaf"
        )
        return leaf_proofs.select(
            *leaf_columns, "subroot", "root", "proof", *extra_columns
        )


def build_manifest(df: DataFrame, scheme: MerkleScheme = MerkleScheme()) -> Manifest:
    """Hash each row once and build the Merkle trees."""
    return _build_from_leaves(scheme.leaves(df), scheme)


def verify_inclusion(
    root: str, proof: Column | str = "proof", scheme: MerkleScheme = MerkleScheme()
) -> Column:
    """Check a row's inclusion proof against a published root. No manifest is needed."""
    return F.coalesce(fold(scheme.leaf(), proof) == root, F.lit(False))


def fold(leaf: Column, proof: Column | str) -> Column:
    """Compute the root digest from a leaf and its proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256),
    )


def concat_siblings(proof: Column | str) -> Column:
    """Concatenate a proof's sibling digests into one string, level by level and left to right."""
    return F.array_join(
        F.transform(proof, lambda step: F.concat(step.before, step.after)), ""
    )


def _build_from_leaves(leaves: DataFrame, scheme: MerkleScheme) -> Manifest:
    group_tiers = _build_tiers(leaves.withColumnRenamed("leaf", "node"), scheme)
    subroots = group_tiers[-1].select(
        F.col("tree").alias("id"), "node", F.lit("").alias("tree")
    )
    return Manifest(scheme, group_tiers, _build_tiers(subroots, scheme))


def _build_tiers(nodes: DataFrame, scheme: MerkleScheme) -> list[DataFrame]:
    """Return the nodes with their ``position`` and tree size ``n``, then the tiers above them."""
    with_serial = materialize(
        nodes.withColumn("serial", F.monotonically_increasing_id())
    )
    numbered = with_running_totals(
        with_serial,
        ["tree"],
        ["id", "node", "serial"],
        {"position": F.lit(1)},
        {"n": F.lit(1)},
    )
    tiers = [
        materialize(
            numbered.withColumn("position", F.col("position") - 1).drop("serial")
        )
    ]
    while True:
        blocks, metrics = materialize_and_measure(
            _blocks(tiers[-1], scheme), widest=F.max("n")
        )
        tiers.append(blocks)
        if metrics["widest"] <= 1:
            return tiers


def _blocks(nodes: DataFrame, scheme: MerkleScheme) -> DataFrame:
    """Return each block's root as a node of the next tier, with the ``levels`` below it.

    A level is null once its whole tree has been reduced to a single node.
    """
    chunk_width = scheme.arity * DIGEST_LENGTH
    block_size = F.lit(scheme.block_size)
    sorted_nodes = F.sort_array(F.collect_list(F.struct("position", "node")))["node"]
    blocks = nodes.groupBy(
        "tree", "n", integer_divide("position", block_size).alias("block")
    ).agg(
        F.array_join(sorted_nodes, "").alias("node"),
        F.array().cast("array<string>").alias("levels"),
    )
    chunk_starts = F.sequence(F.lit(1), F.octet_length("node"), F.lit(chunk_width))
    parents = F.transform(
        chunk_starts, lambda start: F.sha2(F.substring("node", start, chunk_width), 256)
    )
    for level in range(scheme.block_levels):
        has_multiple_nodes = F.col("n") > scheme.arity**level
        blocks = blocks.withColumns(
            {
                "levels": F.array_append(
                    "levels", F.when(has_multiple_nodes, F.col("node"))
                ),
                "node": F.when(has_multiple_nodes, F.array_join(parents, "")).otherwise(
                    F.col("node")
                ),
            }
        )
    n_blocks = integer_divide(F.col("n") - 1, block_size) + 1
    return blocks.select(
        "tree", F.col("block").alias("position"), n_blocks.alias("n"), "node", "levels"
    )


def _build_proofs(
    tiers: Sequence[DataFrame],
    annotate_roots: Callable[[DataFrame], DataFrame],
    scheme: MerkleScheme,
) -> DataFrame:
    """Return the lowest tier with its ``proof`` and the columns added by ``annotate_roots``."""
    nodes, *upper_tiers = tiers
    if not upper_tiers:
        return annotate_roots(nodes)
    blocks = _build_proofs(upper_tiers, annotate_roots, scheme).drop("n", "node")
    blocks = blocks.withColumnsRenamed({"position": "block", "levels": "around"})
    keyed_nodes = nodes.withColumn(
        "block", integer_divide("position", F.lit(scheme.block_size))
    )
    chunks = []
    steps = []
    chunk_width = scheme.arity * DIGEST_LENGTH
    for level in range(scheme.block_levels):
        node_index = integer_divide(
            F.col("position") % scheme.block_size, F.lit(scheme.arity**level)
        )
        level_offset = (node_index * DIGEST_LENGTH).cast("int")
        chunk_offset = (node_index % scheme.arity * DIGEST_LENGTH).cast("int")
        chunks.append(
            F.substring(
                F.col("around")[level], level_offset - chunk_offset + 1, chunk_width
            )
        )
        chunk = F.col("around")[level]
        right_siblings = F.substring(
            chunk, chunk_offset + DIGEST_LENGTH + 1, chunk_width
        ).alias("after")
        steps.append(
            F.when(
                chunk.isNotNull(),
                F.struct(F.left(chunk, chunk_offset).alias("before"), right_siblings),
            )
        )
    return (
        keyed_nodes.join(blocks.hint("merge"), ["tree", "block"])
        .withColumn("around", F.array(*chunks))
        .withColumn("proof", F.concat(F.array_compact(F.array(*steps)), "proof"))
        .drop("block", "around")
    )
