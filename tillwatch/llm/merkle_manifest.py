"""Build a Merkle manifest of a table: one root digest for all rows, and an inclusion proof for each row.

Each table partition gets a tree over its rows, and a top-level tree combines the partition roots. Each level
is self-joined on computed sibling positions, and the first node of each sibling group emits the parent. Proofs
are then propagated down level by level. Every join key occurs a bounded number of times and levels shrink
geometrically, so the work is linear in the row count regardless of partition skew. The top levels are
small enough to be joined in a single task each, without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    equal_null,
    forall,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from tillwatch.llm.columns import attach, hint_shuffle_hash, unique_column_name
from tillwatch.operators.joins import union_by_name
from tillwatch.operators.measures import GroupSum, RunningSum
from tillwatch.operators.windows import with_measures
from tillwatch.sources.reports import observe_aggregates
from tillwatch.sources.scratch import Store, materialize

# A proof step holds the concatenated digests of a node's left siblings and of its right siblings.
_PROOF_SCHEMA = "array<struct<before:string,after:string>>"
_NODE_KEY = ["tree", "position"]
_HEX_DIGESTS_PATTERN = r"\A(?:[0-9a-f]{64})*+\z"


@dataclass(frozen=True)
class ManifestSettings:
    """The ``fields`` hashed into each leaf, the partition and sort key columns, and the tree's fan-out.

    A level with at most ``single_task_nodes`` nodes is joined in one task; this does not affect the result.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    part: str = "lang"
    key: str = "doc_id"
    fan_out: int = 2
    single_task_nodes: int = 16_384

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")


def leaf_digest(fields: Sequence[Column | str]) -> Column:
    """Return the hex SHA-256 of the fields, each encoded as ``<UTF-8 byte count>:<text>``, or ``-`` if null."""
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = [
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    ]
    return _digest(*encoded)


def build_manifest(
    df: DataFrame,
    settings: ManifestSettings = ManifestSettings(),
    note: Column | None = None,
    store: Store = materialize,
) -> DataFrame:
    """Return each row's key, partition, ``position``, ``leaf``, partition ``subroot``, ``root`` and ``proof``.

    Leaves are sorted by key and subroots bytewise by partition, both ascending with nulls first. Ties are
    broken by leaf digest, and duplicate rows each get a leaf. The last sibling group of a level is hashed
    even if it has one node, but a single leaf is its own subroot, and a single subroot is the root. Text of
    any length is hashed before any shuffle, and null hashes differently from empty. Other columns are
    ignored, except that an expression over them may be included as ``note``. An empty table has no root
    and gives no rows. The result reads from tables materialized by ``store``.
    """
    leaves = df.select(
        coalesce(concat(lit("+"), col(settings.part).cast("string")), lit("")).alias(
            "tree"
        ),
        col(settings.key).alias("key"),
        leaf_digest(settings.fields).alias("digest"),
        col(settings.part).alias("part"),
        *(() if note is None else (note.alias("note"),)),
    )
    partition_trees = _MerkleForest(leaves, settings, store)
    subroots = partition_trees.tops().select(
        lit("").alias("tree"), col("tree").alias("key"), "digest", "height"
    )
    top_tree = _MerkleForest(
        subroots.withColumnRenamed("height", "part_height"), settings, store
    )

    root = top_tree.tops().select(
        "tree",
        "height",
        struct(col("digest").alias("root")).alias("above"),
        _empty_proof(),
    )
    subroot_proofs = top_tree.leaves_with_proofs(root).select(
        col("key").alias("tree"),
        col("part_height").alias("height"),
        struct(col("digest").alias("subroot"), "above.root").alias("above"),
        "proof",
    )
    return partition_trees.leaves_with_proofs(subroot_proofs).select(
        col("key").alias(settings.key),
        col("part").alias(settings.part),
        "position",
        col("digest").alias("leaf"),
        "above.*",
        "proof",
        *(() if note is None else ("note",)),
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Return the hex SHA-256 of a proof's sibling digests, concatenated bottom-up and left to right."""
    return _digest(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        )
    )


def compute_root_from_proof(leaf: Column, proof: Column | str = "proof") -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof."""
    return aggregate(
        proof, leaf, lambda node, step: _digest(step["before"], node, step["after"])
    )


def verify_leaves(manifest: DataFrame, leaf: Column) -> DataFrame:
    """Add ``folded_root``, computed from ``leaf`` and each proof, and ``verified``: whether it equals ``root``."""
    recomputed = manifest.withColumn("folded_root", compute_root_from_proof(leaf))
    return recomputed.withColumn("verified", equal_null("folded_root", "root"))


def verify_rows(
    df: DataFrame,
    manifest: DataFrame,
    root: str,
    settings: ManifestSettings = ManifestSettings(),
) -> DataFrame:
    """Add ``verified``: whether the manifest proves the row's inclusion under the trusted ``root``.

    The manifest itself need not be trusted. All rows and other columns are preserved; duplicates get the same result.
    """
    # Allow only hex digests in proof steps, or a proof could be forged through a document that quotes a leaf digest.
    is_well_formed = forall(
        "proof",
        lambda step: step.before.rlike(_HEX_DIGESTS_PATTERN)
        & step.after.rlike(_HEX_DIGESTS_PATTERN),
    )
    verified_leaves = (
        manifest.filter(is_well_formed & (compute_root_from_proof(col("leaf")) == root))
        .select("leaf", lit(True))
        .distinct()
    )
    leaf_col = unique_column_name(df, "leaf")
    hashed = df.drop("verified").withColumn(leaf_col, leaf_digest(settings.fields))
    joined = attach(hashed, col(leaf_col), materialize(verified_leaves), "verified")
    return joined.withColumn("verified", isnotnull("verified")).drop(leaf_col)


def find_changed_keys(
    df: DataFrame, manifest: DataFrame, settings: ManifestSettings = ManifestSettings()
) -> DataFrame:
    """Return each key whose rows differ from a trusted manifest, with ``n_added`` and ``n_removed`` counts.

    Unlike an inclusion proof, this also detects deleted rows and extra duplicates. A modified row counts as one
    added and one removed, and null is a valid key. An empty result means the table has the manifest's root. If either
    side is empty, every row of the other counts. Other columns are ignored, and only per-digest counts are shuffled.
    """
    current = df.select(col(settings.key), leaf_digest(settings.fields), lit(1))
    combined = current.union(manifest.select(settings.key, "leaf", lit(-1))).toDF(
        "key", "leaf", "surplus"
    )
    delta = col("surplus")
    changed = (
        combined.groupBy("key", "leaf")
        .agg(F.sum(delta).alias("surplus"))
        .filter(delta != 0)
    )
    added, removed = (F.sum(greatest(count, lit(0))) for count in (delta, -delta))
    return (
        changed.groupBy("key")
        .agg(added, removed)
        .toDF(settings.key, "n_added", "n_removed")
    )


class _MerkleForest:
    """The materialized levels of one Merkle tree per ``tree`` value, built from leaves with a ``key`` and ``digest``."""

    def __init__(self, leaves: DataFrame, settings: ManifestSettings, store: Store):
        self._fan_out = settings.fan_out
        self._single_task_nodes = settings.single_task_nodes
        self._store = store
        # Duplicate leaves are interchangeable, so any materialized unique id works as a tiebreaker.
        leaves, n_nodes = self._store_and_count(
            leaves.withColumn("copy", monotonically_increasing_id()), lit(True)
        )
        one, width = lit(1), col("width")
        measures = {
            "position": RunningSum(("tree",), one, inclusive=False),
            "width": GroupSum(("tree",), one),
        }
        indexed = with_measures(
            leaves, measures, order=("key", "digest", "copy"), size=n_nodes
        ).drop("copy")
        self._leaves, n_nodes = self._store_and_count(indexed, width > 1)

        # Each entry holds a level's non-root nodes, with their sibling digests, and the count of those nodes.
        self._levels: list[tuple[DataFrame, int]] = []
        self._nodes = [self._leaves]
        while n_nodes:
            with_siblings = self._with_siblings(
                self._spread(self._nodes[-1].filter(width > 1), n_nodes)
            )
            level, n_next_nodes = self._store_and_count(
                with_siblings, self._leads_run() & (width > self._fan_out)
            )
            self._levels.append((level, n_nodes))
            self._nodes.append(self._parents(level))
            n_nodes = n_next_nodes

    def tops(self) -> DataFrame:
        """Return the root ``digest`` and ``height`` of each ``tree``."""
        return union_by_name(
            nodes.filter(col("width") == 1).select(
                "tree", "digest", lit(height).alias("height")
            )
            for height, nodes in enumerate(self._nodes)
        )

    def leaves_with_proofs(self, roots: DataFrame) -> DataFrame:
        """Return each leaf with its root's ``above`` struct and a ``proof`` that ends with the root's own proof."""
        roots = self._store(roots.withColumn("position", lit(0).cast("long")))

        def get_roots_at(height: int) -> DataFrame:
            return roots.filter(col("height") == height).select(
                *_NODE_KEY, "above", "proof"
            )

        paths = get_roots_at(len(self._levels))
        with_proofs = []
        for height, (level, n_nodes) in reversed(list(enumerate(self._levels))):
            parents = hint_shuffle_hash(
                self._spread(self._store(paths), n_nodes).withColumnRenamed(
                    "position", "parent"
                )
            )
            children = self._spread(level, n_nodes).withColumn(
                "parent", self._run_of(col("position"))
            )
            children = children.join(parents, ["tree", "parent"])
            with_proofs = [
                children.withColumn("proof", concat(array("step"), "proof")).drop(
                    "parent", "step"
                )
            ]
            paths = with_proofs[0].select(*paths.columns).union(get_roots_at(height))
        singleton_leaves = self._leaves.filter(col("width") == 1).join(
            hint_shuffle_hash(get_roots_at(0)), _NODE_KEY
        )
        return union_by_name([singleton_leaves, *with_proofs])

    def _with_siblings(self, nodes: DataFrame) -> DataFrame:
        """Add each node's proof ``step``, using one self-join per sibling slot."""
        position = col("position")
        slot = col("position") % self._fan_out
        siblings = hint_shuffle_hash(
            nodes.select(
                "tree", col("position").alias("wanted"), col("digest").alias("sibling")
            )
        )
        df = nodes.withColumns({"before": lit(""), "after": lit("")})
        for shift in range(1, self._fan_out):
            sibling_position = (
                position.bitwiseXOR(1)
                if self._fan_out == 2
                else position - slot + (slot + shift) % self._fan_out
            )
            # Shifts visit the later slots, then wrap around to the earlier ones, so appending keeps each side in order.
            sides = {
                "before": col("wanted") < position,
                "after": col("wanted") > position,
            }
            appended = {
                side: concat_ws("", side, when(is_on_side, col("sibling")))
                for side, is_on_side in sides.items()
            }
            joined = df.withColumn("wanted", sibling_position).join(
                siblings, ["tree", "wanted"], "left"
            )
            df = joined.withColumns(appended).drop("wanted", "sibling")
        return df.withColumn("step", struct("before", "after")).drop("before", "after")

    def _parents(self, level: DataFrame) -> DataFrame:
        return level.filter(self._leads_run()).select(
            "tree",
            self._run_of(col("position")).alias("position"),
            self._run_of(col("width") + self._fan_out - 1).alias("width"),
            _digest(col("digest"), col("step.after")).alias("digest"),
        )

    def _store_and_count(
        self, df: DataFrame, condition: Column
    ) -> tuple[DataFrame, int]:
        df, get_metrics = observe_aggregates(df, count_if(condition).alias("count"))
        return self._store(df), get_metrics()["count"]

    def _spread(self, nodes: DataFrame, n_nodes: int) -> DataFrame:
        return nodes.coalesce(1) if n_nodes <= self._single_task_nodes else nodes

    def _leads_run(self) -> Column:
        return col("position") % self._fan_out == 0

    def _run_of(self, position: Column) -> Column:
        return call_function("div", position, lit(self._fan_out))


def _empty_proof() -> Column:
    return array().cast(_PROOF_SCHEMA).alias("proof")


def _digest(*texts: Column) -> Column:
    return sha2(concat(*texts), 256)
