"""Test the manifest against pure-Python Merkle trees, and that its proofs detect changed rows."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support.rows import make_df
from tillwatch.llm.merkle_manifest import (
    ManifestSettings,
    build_manifest,
    find_changed_keys,
    compute_root_from_proof,
    proof_digest,
    verify_leaves,
    verify_rows,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, "", None, 0, ""),
    (-3, "-", "", 1, "-"),
    (7, "web", "é", 2, "日本" * 200_000),
    (8, "web", "Z", 2, "a"),
    (8, "web", "Z", 2, "b"),
    *[(5, "web", "en", 4, "same")] * 6,
    *[(None, "web", "en", n, "no id") for n in range(4)],
    *[(doc_id, "web", "en", 1, str(doc_id)) for doc_id in (100, 20, 3, -1, 9, 10, 11)],
]


def sha256_hex(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def reference_leaf_hash(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, fan_out):
    """Return the root hash and each leaf's proof as (left sibling digests, right sibling digests) per level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, slot = divmod(leaf_index // leaves_per_node, fan_out)
            proof.append(
                (
                    "".join(groups[group_index][:slot]),
                    "".join(groups[group_index][slot + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            sha256_hex(*group) for group in groups
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def reference_manifest(rows, fan_out=2):
    """Return the expected (row, subroot, root, proof) for each row."""
    subtrees = []
    for lang in sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    ):
        lang_rows = [row for row in rows if row[2] == lang]
        lang_rows.sort(
            key=lambda row: (row[0] is not None, row[0] or 0, reference_leaf_hash(row))
        )
        subtrees.append(
            (
                lang_rows,
                *reference_merkle_tree(
                    [reference_leaf_hash(row) for row in lang_rows], fan_out
                ),
            )
        )
    root, subroot_proofs = reference_merkle_tree(
        [subroot for _, subroot, _ in subtrees], fan_out
    )
    return [
        (row, subroot, root, leaf_proof + subroot_proof)
        for (lang_rows, subroot, leaf_proofs), subroot_proof in zip(
            subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(lang_rows, leaf_proofs)
    ]


@pytest.mark.parametrize(
    ("rows", "fan_out"),
    [
        (EDGE_CASE_ROWS, 2),
        (EDGE_CASE_ROWS, 4),
        (EDGE_CASE_ROWS[:1], 2),
        (EDGE_CASE_ROWS[:2], 3),
    ],
)
def test_manifest_matches_reference(spark, rows, fan_out, eager_slicing):
    df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows[::-1]),
        "tree",
        "key",
        "position",
        "leaf",
        "proof",
        "note",
    )
    settings = ManifestSettings(fan_out=fan_out, single_task_nodes=8)
    manifest = verify_leaves(build_manifest(df, settings), col("leaf"))
    result = manifest.select(
        "doc_id", "lang", "leaf", "subroot", "root", proof_digest(), "verified"
    )
    assert collect_multiset(result) == Counter(
        (
            row[0],
            row[2],
            reference_leaf_hash(row),
            subroot,
            root,
            sha256_hex(*map("".join, proof)),
            True,
        )
        for row, subroot, root, proof in reference_manifest(rows, fan_out)
    )
    assert "Python" not in get_executed_plan(
        result
    ) and "Broadcast" not in get_executed_plan(result)


def test_verification_requires_unchanged_row_and_matching_root(spark):
    rows = [(1, "ab", "en", 1, "c"), (2, "web", "en", 0, None), (3, "web", "de", 0, "")]
    manifest = build_manifest(make_df(spark, SCHEMA, rows))
    root = reference_manifest(rows)[0][2]
    # Synthetic changes: a character moved between columns, a null replaced by an empty string, and a new row.
    changed_rows = [
        (1, "a", "ben", 1, "c"),
        (2, "web", "en", 0, ""),
        (4, "web", "de", 0, ""),
    ]
    updated_df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows + rows + changed_rows), "leaf", "verified"
    )
    result = verify_rows(updated_df, manifest, root)
    expected = Counter(
        [(*row, True) for row in rows + rows] + [(*row, False) for row in changed_rows]
    )
    assert (
        collect_multiset(result.select(*ManifestSettings.fields, "verified"))
        == expected
    )
    assert_conflicting_columns_preserved(result)
    assert (
        verify_rows(updated_df, manifest, sha256_hex("another table"))
        .filter("verified")
        .isEmpty()
    )


def test_rejects_proof_forged_from_embedded_leaf_hash(spark):
    # Synthetic forgery: a document containing the forged row's leaf hash is presented as an internal node.
    forged_row = (9, "web", "en", 1, "x")
    root = reference_leaf_hash((1, "web", "en", 64, reference_leaf_hash(forged_row)))
    entry = (
        reference_leaf_hash(forged_row),
        [{"before": "1:13:web2:en2:6464:", "after": ""}],
    )
    manifest = make_df(
        spark, "leaf string, proof array<struct<before:string,after:string>>", [entry]
    )
    assert manifest.select(compute_root_from_proof(col("leaf"))).first()[0] == root
    assert not verify_rows(
        make_df(spark, SCHEMA, [forged_row]), manifest, root
    ).first()["verified"]


def test_reports_keys_of_deleted_duplicated_and_modified_rows(spark):
    manifest = make_df(
        spark,
        "doc_id long, leaf string",
        [(row[0], reference_leaf_hash(row)) for row in EDGE_CASE_ROWS],
    )

    def collect_changes(rows):
        return set(
            collect_multiset(
                find_changed_keys(
                    with_conflicting_columns(
                        make_df(spark, SCHEMA, rows), "key", "leaf"
                    ),
                    manifest,
                )
            )
        )

    assert collect_changes(EDGE_CASE_ROWS[::-1]) == set()
    updated_rows = [
        *EDGE_CASE_ROWS[1:-1],
        (11, "web", "en", 1, "altered"),
        (5, "web", "en", 4, "same"),
        (12, *[None] * 4),
    ]
    assert collect_changes(updated_rows) == {
        (None, 0, 1),
        (11, 1, 1),
        (5, 1, 0),
        (12, 1, 0),
    }
    assert collect_changes([]) == {
        (key, 0, count)
        for key, count in Counter(row[0] for row in EDGE_CASE_ROWS).items()
    }


def test_empty_input_returns_empty_manifest(spark):
    assert build_manifest(make_df(spark, SCHEMA, [])).collect() == []
    with pytest.raises(ValueError, match="fan_out"):
        ManifestSettings(fan_out=1)
