"""Test the Merkle manifest against an in-memory reference implementation."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, fetch_sql_rows
from tests.llm.samples import EDGE_CASE_ROWS, create_padded_df, table
from wordwing import cli
from wordwing.llm import queries
from wordwing.llm.__main__ import QUERIES
from wordwing.llm.manifest import (
    Manifest,
    MerkleScheme,
    verify_inclusion,
    build_manifest,
)


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def expected_leaf_hash(doc_id, text, lang=None, source=None, n_chars=None):
    values = doc_id, source, lang, n_chars, text
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def tree(nodes, arity):
    """Build a Merkle tree and return its root hash and each input node's inclusion proof."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, arity)
            proof.append(
                (
                    "".join(sibling_groups[group_index][:offset]),
                    "".join(sibling_groups[group_index][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*siblings) for siblings in sibling_groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def expected_proofs(rows, arity=8):
    groups = defaultdict(list)
    for row in rows:
        lang = row[2] if len(row) > 2 else None
        group_key = lang is not None, (lang or "").encode()
        groups[group_key].append((row[0] is not None, row[0], expected_leaf_hash(*row)))
    sorted_groups = [sorted(groups[group_key]) for group_key in sorted(groups)]
    subtrees = [tree([leaf for *_, leaf in group], arity) for group in sorted_groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], arity)
    return [
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            sorted_groups, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), proof in zip(group, proofs)
    ]


def make_grouped_rows(group_sizes):
    langs = [lang for lang, size in group_sizes.items() for _ in range(size)]
    return [(n * 37 % 1009, f"Text {n}", lang, "", n) for n, lang in enumerate(langs)]


@pytest.mark.parametrize("arity, block_levels", [(8, 3), (8, 1), (3, 2)])
def test_proofs_match_reference_regardless_of_block_size(
    spark, in_small_pieces, arity, block_levels
):
    group_sizes = {
        "en": 513,
        "de": 64,
        "fr": 65,
        "": 1,
        "é": 8,
        "😀": 9,
        "ａ": 2,
        "Z": 1,
        "z": 1,
    }
    rows = make_grouped_rows(group_sizes) + EDGE_CASE_ROWS
    scheme = MerkleScheme(arity=arity, block_levels=block_levels)
    manifest = build_manifest(table(spark, "documents", rows), scheme)
    expected = expected_proofs(rows, arity)
    assert_rows(manifest.proofs(), expected)
    assert manifest.root() == expected[0][3]


def test_single_leaf_is_root_and_empty_manifest_has_no_root(
    spark, no_documents, tmp_path
):
    leaf = expected_leaf_hash(1, "only")
    single_leaf_manifest = build_manifest(table(spark, "documents", [(1, "only")]))
    assert_rows(single_leaf_manifest.proofs(), [(1, leaf, leaf, leaf, [])])
    build_manifest(no_documents).save(f"{tmp_path}/empty")
    empty_manifest = Manifest.load(spark, f"{tmp_path}/empty")
    assert (
        empty_manifest.root() is None and empty_manifest.audit(no_documents).isEmpty()
    )


def test_audit_detects_modified_moved_deleted_and_inserted_rows(spark):
    rows = [(n, f"text {n}", "en") for n in range(20)] + EDGE_CASE_ROWS
    manifest = build_manifest(table(spark, "documents", rows))
    new_rows = [(0, "text 0 ", "en"), (1, "text 1", "de"), (99, "added", "en"), rows[5]]
    current_df = table(spark, "documents", new_rows + rows[3:])
    audit_rows = manifest.audit(current_df).collect()
    failures = {
        row.doc_id: row.folded_root is None for row in audit_rows if not row.verified
    }
    assert len(audit_rows) == len(rows) and failures == {0: False, 1: False, 2: True}
    additions = [(row[0], expected_leaf_hash(*row), 1) for row in new_rows]
    assert_rows(
        manifest.differences(current_df),
        additions + [(n, expected_leaf_hash(*rows[n]), -1) for n in range(3)],
    )


def test_saved_manifest_verifies_sample_documents(spark, sample_dir, tmp_path):
    manifest_path = f"{tmp_path}/manifest"
    proofs_path = f"{tmp_path}/proofs"
    cli.main(
        ["write-manifest", sample_dir, manifest_path, "--save", proofs_path], QUERIES
    )
    rows = fetch_sql_rows(
        sample_dir, "SELECT doc_id, text, lang, source, n_chars FROM documents"
    )
    assert_rows(spark.read.parquet(proofs_path), expected_proofs(rows))
    assert queries.audit_documents(spark, sample_dir, manifest_path).filter(
        "verified"
    ).count() == len(rows)


def test_incremental_update_matches_full_rebuild_and_reports_changes(
    spark, in_small_pieces, tmp_path
):
    rows = make_grouped_rows({"en": 200, "de": 30, "fr": 1}) + EDGE_CASE_ROWS
    old_manifest = build_manifest(
        table(spark, "documents", rows), MerkleScheme(arity=3, block_levels=2)
    )
    upserts = [
        (37, "edited", "en"),
        (74, "moved", "it"),
        (-6, None),
        (None, "also"),
        *[(2000, "")] * 2,
    ]
    deleted_ids = [rows[230][0], -5, 37, 9999, None]
    deleted_ids_df = create_padded_df(spark, "doc_id bigint", zip(deleted_ids))
    old_manifest.updated(table(spark, "documents", upserts), deleted_ids_df).save(
        f"{tmp_path}/later"
    )
    new_manifest = Manifest.load(spark, f"{tmp_path}/later")
    affected_ids = {*deleted_ids, *(row[0] for row in upserts)} - {None}
    current_rows = upserts + [row for row in rows if row[0] not in affected_ids]
    assert_rows(new_manifest.proofs(), expected_proofs(current_rows, 3))
    count_deltas = Counter((row[0], expected_leaf_hash(*row)) for row in current_rows)
    count_deltas.subtract((row[0], expected_leaf_hash(*row)) for row in rows)
    assert_rows(
        new_manifest.changes_since(old_manifest),
        [(*key, n) for key, n in count_deltas.items() if n],
    )
    assert new_manifest.changes_since(new_manifest).isEmpty()
    with pytest.raises(ValueError, match="different schemes"):
        new_manifest.changes_since(Manifest(MerkleScheme(), [], []))


def test_inclusion_proofs_for_selected_ids_verify_against_root(spark):
    rows = make_grouped_rows({"en": 100, "de": 9}) + EDGE_CASE_ROWS
    docs = table(spark, "documents", rows)
    ids = [0, 37, 37, rows[105][0], -5, 9999]
    manifest = build_manifest(docs, MerkleScheme(block_levels=1))
    proofs_df = manifest.proofs_of(
        create_padded_df(spark, "wanted bigint", zip([*ids, None]))
    )
    assert_rows(
        proofs_df, [proof for proof in expected_proofs(rows) if proof[0] in ids]
    )
    joined_df = docs.join(proofs_df, "doc_id", "left")
    is_member = verify_inclusion(manifest.root())
    assert (
        joined_df.filter(is_member).count()
        == 7
        == joined_df.count() - joined_df.filter(~is_member).count()
    )
    assert joined_df.withColumn("text", F.upper("text")).filter(is_member).isEmpty()


def test_cli_updates_manifest_from_previous_release(spark, tmp_path, no_documents):
    rows, (old_path, new_path) = make_grouped_rows({"en": 12}), (
        f"{tmp_path}/{n}" for n in "12"
    )
    build_manifest(table(spark, "documents", rows)).save(old_path)
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "documents", rows[:1]).write.parquet(f"{tmp_path}/removed")
    options = ["--removed-path", f"{tmp_path}/removed", "--save", f"{tmp_path}/changes"]
    cli.main(["update-manifest", str(tmp_path), old_path, new_path, *options], QUERIES)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/changes"),
        [(0, expected_leaf_hash(*rows[0]), -1)],
    )
    assert_rows(
        queries.prove_documents(spark, new_path, ("0", "37")),
        expected_proofs(rows[1:])[:1],
    )
