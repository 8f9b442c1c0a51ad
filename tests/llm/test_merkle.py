"""Tests comparing Merkle manifests and proofs with a pure-Python reference implementation."""

from __future__ import annotations

import hashlib
import itertools

import pytest
from pyspark.sql.functions import col, lit

from halfstar.llm import jobs
from halfstar.llm.merkle import build_manifest, compute_root_from_proof, load_manifest
from halfstar.operators.frames import create_small_df
from tests.comparison import max_partition_size, collect_sorted_rows
from tests.llm.corpus import sort_rows, read_rows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEAF_SCHEMA = "source string, doc_id long, leaf string"


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(fields):
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)
    )


def reference_merkle_tree(nodes, fan_out):
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            group, position = divmod(leaf_index // leaves_per_node, fan_out)
            proof.append((groups[group][:position], groups[group][position + 1 :]))
        nodes, leaves_per_node = [
            sha256_hex(*group) for group in groups
        ], leaves_per_node * fan_out
    return nodes[0] if nodes else None, proofs


def reference_manifest(leaves, fan_out=16):
    """Return ``doc_id, leaf, subroot, root, proof`` for each ``source, doc_id, leaf`` row."""
    source_groups = [
        list(rows)
        for _, rows in itertools.groupby(sort_rows(leaves), lambda row: row[0])
    ]
    trees = [
        reference_merkle_tree([leaf for *_, leaf in rows], fan_out)
        for rows in source_groups
    ]
    root, upper_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return sort_rows(
        (doc_id, leaf, subroot, root, lower + upper)
        for rows, (subroot, lower_proofs), upper in zip(
            source_groups, trees, upper_proofs
        )
        for (_, doc_id, leaf), lower in zip(rows, lower_proofs)
    )


def reference_audit(docs, get_received_text):
    """Return the expected audit of ``FIELDS`` rows against ``get_received_text(doc_id, text)``."""
    received_hashes = {
        reference_leaf_hash(d): reference_leaf_hash(
            [*d[:4], get_received_text(d[0], d[4])]
        )
        for d in docs
    }
    expected = []
    for *row, proof in reference_manifest(
        [(d[1], d[0], reference_leaf_hash(d)) for d in docs]
    ):
        computed_hash = received_hashes[row[1]]
        for left, right in proof:
            computed_hash = sha256_hex(*left, computed_hash, *right)
        siblings = [digest for left, right in proof for digest in left + right]
        expected.append(
            (*row, sha256_hex(*siblings), computed_hash, computed_hash == row[3])
        )
    return sort_rows(expected)


def test_saved_manifest_has_valid_proof_for_every_document(setting, tmp_path):
    spark, data_dir = setting
    docs = read_rows(data_dir, "documents", *FIELDS)
    expected = reference_manifest(
        [(doc[1], doc[0], reference_leaf_hash(doc)) for doc in docs]
    )
    result_df = jobs.dataset_manifest(spark, data_dir, str(tmp_path))
    assert (
        collect_sorted_rows(result_df, "doc_id", "leaf", "subroot", "root", "proof")
        == expected
    )
    assert load_manifest(spark, f"{tmp_path}/manifest").root == (
        expected[0][3] if docs else None
    )


def test_audit_fails_only_for_modified_texts(spark):
    received_texts = {"a": "a", "B": "b", "": None, None: "", "é": "é"}
    docs = [(n, "s" * (n % 2), None, 1, text) for n, text in enumerate(received_texts)]
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    rows = [(*doc, received_texts[doc[4]]) for doc in docs]
    audit_df = jobs.audit_received_texts(
        create_small_df(spark, rows, f"{schema}, received_text string")
    )
    actual = collect_sorted_rows(audit_df)
    assert actual == reference_audit(docs, lambda _, text: received_texts[text])
    assert [row[-1] for row in actual] == [True, False, False, False, False]


@pytest.mark.parametrize(
    "sizes", [[1], [10], [1, 1], [1, 2, 3, 4, 9, 10, 28, 1, 27, 5]]
)
def test_subtrees_of_any_height_share_one_root(spark, sizes):
    rows = [
        (f"s{s}", n, sha256_hex(f"{s} {n}"))
        for s, size in enumerate(sizes)
        for n in range(size)
    ]
    manifest = build_manifest(create_small_df(spark, rows, LEAF_SCHEMA), fan_out=3)
    proofs_df = manifest.prove(manifest.leaves).withColumn(
        "root", compute_root_from_proof("leaf", "proof")
    )
    actual = collect_sorted_rows(
        proofs_df, "doc_id", "leaf", "subroot", "root", "proof"
    )
    assert actual == reference_manifest(rows, 3) and manifest.root == actual[0][3]


def test_proves_only_valid_addresses_and_preserves_other_columns(spark):
    rows = [("a", 0, "p"), ("a", 1, "q"), ("a", 2, "r"), ("b", 0, None)]
    leaves = create_small_df(spark, rows, LEAF_SCHEMA).selectExpr(
        "*", "1 row", "2 address", "3 position"
    )
    manifest = build_manifest(leaves, fan_out=2)
    assert collect_sorted_rows(manifest.leaves, "address", "row", "position") == [
        (address, 1, 3) for address in ("000", "001", "010", "100")
    ]
    expected = [
        (None, None),
        ("", None),
        ("0000", None),
        ("001", "q"),
        ("001", "q"),
        ("00?", None),
    ]
    expected += [("011", None), ("100", ""), ("101", None)]
    requests_df = create_small_df(
        spark, [(a, "kept") for a, _ in expected], "address string, path string"
    )
    proofs_df = manifest.prove(requests_df).withColumn(
        "root", compute_root_from_proof("leaf", "proof")
    )
    assert collect_sorted_rows(proofs_df, "address", "leaf", "path", "root") == [
        (address, leaf, "kept", None if leaf is None else manifest.root)
        for address, leaf in expected
    ]


def test_spreads_skewed_source_across_partitions_and_deduplicates_subtrees(spark):
    leaves = spark.range(4096).select(
        lit("hot").alias("source"), col("id").alias("doc_id")
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    manifest = build_manifest(
        session.createDataFrame(leaves.selectExpr("*", "'x' leaf").toArrow())
    )
    assert manifest.root == sha256_hex(sha256_hex(sha256_hex("x" * 16) * 16) * 16)
    assert [level.count() for level in manifest.levels] == [1, 1, 1]
    assert max_partition_size(manifest.leaves) < 1400
