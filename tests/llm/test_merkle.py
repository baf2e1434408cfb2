"""Tests for the Merkle manifest against a list-based reference, and for tamper detection with its proofs."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from queueframe.llm.merkle import (
    audit,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
    load_manifest,
    proof_digest,
    save_manifest,
)
from queueframe.llm.queries import manifest_proofs
from queueframe.storage.workspace import scratch_scope
from tests.llm.texts import (
    document,
    documents,
    make_edge_case_documents,
    with_clashing_columns,
    write_corpus,
)
from tests.support import collect_rows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_digest(doc_id, text, lang, source, n_chars) -> str:
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}"
        for value in fields
    )


def reference_merkle_proof(nodes, index, arity):
    """Return the root and the inclusion proof for `nodes[index]`: its left and right siblings at each level."""
    proof = []
    while len(nodes) > 1:
        start = index - index % arity
        proof.append((nodes[start:index], nodes[index + 1 : start + arity]))
        nodes, index = [
            digest(nodes[i : i + arity]) for i in range(0, len(nodes), arity)
        ], index // arity
    return nodes[0], proof


def reference_manifest(rows, arity):
    """Yield (row, subroot, root, proof) for each row."""
    sources = sorted(
        {row[3] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], reference_leaf_digest(*row))
    )
    groups = [[row for row in sorted_rows if row[3] == source] for source in sources]
    leaves = [[reference_leaf_digest(*row) for row in group] for group in groups]
    subroots = [reference_merkle_proof(nodes, 0, arity)[0] for nodes in leaves]
    for group_index, group in enumerate(groups):
        root, subroot_proof = reference_merkle_proof(subroots, group_index, arity)
        for index, row in enumerate(group):
            yield row, subroots[group_index], root, reference_merkle_proof(
                leaves[group_index], index, arity
            )[1] + subroot_proof


def hash_siblings(proof) -> str:
    return digest(node for left, right in proof for node in left + right)


def make_leaves_df(spark, rows):
    return documents(spark, rows).select(
        "doc_id", "source", leaf_digest(*FIELDS).alias("leaf")
    )


def test_query_matches_reference_tree_on_edge_case_rows(spark, tmp_path):
    source_sizes = {"": 1, "Web": 2, "é": 3, "￮": 4, "𝄞": 9, "z": 10}
    rows = make_edge_case_documents()
    rows += [
        document(100 * size + n, f"é\n{n}\r\n", source=name)
        for name, size in source_sizes.items()
        for n in range(size)
    ]
    expected = Counter()
    for (doc_id, text, *rest), subroot, root, proof in reference_manifest(rows, 3):
        is_changed = (
            text and doc_id is not None and crc32(str(doc_id).encode()) % 2 == 0
        )
        computed_hash = reference_leaf_digest(
            doc_id, text.replace("\n", "") if is_changed else text, *rest
        )
        for left, right in proof:
            computed_hash = digest([*left, computed_hash, *right])
        leaf = reference_leaf_digest(doc_id, text, *rest)
        expected[
            doc_id,
            leaf,
            subroot,
            root,
            hash_siblings(proof),
            computed_hash,
            computed_hash == root,
        ] += 1
    assert {row[-1] for row in expected} == {True, False}
    assert (
        collect_rows(manifest_proofs(spark, write_corpus(tmp_path, documents=rows)))
        == expected
    )


@pytest.mark.parametrize(("arity", "size"), [(2, 11), (5, 126), (3, 1)])
def test_manifest_matches_reference_across_arities_with_skew_and_column_name_collisions(
    spark, arity, size
):
    rows = [
        document(n if n % 3 else 0, "text", source="hot" if n < size - 2 else "small")
        for n in range(size)
    ]
    clashing_columns = dict.fromkeys(
        ("tree", "index", "digest", "before", "n_leaves", "Root", "proof"),
        F.lit("mine"),
    )
    manifest = build_manifest(
        with_clashing_columns(make_leaves_df(spark, rows)).withColumns(
            clashing_columns
        ),
        arity=arity,
    )
    proof_columns = proof_digest().alias("siblings"), compute_root_from_proof(
        "leaf"
    ).alias("folded")
    actual_df = manifest.entries.select(
        "doc_id", "subroot", "root", *proof_columns, "tree", "row"
    )
    expected = Counter(
        (row[0], subroot, root, hash_siblings(proof), root, "mine", "my row")
        for row, subroot, root, proof in reference_manifest(rows, arity)
    )
    assert collect_rows(actual_df) == expected
    assert dict(collect_rows(manifest.subroots, "group", "n_leaves").keys()) == Counter(
        row[3] for row in rows
    )


def test_audit_verifies_rows_and_manifest_entries_against_root(spark, tmp_path):
    rows = [document(doc_id, f"text {doc_id}") for doc_id in (None, 1, 2, 3, 4, 5)]
    manifest = build_manifest(make_leaves_df(spark, rows))
    manifest.entries.write.parquet(str(tmp_path / "entries"))
    tampered_rows = [
        *rows[:2],
        document(2, "changed"),
        rows[4],
        rows[4],
        document(5, "forged"),
        document(6, "new"),
    ]
    forged_leaf = F.when(
        F.col("doc_id") == 5, reference_leaf_digest(*tampered_rows[5])
    ).otherwise(F.col("leaf"))
    entries_df = spark.read.parquet(str(tmp_path / "entries")).withColumn(
        "leaf", forged_leaf
    )
    statuses = {
        None: "intact",
        1: "intact",
        2: "altered",
        3: "missing",
        4: "altered",
        5: "unlisted",
        6: "unlisted",
    }
    assert collect_rows(
        audit(make_leaves_df(spark, tampered_rows), entries_df, manifest.root)
    ) == Counter(statuses.items())


def test_empty_table_has_no_root(spark):
    manifest = build_manifest(make_leaves_df(spark, []))
    assert (manifest.root, manifest.entries.count(), manifest.subroots.count()) == (
        None,
        0,
        0,
    )


def test_saved_manifest_audits_modified_copy_after_scratch_cleanup(spark, folder):
    def make_leaves_from_texts(*texts):
        rows = [
            (doc_id, "web" if doc_id else None, text)
            for doc_id, text in enumerate(texts)
        ]
        docs_df = spark.createDataFrame(
            rows, "doc_id bigint, source string, text string"
        )
        return docs_df.select(
            "doc_id", "source", leaf_digest("doc_id", "text").alias("leaf")
        )

    with scratch_scope():
        manifest = build_manifest(make_leaves_from_texts("a", None, "c"))
        subroots = collect_rows(manifest.subroots)
        save_manifest(manifest, folder)
    loaded = load_manifest(spark, folder)
    assert (loaded.root, collect_rows(loaded.subroots)) == (manifest.root, subroots)
    audit_df = audit(make_leaves_from_texts("a", ""), loaded.entries, loaded.root)
    assert set(collect_rows(audit_df)) == {
        (0, "intact"),
        (1, "altered"),
        (2, "missing"),
    }
