"""Tests for SimHash fingerprints, pivot-based similarity search and connected components."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from queueframe.llm.components import connected_components
from queueframe.llm.queries import simhash_components
from queueframe.llm.simhash import (
    link_similar_fingerprints,
    near_duplicate_groups,
    remove_near_duplicates,
)
from tests.llm.texts import (
    collect_by_id,
    document,
    documents,
    prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import frame, collect_rows


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for edge in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return set(
        map(
            frozenset,
            {id(members): members for members in component_by_node.values()}.values(),
        )
    )


def is_near_duplicate(a: int, b: int) -> bool:
    return ((a ^ b) % 2**64).bit_count() <= 3


def test_components_match_all_pairs_comparison(spark, tmp_path):
    rng = random.Random(7)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one  TWO",
        "one two",
        "ÉA b c",
        "éa b c",
        "a\u00a0b c d",
    ]
    for seed in range(4):
        words = prose(seed, 150).split()
        for _ in range(25):
            words[rng.randrange(150)] = "other"
            texts.append(" ".join(words))
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_near_duplicate(fingerprints[a], fingerprints[b])
    ]
    component_ids = {
        doc_id: min(component)
        for component in find_connected_components(pairs)
        for doc_id in component
    }
    data_dir = write_corpus(
        tmp_path,
        documents=(document(doc_id, text) for doc_id, text in enumerate(texts)),
    )
    expected = {
        doc_id: (f"{value:016x}", component_ids.get(doc_id, doc_id))
        for doc_id, value in enumerate(fingerprints)
    }
    assert any(
        not is_near_duplicate(fingerprints[doc_id], fingerprints[root_id])
        for doc_id, root_id in component_ids.items()
    )
    assert (
        collect_by_id(
            simhash_components(spark, data_dir), "fingerprint", "component_id"
        )
        == expected
    )


@pytest.mark.parametrize("max_bucket", [1024, 16])
def test_preserves_connectivity_in_skewed_buckets_and_across_batches(spark, max_bucket):
    rng, fingerprints = random.Random(8), set()
    for centre, width in ((rng.getrandbits(64), 64), (2**64 - 1, 24), (0, 14)):
        for _ in range(150):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(width), rng.randint(0, 7)))
            )
    signed = [value - 2**64 * (value >> 63) for value in fingerprints]
    fingerprints_df = frame(spark, [(value,) for value in signed], "fingerprint bigint")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        edges = list(
            collect_rows(link_similar_fingerprints(fingerprints_df, 3, max_bucket))
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert find_connected_components(edges) == find_connected_components(
        pair for pair in combinations(signed, 2) if is_near_duplicate(*pair)
    )


def test_dense_cluster_yields_few_edges_and_same_components_as_all_pairs(spark):
    rng = np.random.default_rng(9)
    bit_flips = rng.random((6000, 63)) < rng.permutation(0.4 * 0.9 ** np.arange(63))
    fingerprints = np.unique(bit_flips @ (1 << np.arange(63)))
    pairs = np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3, 1)
    )
    edges = list(
        collect_rows(
            link_similar_fingerprints(
                frame(spark, zip(fingerprints.tolist()), "fingerprint bigint"), 3, 256
            )
        )
    )
    assert len(edges) < 2 * len(fingerprints) < len(pairs) / 5
    assert find_connected_components(edges) == find_connected_components(
        fingerprints[pairs].tolist()
    )


def test_connected_components_handles_long_paths_stars_and_duplicate_edges(spark):
    edges = [
        *pairwise(range(200)),
        *((1000, leaf) for leaf in range(1001, 1300)),
        (-1, -2),
        (-2, -1),
        (-1, -2),
    ]
    nodes_by_label = defaultdict(set)
    for node, label in connected_components(
        frame(spark, edges, "a bigint, b bigint")
    ).collect():
        nodes_by_label[label].add(node)
    assert set(map(frozenset, nodes_by_label.values())) == find_connected_components(
        edges
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = prose(1, 2000)
    expected_rows = [document(5, prose(2)), document(None, prose(3)), document(8, None)]
    expected_rows += [document(4, text + " more", source="a"), document(4, prose(4))]
    duplicate_rows = [
        document(4, text + " more", source="b"),
        document(9, text),
        document(None, text),
        document(9, ""),
    ]
    docs = documents(spark, [*duplicate_rows, *expected_rows, *expected_rows[:2]])
    deduplicated = remove_near_duplicates(with_clashing_columns(docs))
    assert collect_rows(deduplicated) == collect_rows(
        with_clashing_columns(documents(spark, expected_rows))
    )
    assert collect_rows(
        near_duplicate_groups(docs).filter("doc_id IS NULL"), "component_id"
    ) == {(None,): 2, (4,): 1}


def test_skewed_keys_are_spread_across_partitions_without_splitting_components(
    spark, nothing_is_small, not_adaptive
):
    edges = [*((0, leaf) for leaf in range(1, 30)), (40, 41)]
    labels = collect_rows(
        connected_components(frame(spark, edges, "a bigint, b bigint"))
    )
    assert find_connected_components(labels) == find_connected_components(edges)
    assert len({label for _, label in labels}) == 2
    docs = documents(
        spark,
        [*[document(7, prose(1))] * 200, document(3, prose(1)), document(5, prose(2))],
    )
    groups = (
        near_duplicate_groups(docs)
        .selectExpr("*", "spark_partition_id() AS task")
        .toArrow()
    )
    assert collect_rows(groups, "doc_id", "component_id", "leads") == {
        (7, 3, False): 200,
        (3, 3, True): 1,
        (5, 5, True): 1,
    }
    assert max(collect_rows(groups, "task").values()) < 100
