"""Tests for SimHash grouping against an all-pairs comparison, and for anchor points and connected components."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from riskloom.llm.anchor_points import assign_anchors, find_near_duplicate_edges
from riskloom.llm.components import connected_components, spanning_stars
from riskloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    add_colliding_columns,
)
from tests.support import assert_same_rows


def signed(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(edges):
    """Map each node in the edge list to the set of nodes in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return components


def make_near_duplicates():
    words = make_random_text(400, 7).split()
    return [
        (100 + n, " ".join(words[: 400 - 3 * n] + ["EDITED"] * (n % 2)))
        for n in range(30)
    ]


def test_groups_match_all_pairs_comparison(spark):
    rows = make_edge_case_rows() + make_near_duplicates()
    fingerprints = [reference_simhash(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    components = find_connected_components(
        (m, n) for m, n in pairs if (fingerprints[m] ^ fingerprints[n]).bit_count() <= 3
    )
    expected = []
    for n, (doc_id, _) in enumerate(rows):
        ids = [rows[member][0] for member in components.get(n, {n})]
        expected.append(
            (
                doc_id,
                signed(fingerprints[n]),
                min((i for i in ids if i is not None), default=None),
                len(ids),
            )
        )
    assert any(
        len({fingerprints[n] for n in component}) > 3
        for component in components.values()
    )
    groups_df = find_near_duplicate_groups(
        add_colliding_columns(
            make_documents_df(spark, rows), "fingerprint", "group_size"
        )
    )
    assert_same_rows(groups_df.collect(), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text_a = make_random_text(300, 1)
    text_b = make_random_text(300, 2)
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (6, text_a + " more"),
        (6, text_b),
        (7, None),
        (8, " "),
        (None, "x y"),
        (None, "X Y"),
    ]
    deduplicated_rows = drop_near_duplicates(
        add_colliding_columns(make_documents_df(spark, rows))
    ).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == {
        5: 1,
        6: 1,
        7: 1,
        None: 1,
    }
    assert {text_a, text_b} < {row.text for row in deduplicated_rows}
    assert_colliding_columns_preserved(deduplicated_rows)


@pytest.mark.parametrize(("distance", "cell_size"), [(1, 1024), (3, 4), (5, 1024)])
def test_anchor_point_edges_preserve_connected_components(spark, distance, cell_size):
    rng = random.Random(distance)
    centres = [
        0,
        2**64 - 1,
        1 << 63 | 1 << 31,
        *(rng.getrandbits(64) for _ in range(40)),
    ]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
        for centre in centres
        for n_flips in range(7)
    }
    fingerprints |= {1 << bit for bit in range(64)}
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    expected_edges = (
        map(signed, pair)
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    )
    assert find_connected_components(
        find_near_duplicate_edges(fingerprints_df, distance, cell_size).collect()
    ) == find_connected_components(expected_edges)


def test_each_fingerprint_half_maps_to_one_home_anchor_and_anchors_within_two_bits(
    spark,
):
    fingerprints_df = spark.range(200).selectExpr("xxhash64(id) AS fingerprint")
    assignments = assign_anchors(fingerprints_df, 3).collect()
    assert set(
        Counter(
            (row.fingerprint, row.anchor % 2) for row in assignments if row.home
        ).values()
    ) == {1}
    xor_masks = (
        (row.fingerprint >> 32 * (row.anchor % 2)) % 2**31 ^ row.anchor // 2
        for row in assignments
    )
    distance_counts = Counter(map(int.bit_count, xor_masks))
    assert (
        distance_counts[0] + distance_counts[1] == 400
        and distance_counts[2] == 15 * distance_counts[1]
        and max(distance_counts) == 2
    )


def test_connected_components_handles_long_paths_and_star_graph(spark):
    shuffled_nodes = random.Random(0).sample(range(100, 140), 40)
    edges = [
        *pairwise(range(30)),
        *pairwise(shuffled_nodes),
        *((999, leaf) for leaf in range(200, 400)),
        (0, 1),
    ]
    expected = {
        node: min(component)
        for node, component in find_connected_components(edges).items()
        if node != min(component)
    }
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    assert_same_rows(connected_components(edges_df).collect(), expected.items())
    assert dict(zip(*spanning_stars(*np.array(edges).T))) == expected


def test_empty_input_returns_empty_result(spark):
    assert not find_near_duplicate_groups(make_documents_df(spark, [])).collect()
