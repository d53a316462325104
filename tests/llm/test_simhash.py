"""Compare SimHash fingerprints, the trie self-join and connected components with an all-pairs reference."""

from collections import defaultdict
from itertools import product
from random import Random

import pytest

from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    generate_text,
    table,
)
from tracelake.llm import jobs
from tracelake.llm.components import connected_components
from tracelake.llm.hamming_trie import BLOCK_STARTS, find_spanning_edges
from tracelake.llm.simhash import SimHash
from tracelake.session import work_tables


def expected_components(rows):
    fingerprints = [(doc_id, brute_force.fingerprint(text)) for doc_id, text in rows]
    min_id_by_key = {}
    for component in brute_force.hamming_components(
        {key for _, key in fingerprints}, 4
    ):
        doc_ids = [
            doc_id
            for doc_id, key in fingerprints
            if key in component and doc_id is not None
        ]
        min_id_by_key |= dict.fromkeys(component, min(doc_ids, default=None))
    return [(doc_id, key, min_id_by_key[key]) for doc_id, key in fingerprints]


def signed(key):
    return key - (key >> 63 << 64)


def find_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


@pytest.mark.parametrize(
    ("max_distance", "keys_per_task"), [(4, 10_000), (4, 150), (1, 10_000), (7, 10_000)]
)
def test_trie_connects_near_duplicates_regardless_of_bit_positions(
    spark, max_distance, keys_per_task
):
    rng, keys = Random(0), {0, 1, 2**64 - 1, 2**63}

    def flip_bits(key, bits):
        return key ^ sum(1 << 63 - bit for bit in bits)

    blocks = list(map(range, BLOCK_STARTS, [*BLOCK_STARTS[1:], 64]))
    for counts in product(range(6), repeat=len(blocks)):
        key = rng.getrandbits(64)
        keys |= {
            key,
            flip_bits(
                key, [bit for pair in zip(blocks, counts) for bit in rng.sample(*pair)]
            ),
        }
    center = rng.getrandbits(64)
    keys |= {
        flip_bits(center, rng.sample(range(64), rng.randint(2, 6))) for _ in range(400)
    }

    with work_tables(spark) as materialize:
        keys_df = table(spark, [(signed(key),) for key in keys], "key bigint")
        edges = find_spanning_edges(
            keys_df, max_distance, materialize, keys_per_task
        ).collect()
    expected = brute_force.hamming_components(keys, max_distance)
    assert find_components(edges) == {
        frozenset(map(signed, nodes)) for nodes in expected if len(nodes) > 1
    }


def test_connected_components_on_chain_star_and_pair_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 200)]
        + [(1_000, 1_001)] * 2
    )
    nodes_by_component = defaultdict(set)
    with work_tables(spark) as materialize:
        for node, component in connected_components(
            table(spark, edges, "a bigint, b bigint"), materialize
        ).collect():
            nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == find_components(edges)


def test_components_handle_edge_cases_and_empty_input(odd, nothing):
    expected = [
        (doc_id, signed(key), min_id)
        for doc_id, key, min_id in expected_components(EDGE_CASE_ROWS)
    ]
    assert_rows(SimHash().components(odd), expected)
    assert SimHash().components(nothing).isEmpty()


def test_deduplicate_keeps_one_row_per_component(spark, odd):
    long_text = generate_text(5_000, 9)
    duplicates = [
        (21, long_text),
        (20, long_text.upper().lower() + " more"),
        (None, "no id at all"),
        (None, "No id at all"),
    ]
    docs = odd.unionByName(table(spark, duplicates), allowMissingColumns=True)
    deduplicated = SimHash().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id"),
        [(n,) for n in (1, 4, 5, 6, 7, -(2**63), 2**63 - 1, 20, None)],
    )
    assert_conflicting_columns_preserved(deduplicated.filter("doc_id < 20"))


def test_simhash_components_job_on_sample_data(spark, data_dir, sample_rows):
    expected = [
        (doc_id, f"{key:016x}", min_id)
        for doc_id, key, min_id in expected_components(sample_rows)
    ]
    assert_rows(jobs.simhash_components(spark, data_dir), expected)
