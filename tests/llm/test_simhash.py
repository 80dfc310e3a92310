"""Test SimHash fingerprints, edges and connected components against brute-force pairwise comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from slotdraw.llm import queries, simhash
from slotdraw.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_spanning_edges,
)
from slotdraw.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from slotdraw.sources.tables import create_local_df
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_extra_columns,
    words_of,
)
from tests.support import assert_same_rows, settings

MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
}


def reference_fingerprint(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hash_bits = "".join(
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    )
    return sum(
        1 << 63 - bit
        for bit in range(64)
        if 2 * hash_bits[bit::64].count("1") > len(shingles)
    )


def signed(value):
    return value - (value >> 63 << 64)


def reference_groups(fingerprints, max_distance):
    """Map each unsigned fingerprint to the members of its connected component."""
    unvisited, groups = set(fingerprints), {}
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbors = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            group += neighbors
        groups |= dict.fromkeys(group, group)
    return groups


def reference_components(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups([value for _, value in fingerprints], 4)
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None)


@pytest.mark.parametrize("max_distance, block_size", [(4, 40), (2, 512), (6, 512)])
def test_links_fingerprints_in_long_posting_lists_at_any_byte_position(
    spark, monkeypatch, max_distance, block_size
):
    monkeypatch.setattr(simhash, "_SHORT_LIST", 1)
    monkeypatch.setattr(simhash, "_PAIRS_AT_ONCE", 500)
    rng, fingerprints = random.Random(max_distance), []
    for _ in range(600):
        value, positions = rng.getrandbits(64), rng.sample(
            range(8), max_distance + (rng.random() < 0.2)
        )
        fingerprints += [
            value,
            value ^ sum(1 << 8 * position + rng.randrange(8) for position in positions),
        ]
    fingerprints += [
        fingerprints[0] ^ sum(1 << bit for bit in rng.sample(range(64), max_distance))
        for _ in range(400)
    ]
    groups = reference_groups(fingerprints, max_distance)
    df = create_local_df(
        spark, [(signed(value),) for value in fingerprints], "fingerprint bigint"
    )
    expected = [
        (signed(value), min(map(signed, groups[value]))) for value in fingerprints
    ]
    assert_same_rows(link_fingerprints(df, max_distance, block_size), expected)


def near_duplicate_fingerprints(size, noise, seed=0):
    """Return distinct unsigned fingerprints that simulate edits of one text by adding noise to each bit's weight."""
    rng = np.random.default_rng(seed)
    bit_weights = rng.normal(size=64) + rng.normal(0, noise, (size, 64))
    return np.unique(np.packbits(bit_weights > 0).view(np.uint64))


@pytest.mark.parametrize("noise", [0.2, 0.3])
def test_links_fingerprints_in_dense_clusters_and_at_their_boundaries(spark, noise):
    fingerprints = np.concatenate(
        [
            near_duplicate_fingerprints(1500, noise),
            near_duplicate_fingerprints(500, noise, seed=1),
        ]
    ).tolist()
    groups = reference_groups(fingerprints, 4)
    roots = {id(group): min(map(signed, group)) for group in groups.values()}
    df = create_local_df(
        spark, [(signed(value),) for value in fingerprints], "fingerprint bigint"
    )
    assert len(roots) > 10
    assert_same_rows(
        link_fingerprints(df, 4, 30),
        [(signed(value), roots[id(groups[value])]) for value in fingerprints],
    )


@pytest.mark.parametrize("noise, most_pairs", [(0.15, 0.05), (0.35, 1.0)])
def test_builds_spanning_forest_without_comparing_connected_pairs(
    monkeypatch, noise, most_pairs
):
    fingerprints = near_duplicate_fingerprints(2000, noise)
    original_near = simhash._near
    pair_counts = []
    monkeypatch.setattr(simhash, "_PAIRS_PER_STEP", 2000)
    monkeypatch.setattr(
        simhash,
        "_near",
        lambda pairs, distance: pair_counts.append(len(pairs))
        or original_near(pairs, distance),
    )
    edges = simhash._find_large_list_edges(fingerprints.view(np.int64), 4).view(
        np.uint64
    )
    groups = reference_groups(fingerprints.tolist(), 4)
    nodes, roots = find_spanning_edges(*edges)
    assert dict(zip(nodes.tolist(), roots.tolist())) == {
        v: min(group) for v, group in groups.items() if v > min(group)
    }
    assert (
        edges.shape[1] == len(nodes)
        and sum(pair_counts) <= most_pairs * len(fingerprints) ** 2 / 2
    )


def test_block_pairs_skip_comparisons_only_within_core_component(spark):
    roots = [0] * 60 + [60, 60, *range(62, 72)]
    rows = [(1, 1, value, root) for value, root in enumerate(roots)] + [
        (2, 1, value, 0) for value in range(60)
    ]
    postings = create_local_df(
        spark, rows, "list bigint, position int, fingerprint bigint, root bigint"
    )
    posting_lists = defaultdict(list)
    for row in simhash._build_block_pairs(postings, 6).collect():
        posting_lists[row["list"]].append(row.fingerprint)
    candidate_pairs = {
        pair
        for members in posting_lists.values()
        for pair in combinations(sorted(members), 2)
    }
    assert candidate_pairs >= {
        (first, second) for first, second in combinations(range(72), 2) if roots[second]
    }
    assert sum(map(len, posting_lists.values())) == 60 * 2 + 12 * 11


def test_finds_chain_and_star_components_across_tasks(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((node, 700) for node in range(300, 700))]
    with settings(spark, MANY_TASKS_CONF):
        actual = connected_components(
            create_local_df(spark, edges, EDGE_SCHEMA), links_at_once=50
        )
    assert_same_rows(
        actual,
        [
            *((node, 0) for node in range(1, 200)),
            *((node, 300) for node in range(301, 701)),
        ],
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    text = generate_text(1, 3000)
    rows = [(5, text), (4, text.upper() + " more"), (None, text.replace(" ", "\n "))]
    rows += [(6, "É a"), (7, "é a"), *edge_case_rows()]
    docs = with_extra_columns(
        make_documents(spark, rows), "fingerprint", "root", "component_id"
    )
    expected = [
        (doc_id, signed(value), component)
        for doc_id, value, component in reference_components(rows)
    ]
    assert_same_rows(near_duplicate_groups(docs), expected)
    deduplicated_df = drop_near_duplicates(docs)
    expected_rows = set(rows[3:]) - {(1001, ""), (1002, " \t\r\n")} | {rows[1]}
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "root"),
        [(*row, "extra") for row in expected_rows],
    )


def test_handles_empty_input_and_rejects_invalid_max_distance(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_distance"):
        link_fingerprints(create_local_df(spark, [], "fingerprint bigint"), 7)


def test_near_duplicates_match_reference_on_shared_documents(spark, shared):
    rows = [(row["doc_id"], row["text"]) for row in shared.rows("documents")]
    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in reference_components(rows)
    ]
    assert_same_rows(queries.near_duplicates(spark, shared.folder), expected)
