import random
from collections import Counter

import pytest

from perilune.llm.near_dedup import (
    SignatureLayout,
    drop_near_duplicates,
    build_index_entries,
    find_near_duplicate_groups,
)
from perilune.llm.union_find import find_roots
from tests.llm.support import (
    assert_input_columns_preserved,
    documents,
    replace_random_words,
    id_order,
    edge_case_rows,
    generate_text,
    similarity_components,
    with_conflicting_columns,
    words,
)


def shingles(text):
    tokens = [word.encode().lower() for word in words(text)]
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_near_dedup(rows):
    shingle_sets = [shingles(row[1]) for row in rows]
    for row, shingle_set, component in zip(
        rows, shingle_sets, similarity_components(shingle_sets, 75)
    ):
        canonical_id = min((rows[member][0] for member in component), key=id_order)
        yield row[0], len(shingle_set), canonical_id, row[0] == canonical_id


def near_duplicate_rows():
    """Build documents that exercise the similarity threshold.

    Includes many variants near the threshold, a transitive chain with dissimilar endpoints,
    and one pair on each side of the threshold.
    """
    base_text = generate_text(120, "base")
    chain_text = generate_text(100, "chain")
    boundary_words = words(generate_text(104, "border"))
    texts = [base_text] + [
        replace_random_words(base_text, 1 + seed % 5, seed) for seed in range(60)
    ]
    for step in range(12):
        texts.append(chain_text := replace_random_words(chain_text, 2, f"step{step}"))
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:79]),
        " ".join(boundary_words[26:]),
    ]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block_nodes", [1000, 6])
def test_groups_match_brute_force_with_single_and_multiple_blocks(spark, block_nodes):
    rows = near_duplicate_rows() + edge_case_rows()
    result_df = find_near_duplicate_groups(
        documents(spark, rows), block_nodes=block_nodes
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        brute_force_near_dedup(rows)
    )


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_signatures_share_index_entry_up_to_max_hamming_distance(spark, errors):
    layout = SignatureLayout(chunks=6, chunk_errors=errors)

    def build_chunk(num_set_bits):
        return sum(
            1 << shift
            for shift in random.Random(num_set_bits).sample(layout.shifts, num_set_bits)
        )

    above_threshold = [build_chunk(errors + 1)] * layout.chunks
    at_threshold = [*above_threshold[1:], build_chunk(errors)]
    assert sum(value.bit_count() for value in at_threshold) == layout.max_distance
    nodes_df = spark.createDataFrame(
        enumerate([[0] * 6, at_threshold, above_threshold]),
        "node bigint, signature array<bigint>",
    )
    rows = build_index_entries(nodes_df, layout).collect()
    entries = [{row.entry for row in rows if row.node == node} for node in range(3)]
    assert entries[0] & entries[1] and not entries[0] & entries[2]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    )
    assert_input_columns_preserved(deduplicated_df)
    ids = sorted((row.doc_id for row in deduplicated_df.collect()), key=id_order)
    assert ids == [-(2**63), 900, 901, 902, 903, 905, 906, 906, 907, None, None]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_union_find_merges_long_shuffled_chain_and_keeps_components_separate(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), (100, 101), (102, 101), (200, 200)]
    roots_df = find_roots(
        spark.createDataFrame(edges, "node bigint, other bigint")
    ).select("node", "root")
    assert dict(roots_df.collect()) == dict.fromkeys(range(1, 60), 0) | {
        101: 100,
        102: 100,
    }
