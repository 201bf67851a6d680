import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import queries
from claimloom.llm.canopies import build_canopy_members, prefilter_shingle_sets
from claimloom.llm.divide_skip import InvertedIndex
from claimloom.llm.jaccard import find_similarity_components, find_similar_pairs
from claimloom.llm.shingles import Similarity
from tests.llm.corpus import (
    assert_matches_reference_sql,
    make_documents_df,
    mutate_text,
    generate_text,
    with_edge_case_rows,
)
from tests.support import sort_rows, collect_sorted_rows


def make_edge_case_rows():
    """Build rows covering near-duplicates (original omitted), a transitive chain, boilerplate, tiny sets and threshold ties."""
    base_text = generate_text(1, 120)
    chain_words = generate_text(2, 400).split()
    boilerplate = generate_text(3, 60)
    rng = random.Random(4)
    texts = [mutate_text(base_text, seed, 1 + seed % 4) for seed in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        f"{boilerplate} {generate_text(100 + length, length)}"
        for length in range(1, 40)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 14))) for _ in range(80)]
    texts += [
        generate_text(5, 23),
        generate_text(5, 20),
        generate_text(6, 14),
        generate_text(6, 12),
        "A  b",
        "É",
        "é",
        *[generate_text(7, 50)] * 100,
    ]
    rng.shuffle(texts)
    return with_edge_case_rows(texts)


def find_similar_pairs_brute_force(rows, similarity):
    width, shingle_sets = similarity.shingle_words, []
    for row in rows:
        words = (row[1] or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[pos : pos + width])
                for pos in range(max(len(words) - width + 1, bool(words)))
            }
        )
    pairs = {}
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        jaccard = Fraction(
            overlap, len(shingle_sets[left]) + len(shingle_sets[right]) - overlap or 1
        )
        if overlap and jaccard >= Fraction(str(similarity.threshold)):
            pairs[left, right] = float(jaccard)
    return shingle_sets, pairs


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.integers(1, 8),
    st.data(),
)
def test_divide_skip_matches_brute_force(sets, threshold, data):
    candidate_mask = np.array(
        data.draw(st.lists(st.booleans(), min_size=len(sets), max_size=len(sets)))
    )
    # Expand each element to 40 tokens so the threshold is large enough to trigger skipping in the merge.
    tokens = [
        [40 * element + offset for element in elements for offset in range(40)]
        for elements in sets
    ]
    index = InvertedIndex(np.concatenate(tokens), np.cumsum([0, *map(len, tokens)]))
    overlaps = [
        (set_id, 40 * len(sets[0] & elements))
        for set_id, elements in enumerate(sets)
        if candidate_mask[set_id]
    ]
    assert list(index.search(0, 40 * threshold, candidate_mask)) == [
        hit for hit in overlaps if hit[1] >= 40 * threshold
    ]


@pytest.mark.parametrize(
    "similarity, chunk_shingles", [(Similarity(4, 0.85), 1500), (Similarity(), 500_000)]
)
def test_components_match_brute_force(spark, tiny_blocks, similarity, chunk_shingles):
    rows = make_edge_case_rows()
    shingle_sets, pairs = find_similar_pairs_brute_force(rows, similarity)
    assert similarity.threshold in pairs.values()
    labels = [row[0] for row in rows]
    while unmerged_pairs := [
        pair for pair in pairs if labels[pair[0]] != labels[pair[1]]
    ]:
        for left, right in unmerged_pairs:
            labels[left] = labels[right] = min(labels[left], labels[right])
    expected = [
        (row[0], len(shingles), label)
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]
    assert collect_sorted_rows(
        find_similarity_components(
            make_documents_df(spark, rows), similarity, chunk_shingles
        )
    ) == sort_rows(expected)


def test_edges_and_degrees_match_brute_force(spark):
    rows = make_edge_case_rows()
    similarity = Similarity(3, 0.7)
    shingle_sets, pairs = find_similar_pairs_brute_force(rows, similarity)
    canonical_ids = [
        rows[shingle_sets.index(shingles)][0] if shingles else row[0]
        for row, shingles in zip(rows, shingle_sets)
    ]
    canonical_edges = {
        (*sorted([canonical_ids[left], canonical_ids[right]]), jaccard)
        for (left, right), jaccard in pairs.items()
    }
    degrees = Counter(node for pair in pairs for node in pair)
    edges_df, membership_df = find_similar_pairs(
        make_documents_df(spark, rows), similarity, chunk_shingles=6000
    )
    assert collect_sorted_rows(edges_df) == sort_rows(
        edge for edge in canonical_edges if edge[0] != edge[1]
    )
    assert collect_sorted_rows(membership_df) == sort_rows(
        (row[0], canonical_ids[i], degrees[i]) for i, row in enumerate(rows)
    )


def test_boilerplate_forms_no_canopy_and_near_duplicates_are_chunked(
    spark, either_route
):
    boilerplate = generate_text(1, 70)
    base_text = generate_text(2, 200)
    paired_texts = [
        f"{boilerplate} {generate_text(10 + i // 2, 30)} {i}" for i in range(200)
    ]
    docs_df = make_documents_df(
        spark,
        [*paired_texts, *(mutate_text(base_text, seed, 1) for seed in range(200))],
    )
    members = build_canopy_members(
        prefilter_shingle_sets(docs_df, Similarity()), Similarity(), chunk_shingles=6000
    ).collect()
    assert set(
        Counter(member.canopy for member in members if member.doc_id < 200).values()
    ) == {2}
    assert (
        max(Counter((member.canopy, member.chunk) for member in members).values()) < 40
    )


def test_empty_input_returns_no_components(spark):
    assert find_similarity_components(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_reference_sql(
        queries.near_duplicate_groups(spark, small_dir),
        "near_duplicate_groups",
        small_dir,
    )
