"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from nichemap.llm import jaccard, minhash
from nichemap.llm.components import local_connected_components, connected_components
from nichemap.llm.minhash import Similarity
from nichemap.llm.scratch import Scratch
from nichemap.llm.texts import Texts
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, make_texts_with_duplicates, words
from tests.llm.plain import all_links, find_connected_components


@pytest.fixture(scope="module")
def texts():
    """Return a corpus with borderline near-duplicates, a transitive chain, and a pair exactly at the threshold."""
    rng = random.Random(4)
    base = words(rng, 100)
    chain_words = words(rng, 300)
    variants = [
        [*base[:i], f"edit{n}", *base[i + 1 + n % 3 :]]
        for n, i in enumerate(rng.choices(range(100), k=90))
    ]
    chain = [
        chain_words[start : start + 100] for start in rng.sample(range(0, 120, 8), 15)
    ]
    boundary_cases = [[f"w{n}" for n in range(count)] for count in (8, 9, 7)]
    return make_texts_with_duplicates(4, 120) + [
        " ".join(text) for text in variants + variants[:5] + chain + boundary_cases
    ]


def test_clusters_and_link_counts_match_brute_force(
    spark, texts, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 20)
    monkeypatch.setattr(jaccard, "_PAIRS_AT_ONCE", 150)
    monkeypatch.setattr(jaccard, "_SHINGLES_AT_ONCE", 40)
    links = all_links(texts, Similarity())
    degrees = Counter(doc_id for link in links for doc_id in link[:2])
    expected = [
        (n, root, degrees[n])
        for n, root in enumerate(find_connected_components(len(texts), links))
    ]
    assert_same_rows(
        jaccard.cluster_with_link_counts(documents(spark, texts)).collect(), expected
    )


def test_clusters_without_link_counts_match_brute_force(
    spark, texts, monkeypatch, no_broadcasts
):
    """Isolated near-duplicate pairs that share hot LSH buckets are still found after the first block."""
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 8)
    rng = random.Random(5)
    template = words(rng, 150)
    paired_texts = [
        " ".join([*template, *body, end])
        for body in (words(rng, 25) for _ in range(40))
        for end in "ab"
    ]
    expected = find_connected_components(
        len(texts + paired_texts), all_links(texts + paired_texts, Similarity())
    )
    assert len(set(expected[len(texts) :])) == 40
    assert_same_rows(
        jaccard.cluster_near_duplicates(
            documents(spark, texts + paired_texts)
        ).collect(),
        list(enumerate(expected)),
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 20)
    tile_row_counts = []
    original_tallies = jaccard._SimilarityJoin.tallies

    def tallies_spy(join, tiles):
        tile_row_counts.append(tiles.count())
        return original_tallies(join, tiles)

    monkeypatch.setattr(jaccard._SimilarityJoin, "tallies", tallies_spy)
    page = " ".join(words(random.Random(6), 100))
    deduplicated_df = jaccard.drop_near_duplicates(
        documents(spark, [f"{page} visitor{n}" for n in range(1000)])
    )
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]
    bands = minhash.SIGNATURE_VALUES // Similarity().band_values
    assert sum(tile_row_counts) < 3 * 1000 * bands


def test_pairs_and_membership_preserve_all_links(spark, texts):
    similarity = Similarity(words=3, threshold=0.5)
    pairs_df, members_df = jaccard.find_similar_pairs(
        documents(spark, texts), similarity
    )
    canonical_ids = [
        texts.index(text) if text and text.strip() else n
        for n, text in enumerate(texts)
    ]
    assert_same_rows(members_df.collect(), list(enumerate(canonical_ids)))
    canonical_links = [
        link
        for link in all_links(texts, similarity)
        if set(link[:2]) <= set(canonical_ids)
    ]
    assert_same_rows(pairs_df.collect(), canonical_links)


def test_deduplication_handles_nulls_duplicate_ids_and_column_collisions(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a  b"),
        (2, "a b"),
        (None, "a b"),
        (3, None),
        (4, None),
        (5, "other"),
    ]
    ids, texts = map(list, zip(*rows))
    deduplicated_df = jaccard.drop_near_duplicates(
        documents(spark, texts, ids, copy=range(8), class_id=range(8))
    )
    assert_same_rows(
        deduplicated_df.collect(),
        [(*row, n, n) for n, row in enumerate(rows) if row[0] != 2],
    )


def test_empty_table(spark):
    assert jaccard.cluster_with_link_counts(documents(spark, [])).collect() == []
    assert jaccard.cluster_near_duplicates(documents(spark, [])).collect() == []


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    def count_retained_pairs(overlap):
        starts = [(pair, start) for pair in range(2000) for start in (0, 90 - overlap)]
        texts = [
            " ".join(f"{pair}:{start + n}" for n in range(90)) for pair, start in starts
        ]
        signatures = minhash.compute_signatures(
            *minhash.hash_shingles(Texts.of(pa.array(texts)), 1)
        )
        return len(
            minhash.prune_candidate_pairs(
                signatures, np.arange(0, 4000, 2), np.arange(1, 4000, 2), Similarity()
            )[0]
        )

    assert (count_retained_pairs(80), count_retained_pairs(45)) == (2000, 0)


def test_pair_is_pruned_exactly_when_posterior_is_below_tolerance():
    similarity = Similarity()
    grid = np.linspace(0, 1, 200_001)

    def compute_posterior(matches):
        density = grid**matches * (1 - grid) ** (32 - matches)
        return density[grid >= similarity.threshold].sum() / density.sum()

    min_matches = similarity.fewest_matches(32)
    assert (
        compute_posterior(min_matches - 1)
        < similarity.tolerance
        <= compute_posterior(min_matches)
    )


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(70, 99))]
    expected = find_connected_components(100, edges)
    assert (
        local_connected_components(np.arange(100), *np.array(edges).T).tolist()
        == expected
    )
    with Scratch(spark, "components") as scratch:
        edges_df = spark.createDataFrame(
            [(max(edge), min(edge)) for edge in edges], "id long, root long"
        )
        roots = dict(connected_components(edges_df, scratch).collect())
    assert roots == {n: root for n, root in enumerate(expected) if root < n}
