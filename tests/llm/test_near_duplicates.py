from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from penstock.llm import near_duplicates
from penstock.llm.gram_sets import NgramSets
from penstock.llm.near_duplicates import (
    ChunkSize,
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from penstock.llm.queries import near_duplicate_classes
from penstock.llm.rare_grams import find_rarest_ngrams
from penstock.llm.texts import Texts
from penstock.scaling import joins
from tests.llm.corpora import (
    Doc,
    make_edge_case_docs,
    generate_text,
    collect_row_counts,
    with_colliding_columns,
    split_words,
)


def find_near_duplicates_brute_force(docs):
    """Return each document's ID, cluster ID and degree, using exact Jaccard similarity on all pairs sharing an n-gram."""
    words_per_doc = [split_words(doc.text) for doc in docs]
    ngram_sets = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for words in words_per_doc
    ]
    inverted_index = defaultdict(list)
    degrees = Counter()
    clusters = [{i} for i in range(len(docs))]
    for i, ngrams in enumerate(ngram_sets):
        for ngram in ngrams:
            inverted_index[ngram].append(i)
    for left, right in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        if 5 * len(ngram_sets[left] & ngram_sets[right]) >= 4 * len(
            ngram_sets[left] | ngram_sets[right]
        ):
            degrees.update([left, right])
            for member in (merged_cluster := clusters[left] | clusters[right]):
                clusters[member] = merged_cluster
    cluster_ids = [
        min({docs[member].doc_id for member in members} - {None}, default=None)
        for members in clusters
    ]
    return Counter(
        (doc.doc_id, cluster_ids[i], degrees[i]) for i, doc in enumerate(docs)
    )


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def make_text_variants(count):
    """Yield variants of one text with pairwise similarities both above and below the threshold."""
    rng = random.Random(0)
    words = generate_text(77, 150).split()
    for doc_id in range(100, 100 + count):
        edit_positions = rng.sample(range(150), rng.randrange(4))
        yield Doc(
            doc_id,
            " ".join(
                f"x{doc_id}" if i in edit_positions else word
                for i, word in enumerate(words)
            ),
        )


@pytest.fixture
def sent(monkeypatch):
    """Capture the DataFrame of rows that each join assigns to its tiles."""
    captured_dfs = []
    original_tile_members = near_duplicates._tile_members

    def capture_tile_members(*args):
        captured_dfs.append(original_tile_members(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(near_duplicates, "_tile_members", capture_tile_members)
    return captured_dfs


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.95, 1.0])
def test_banding_meets_target_recall_with_minimum_bands(threshold):
    bands, rows_per_band = SimilarityConfig(threshold=threshold).banding()
    band_miss_prob = 1 - threshold**rows_per_band
    assert (
        bands * rows_per_band <= 192
        and band_miss_prob**bands <= 1e-6 < band_miss_prob ** (bands - 1)
    )


def test_band_collision_rate_matches_theoretical_probability():
    texts = [
        make_numbered_words(start + shift, start + shift + 94)
        for start in range(0, 500_000, 125)
        for shift in (0, 10)
    ]
    hashes = NgramSets.of(Texts.of(pa.array(texts)), 5).band_hashes(bands=8, rows=6)
    collisions = hashes[::2] == hashes[1::2]
    assert collisions.mean() == pytest.approx(0.8**6, abs=0.008)
    assert collisions.any(axis=1).mean() == pytest.approx(
        1 - (1 - 0.8**6) ** 8, abs=0.014
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_multi_tile_cluster_chain_and_edge_cases_match_brute_force(
    corpus, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    # Adjacent documents in the chain share exactly 80 of 100 n-grams, but the last two share only 79 of 101.
    chain_docs = [
        Doc(50 - i, make_numbered_words(start, start + 94))
        for i, start in enumerate([0, 10, 20, 30, 41])
    ]
    short_docs = [
        Doc(60, "a b c"),
        Doc(61, "a\tb\n c "),
        Doc(62, "a b"),
        Doc(63, "A b c"),
        Doc(None, "only this"),
    ]
    docs = [
        *make_edge_case_docs(),
        Doc(70, generate_text(3, 39_000)),
        *chain_docs,
        *short_docs,
        *make_text_variants(70),
    ]
    clusters_df = cluster_near_duplicates(
        with_colliding_columns(corpus(docs)), chunk_size=ChunkSize(nodes=8)
    )
    assert collect_row_counts(clusters_df) == find_near_duplicates_brute_force(docs)


def test_large_near_duplicate_group_is_clustered_without_pairwise_comparison(
    corpus, sent
):
    words = generate_text(78, 200).split()
    docs = [
        Doc(i, " ".join([*words[: i % 200], f"x{i}", *words[i % 200 + 1 :]]))
        for i in range(5_000)
    ]
    clusters_df = cluster_near_duplicates(corpus(docs), chunk_size=ChunkSize(nodes=50))
    assert collect_row_counts(clusters_df) == Counter(
        (doc.doc_id, 0, len(docs) - 1) for doc in docs
    )
    assert sent[0].count() == 0


def test_pages_sharing_only_boilerplate_are_not_compared(corpus, sent):
    pages = [
        Doc(100 + i, f"{make_numbered_words(0, 140)} {generate_text(100 + i, 60)}")
        for i in range(400)
    ]
    edited_pages = [
        Doc(1000 + page.doc_id, f"{page.text} again") for page in pages[:10]
    ]
    docs = [*pages, *edited_pages, *make_edge_case_docs()]
    clusters_df = cluster_near_duplicates(corpus(docs), chunk_size=ChunkSize(nodes=8))
    assert collect_row_counts(clusters_df) == find_near_duplicates_brute_force(docs)
    assert sent[0].count() < len(docs)


def test_near_duplicates_share_one_of_their_rarest_ngrams_across_blocks(corpus):
    # The shorter text in each pair has exactly 80% of the longer text's n-grams; the remaining n-grams are rarer.
    pairs = [
        [make_numbered_words(1000 * i, 1000 * i + fifths * i + 4) for fifths in (4, 5)]
        for i in range(1, 40)
    ]
    docs = [
        Doc(2 * i + side, text)
        for i, pair in enumerate(pairs)
        for side, text in enumerate(pair)
    ]
    nodes_df = corpus(
        [*docs, Doc(-1, generate_text(5, 50)), Doc(-2, None)]
    ).withColumnRenamed("doc_id", "node")
    ngrams_by_node = defaultdict(set)
    for node, ngram in find_rarest_ngrams(
        nodes_df, 5, 0.8, block_bytes=2_000
    ).collect():
        ngrams_by_node[node].add(ngram)
    assert ngrams_by_node.keys() == {doc.doc_id for doc in docs}
    assert all(
        ngrams_by_node[2 * i] & ngrams_by_node[2 * i + 1] for i in range(len(pairs))
    )


def test_deduplication_keeps_one_unchanged_row_per_cluster(corpus):
    retained_docs = [
        Doc(1, make_numbered_words(0, 99), "aa", "web"),
        Doc(4, None),
        Doc(None, "alone"),
        Doc(3, "other text"),
    ]
    duplicate_docs = [
        retained_docs[0],
        retained_docs[2],
        Doc(None, make_numbered_words(0, 99)),
        Doc(3, make_numbered_words(1, 99)),
        Doc(5, ""),
        Doc(2, make_numbered_words(0, 99)),
    ]
    deduplicated_df = drop_near_duplicates(
        with_colliding_columns(corpus(duplicate_docs + retained_docs))
    )
    expected_df = with_colliding_columns(corpus(retained_docs))
    assert (deduplicated_df.columns, collect_row_counts(deduplicated_df)) == (
        expected_df.columns,
        collect_row_counts(expected_df),
    )


def test_empty_input_returns_no_clusters(corpus):
    assert cluster_near_duplicates(corpus([])).collect() == []


def test_query_matches_brute_force(spark, sample_folder, sample_docs):
    assert collect_row_counts(
        near_duplicate_classes(spark, sample_folder)
    ) == find_near_duplicates_brute_force(sample_docs)
