import random
from fractions import Fraction

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    documents_from_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import rows
from tripflow.llm import families, jaccard
from tripflow.llm.jaccard import drop_near_duplicates, jaccard_join
from tripflow.operators.frames import create_small_frame

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_jaccard(texts, threshold, width):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width, 0) + 1)
        return {tuple(words[start : start + width]) for start in starts if words}

    shingle_sets = list(map(get_shingles, texts))
    min_similarity = Fraction(str(threshold))
    links = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= min_similarity * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    roots = list(range(len(texts)))
    while roots != (
        new_roots := [
            min(roots[j] for j in {i, *adjacent}) for i, adjacent in enumerate(links)
        ]
    ):
        roots = new_roots
    return [
        (i, len(shingle_sets[i]), roots[i], len(links[i])) for i in range(len(texts))
    ]


def make_near_duplicate_clusters():
    """Generate clusters of edited texts in varying sizes, with many pairs near the threshold."""
    rng, texts = random.Random(3), []
    for seed, length in enumerate([2, 5, 6, 7, 8, 9, 12, 20, 45, 70, 150]):
        cluster = [random_text(length, seed).split()]
        for _ in range(60 if length == 70 else 14):
            words = list(rng.choice(cluster))
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(2)] = rng.choice(
                [[], ["X"], ["x"], ["y", "z"]]
            )
            cluster.append(words)
        texts += [
            " ".join(words) + rng.choice(["", "", "\nA b c d e f"]) for words in cluster
        ]
    rng.shuffle(texts)
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "a a a a",
    ]


@pytest.mark.parametrize(
    "threshold, width, boundary",
    [
        (0.75, 5, None),
        (0.75, 5, 0),
        (0.75, 5, 10**6),
        (0.75, 5, 42),
        (0.3, 2, 7),
        (1, 5, 99),
    ],
)
def test_links_match_brute_force_for_any_size_boundary(
    spark, threshold, width, boundary
):
    texts = make_near_duplicate_clusters()
    joined_df = jaccard_join(
        documents_from_texts(spark, texts), threshold, width, boundary
    )
    assert rows(joined_df, *RESULT_COLUMNS) == brute_force_jaccard(
        texts, threshold, width
    )


def make_edited_copies(n_copies, length, max_edits):
    """Generate copies of one text, each with a few words replaced by a token unique to that copy."""
    rng, texts = random.Random(n_copies), []
    for copy_id in range(n_copies):
        words = random_text(length, length).split()
        for pos in rng.sample(range(length), rng.randint(1, max_edits)):
            words[pos] = f"edit{copy_id}"
        texts.append(" ".join(words))
    return texts


@pytest.fixture
def meetings(monkeypatch):
    """Record the number of tile pairs that each join compares."""
    pair_counts, find_pairs = [], jaccard._meetings

    def find_pairs_spy(*args):
        pairs_df = find_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard, "_meetings", find_pairs_spy)
    return pair_counts


@pytest.mark.parametrize("count_links", [True, False])
def test_dense_clusters_with_outliers_match_brute_force(spark, count_links):
    texts = (
        make_edited_copies(200, 150, 6)
        + make_edited_copies(90, 60, 3)
        + make_near_duplicate_clusters()
    )
    texts += texts[:40]
    columns = RESULT_COLUMNS if count_links else RESULT_COLUMNS[:-1]
    joined_df = jaccard_join(
        documents_from_texts(spark, texts), count_links=count_links
    )
    assert ("n_links" in joined_df.columns) == count_links
    assert rows(joined_df, *columns) == [
        row[: len(columns)] for row in brute_force_jaccard(texts, 0.75, 5)
    ]


def test_counts_links_of_highly_similar_texts_without_pairwise_comparison(
    spark, meetings
):
    texts = [f"{random_text(100, 1)} copy{copy_id}" for copy_id in range(3000)]
    joined_df = jaccard_join(documents_from_texts(spark, texts))
    assert set(rows(joined_df, "component_id", "n_links")) == {(0, 2999)}
    assert meetings == [0]


def test_clusters_copies_linked_only_via_original_without_pairwise_comparison(
    spark, meetings
):
    suffixes = [
        " ".join(f"w{copy_id}x{pos}" for pos in range(25)) for copy_id in range(500)
    ]
    texts = [f"{random_text(100, 1)} {suffix}" for suffix in [*suffixes, ""]]
    assert rows(drop_near_duplicates(documents_from_texts(spark, texts)), "doc_id") == [
        (0,)
    ]
    assert meetings == [0]


def test_long_texts_are_not_truncated_and_threshold_is_inclusive(spark, monkeypatch):
    monkeypatch.setattr(families, "_TILE_SHINGLES", 2**14)
    words = [f"w{i}" for i in range(40_004)]
    texts = [" ".join(part) for part in (words, words[:30_004], words[10_001:])]
    assert rows(jaccard_join(documents_from_texts(spark, texts)), *RESULT_COLUMNS) == [
        (0, 40_000, 0, 1),
        (1, 30_000, 0, 1),
        (2, 29_999, 2, 0),
    ]


def test_size_boundary_separates_small_sets_with_long_posting_lists_from_large_sets(
    spark,
):
    schema = dict.fromkeys(
        ["size", "n_shared", "postings", "family", "tiles"], "bigint"
    )
    members = [(8, 8, 5000, 2, 1), (20, 20, 900, 2, 1), (400, 400, 204, 2, 1)]
    assert (
        jaccard._choose_size_boundary(
            create_small_frame(spark, members, schema), Fraction(3, 4)
        )
        == 20
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    a, b, c = (random_text(60, seed) for seed in range(3))
    expected_rows = [(5, a), (5, b), (7, ""), (8, ""), (9, None), (None, c)]
    duplicate_rows = [(5, a), (6, a + " more"), (None, a), (7, ""), (None, c)]
    docs = with_conflicting_columns(documents(spark, duplicate_rows + expected_rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df) == rows(
        with_conflicting_columns(documents(spark, expected_rows))
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
