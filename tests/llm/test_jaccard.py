from itertools import combinations

import duckdb
import pytest

from sensorlake.llm import crowds, jaccard, queries, sql
from sensorlake.llm.jaccard import (
    JaccardJoinConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.support import (
    documents,
    apply_random_edits,
    plain_words,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force_clusters(
    texts: list[str], threshold: float = 0.8
) -> list[tuple[int, int, int]]:
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in map(plain_words, texts)
    ]
    cluster_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= threshold:
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return list(zip(range(len(texts)), cluster_ids, link_counts))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(threshold=0.6, block_nodes=16, block_ngrams=3000),
    ],
)
def test_links_and_clusters_match_brute_force_across_block_sizes(spark, join):
    variants = [
        apply_random_edits(generate_words("crowd", 150), i, i % 7) for i in range(160)
    ]
    sliding_windows = [
        generate_words("drift", 900)[8 * i : 8 * i + 120] for i in range(60)
    ]
    with_shared_passage = [
        generate_words("passage", 80) + generate_words(i, 40) for i in range(40)
    ]
    texts = [
        " ".join(words)
        for words in [
            *sliding_windows,
            *variants,
            *with_shared_passage,
            *variants[:30],
            generate_words("alone", 90),
        ]
    ]
    assert_same_rows(
        near_duplicate_classes(documents(spark, texts), join),
        brute_force_clusters(texts, join.threshold),
    )


@pytest.mark.parametrize(
    "broadcast_limit", [crowds.BROADCAST_ROW_LIMIT, 0], ids=["broadcast", "shuffled"]
)
def test_deduplication_keeps_first_document_of_each_sparse_cluster(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(crowds, "BROADCAST_ROW_LIMIT", broadcast_limit)
    texts = [
        " ".join(apply_random_edits(generate_words(i % 2, 150), i, i % 9))
        for i in range(200)
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, texts), JaccardJoinConfig(block_nodes=16)
    )
    assert_same_rows(
        deduplicated.select("doc_id"),
        [
            (doc_id,)
            for doc_id, cluster_id, _ in brute_force_clusters(texts)
            if doc_id == cluster_id
        ],
    )


def test_dense_clusters_and_boilerplate_limit_replication_without_losing_links(
    spark, monkeypatch
):
    variants = [
        apply_random_edits(generate_words("tight", 200), i, 1) for i in range(300)
    ]
    outliers = [
        apply_random_edits(generate_words("tight", 200), f"stray {i}", 4)
        for i in range(4)
    ]
    boilerplate = [
        generate_words("passage", 100) + generate_words(i, 30) for i in range(300)
    ]
    texts = [
        " ".join(words)
        for words in [
            *variants,
            *outliers,
            *boilerplate,
            apply_random_edits(boilerplate[0], 0, 1),
            variants[0],
        ]
    ]
    original_in_blocks = jaccard._in_blocks
    replica_counts = []

    def count_replicas(candidates, config):
        blocks = original_in_blocks(candidates, config)
        replica_counts.append(blocks.groupBy().sum("meets").first()[0])
        return blocks

    monkeypatch.setattr(jaccard, "_in_blocks", count_replicas)
    assert_same_rows(
        near_duplicate_classes(
            documents(spark, texts), JaccardJoinConfig(block_nodes=8)
        ),
        brute_force_clusters(texts),
    )
    # Comparing all block pairs in a candidate group would replicate each shingle set to about 40 tiles.
    assert replica_counts[0] < 4 * len(texts)


def test_link_counts_match_sql_on_sample_documents(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = dict(connection.sql(sql.JACCARD_LINK_COUNTS).fetchall())
    actual = {
        row.doc_id: row.n_links
        for row in queries.near_duplicates(spark, data_dir).collect()
    }
    assert (
        any(expected.values())
        and {doc_id: actual[doc_id] for doc_id in expected} == expected
    )


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    long_doc = generate_words("long", 80_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "..."),
        (5, "Two words"),
        (6, "two, WORDS"),
        (None, "two words"),
    ]
    rows += [
        (7, " ".join(long_doc)),
        (8, " ".join(apply_random_edits(long_doc, 1, 200))),
        (9, " ".join(long_doc[:40_000] + generate_words(9, 40_000))),
    ]
    rows += [
        (10, text(10, 44)),
        (10, text(10, 44)),
        (11, text(10, 54)),
        (12, text(12, 43)),
        (13, text(12, 54)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, text(14, 30))]),
        "node",
        "row_key",
        "doc",
        "first",
        "count",
    )
    expected = [
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 0),
        (4, 4, 0),
        (5, 5, 2),
        (6, 5, 2),
        (None, 5, 2),
        (7, 7, 1),
        (8, 7, 1),
    ]
    expected += [
        (9, 9, 0),
        (10, 10, 2),
        (10, 10, 2),
        (11, 10, 2),
        (12, 12, 0),
        (13, 13, 0),
        (None, None, 0),
    ]
    assert_same_rows(near_duplicate_classes(docs), expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "node"),
        [(doc_id, "clash") for doc_id in (1, 3, 4, 5, 7, 9, 10, 12, 13, None)],
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_lsh_banding_is_derived_from_target_recall():
    assert JaccardJoinConfig().banding() == (24, 5)
    assert JaccardJoinConfig(recall=0.9).banding() == (13, 8)
    assert JaccardJoinConfig(threshold=1.0).banding() == (1, 128)
    with pytest.raises(ValueError, match="cannot reach"):
        JaccardJoinConfig(threshold=0.01).banding()
