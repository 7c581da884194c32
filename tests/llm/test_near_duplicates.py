"""Tests for the Jaccard similarity join and connected components, against a brute-force all-pairs reference."""

import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, collect_list, lit, sort_array, xxhash64

from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted_rows,
)
from wattloom.llm.components import connected_components
from wattloom.llm.families import (
    GROUPS_PER_BUCKET,
    bucketed_candidate_pairs,
    find_unresolved_nodes,
    with_token_frequency,
)
from wattloom.llm.near_duplicates import drop_near_duplicates, jaccard_components
from wattloom.llm.private_tokens import count_private_tokens
from wattloom.llm.token_groups import partition_into_groups


def reachable_sets(num_nodes, edges):
    """Return each node's connected component as a set of nodes."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components


def brute_force_components(rows, width, threshold):
    tokenized_texts = [tuple((row[1] or "").encode().lower().split()) for row in rows]
    shingle_sets = [
        {
            words[start : start + width]
            for start in range(max(len(words) - width + 1, 1))
        }
        - {()}
        for words in tokenized_texts
    ]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a in range(len(rows))
        for b in range(len(rows))
        if a != b
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and overlap
        >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    component_doc_ids = [
        {rows[node][0] for node in component} - {None}
        for component in reachable_sets(len(rows), edges)
    ]
    source_nodes = [a for a, _ in edges]
    return sort_rows(
        (
            row[0],
            len(shingle_sets[n]),
            min(component_doc_ids[n], default=None),
            source_nodes.count(n),
        )
        for n, row in enumerate(rows)
    )


def corpus():
    rng = random.Random(0)
    edit_chain = [random_text(1, 200)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    texts = [*edit_chain, *(random_text(seed, 80) for seed in range(100, 130))]
    texts += [
        replace_random_words(random_text(2, 150), seed, rng.randrange(6))
        for seed in range(120)
    ]
    texts += [random_text(3, 150 - num_removed) for num_removed in range(0, 60, 7)]
    texts += [
        f"{random_text(4, 100)} {random_text(seed, 4 + seed % 20)}"
        for seed in range(200, 230)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 14))) for _ in range(40)]
    texts += [random_text(5)] * 130 + [
        random_text(5).upper().replace(" ", "\t\n"),
        "É",
        "é",
        "",
        " ",
        "one two",
        "One  Two",
    ]
    texts += [
        random_text(6, 11),
        random_text(6, 12),
        random_text(7, 8),
        random_text(7, 9),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *edge_case_rows(),
        (None, random_text(5)),
        (8000, replace_random_words(edge_case_rows()[5][1], 0, 100)),
    ]


@pytest.mark.parametrize(
    "width, threshold, group_size", [(3, "0.9", 256), (5, "0.8", 7), (2, "0.5", 32)]
)
def test_components_and_degrees_match_brute_force_for_any_group_size(
    spark, cramped, width, threshold, group_size
):
    docs = make_documents_df(spark if group_size == 256 else cramped, corpus())
    components_df = jaccard_components(docs, width, float(threshold), group_size)
    assert collect_sorted_rows(components_df) == brute_force_components(
        corpus(), width, Fraction(threshold)
    )


def test_keeps_one_document_per_component_and_preserves_schema(spark):
    rows = [
        (5, random_text(1, 200)),
        (3, replace_random_words(random_text(1, 200), 0, 1)),
        (None, random_text(1, 200)),
        (4, random_text(2)),
        *edge_case_rows(),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        {row[:2] for row in rows} - {rows[0], rows[2]}
    )


def test_finds_documents_linked_to_large_cluster_by_single_edge(spark):
    base_text = random_text(1, 100)
    cluster_texts = [f"{base_text} tail{n}" for n in range(150)]
    # Each has a Jaccard similarity of 96 / 120 = 0.8 with the base text and is below the threshold with all other texts.
    single_edge_texts = [
        " ".join([base_text, *(f"own{n}x{word}" for word in range(24))])
        for n in range(30)
    ]
    isolated_texts = [
        " ".join([base_text, *(f"far{n}x{word}" for word in range(25))])
        for n in range(5)
    ]
    rows = list(
        enumerate([*single_edge_texts, *isolated_texts, *cluster_texts, base_text])
    )
    canonical_ids = {
        (row[2],) for row in brute_force_components(rows, 5, Fraction(4, 5))
    }
    assert len(canonical_ids) == 1 + len(isolated_texts)
    assert collect_sorted_rows(
        drop_near_duplicates(make_documents_df(spark, rows), group_size=1), "doc_id"
    ) == sort_rows(canonical_ids)


def test_bucketed_pairs_connect_large_cluster_sparsely_and_small_cluster_fully(spark):
    probes = [(group, token) for group in range(1000) for token in (1, 2)] + [
        (-group, 3) for group in (1, 2, 3)
    ]
    pairs = collect_sorted_rows(
        bucketed_candidate_pairs(
            with_token_frequency(
                spark.createDataFrame(probes, "group bigint, token bigint")
            )
        )
    )
    large_cluster_pairs = [pair for pair in pairs if pair[0] >= 0]
    assert set(pairs) - set(large_cluster_pairs) == {(-3, -2), (-3, -1), (-2, -1)}
    assert (
        len(large_cluster_pairs) <= 1000 * GROUPS_PER_BUCKET
        and len(reachable_sets(1000, large_cluster_pairs)[0]) == 1000
    )


def test_only_nodes_outside_most_common_component_are_unresolved(spark):
    groups_df = spark.createDataFrame(
        [(1, [10, 11, 12]), (2, [20, 21]), (3, [30, 31]), (4, [40])], ["group", "nodes"]
    )
    hot_tokens_df = spark.createDataFrame(
        [(1, 7), (2, 7), (3, 7), (3, 8)], ["group", "token"]
    )
    labels_df = spark.createDataFrame(
        [(10, 10), (11, 10), (20, 10), (21, 10), (30, 30), (31, 30)], ["node", "label"]
    )
    assert collect_sorted_rows(
        find_unresolved_nodes(groups_df, hot_tokens_df, labels_df)
    ) == [(12, 7), (30, 7), (31, 7)]


def test_private_token_counts_ignore_duplicates_and_prune_unrelated_texts(spark):
    docs = make_documents_df(spark, enumerate(["a b c d", "a b c d", "c d e", "c d"]))
    assert collect_sorted_rows(
        count_private_tokens(docs, 1, Fraction(4, 5), 13), "private"
    ) == [(1,), (2,)]


def test_partitions_large_cluster_into_bounded_groups(spark):
    cluster_df = spark.range(3000).select(
        xxhash64("id").alias("fingerprint"), lit(9).alias("size")
    )
    grouped_df = partition_into_groups(
        cluster_df.withColumn("bands", array(lit(7), "fingerprint")), 100
    )
    sizes = [row["count"] for row in grouped_df.groupBy("group").count().collect()]
    assert len(sizes) == 30 and sum(sizes) == 3000 and max(sizes) < 150


def test_connected_components_handles_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(300, n) for n in range(301, 700)]
        + [(999, 999)]
    )
    edges += [tuple(rng.sample(range(700, 900), 2)) for _ in range(100)]
    labels_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), task_edges=100
    )
    components = [
        row[1]
        for row in labels_df.groupBy("label")
        .agg(sort_array(collect_list("node")))
        .collect()
    ]
    assert set(map(tuple, components)) == {
        tuple(sorted(component))
        for component in reachable_sets(1000, edges)
        if len(component) > 1
    }


def test_empty_table_and_empty_texts(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
    assert collect_sorted_rows(
        jaccard_components(make_documents_df(spark, [(1, None), (2, "")]))
    ) == [(1, 0, 1, 0), (2, 0, 2, 0)]
