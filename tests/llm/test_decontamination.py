"""Tests for decontamination, using injected benchmark leaks and dense or brute-force reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted_rows,
)
from wattloom.llm.decontamination import (
    RetrievalConfig,
    build_benchmark_indexes,
    lcs_length,
    drop_contaminated,
    report_contamination,
)
from wattloom.llm.latent import (
    Passages,
    _multiply_by_gram_matrix,
    fit_latent_space,
    compute_idf,
)
from wattloom.llm.texts import Symbols, distinct

BENCHMARK_ITEMS = [random_text(5000 + n, 15 + n % 60) for n in range(200)]


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(
        [(*row, None)[:3] for row in rows], "item_id bigint, text string, answer string"
    )


def embed_in_random_text(passage: str, seed: int) -> str:
    return f"{random_text(seed, seed % 97)} {passage} {random_text(-seed - 70_000, seed % 41)}"


def make_passages(texts, stride=32):
    return Passages.of(
        Symbols.of_characters([text.encode() for text in texts]).words(), stride
    )


def to_dense_matrix(space, terms):
    matrix = np.zeros((len(terms), len(space.basis)))
    np.put_along_axis(matrix, space.rows[terms], space.weights(terms), axis=1)
    return matrix[:, 1:]


def test_lcs_length_matches_dynamic_programming_reference():
    rng = random.Random(0)
    for _ in range(100):
        left, right = (rng.choices("abcd", k=rng.randrange(80)) for _ in range(2))
        row = [0] * (len(right) + 1)
        for left_token in left:
            prev_row, row = row, [0]
            for j, right_token in enumerate(right):
                row.append(
                    prev_row[j] + 1
                    if left_token == right_token
                    else max(row[-1], prev_row[j + 1])
                )
        assert lcs_length(left, right) == row[-1]


def test_randomised_svd_matches_exact_singular_values(spark):
    texts = [replace_random_words(random_text(n % 6, 32), n, 3) for n in range(300)]
    docs = make_documents_df(spark, enumerate(texts))
    terms = make_passages(texts).terms
    idf, count = compute_idf(docs)
    space = fit_latent_space(
        docs.select("text", lit(1.0).alias("weight")),
        idf,
        distinct(terms[terms > 0]),
        rank=6,
    )
    assert count == 300
    singular_values = np.linalg.norm(space.project(terms), axis=0)
    np.testing.assert_allclose(
        singular_values, np.linalg.svdvals(to_dense_matrix(space, terms))[:6], rtol=0.01
    )


def test_latent_search_has_high_recall_against_brute_force(spark):
    texts = [
        embed_in_random_text(
            replace_random_words(item, n, len(item.split()) * (n % 5) // 10), n
        )
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    (index,) = build_benchmark_indexes(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)),
        RetrievalConfig(),
    )
    passages = make_passages(texts, 16)
    cosines = (
        to_dense_matrix(index.space, passages.terms)
        @ to_dense_matrix(index.space, index.passages.terms).T
    )
    expected_pairs = set(zip(*np.nonzero(cosines >= index.min_cosines)))
    assert len(expected_pairs) > 500 and len(
        expected_pairs & set(zip(*index.candidates(passages)[:2]))
    ) >= 0.9 * len(expected_pairs)


def test_latent_space_is_fitted_on_all_documents_of_large_corpus(spark):
    docs = make_documents_df(spark, [(n, random_text(n, 3200)) for n in range(400)])
    (index,) = build_benchmark_indexes(
        docs, make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)), RetrievalConfig()
    )
    weighted_df = docs.select(
        "text", lit(len(make_passages(BENCHMARK_ITEMS).terms) / 40_000).alias("weight")
    )
    training_df = weighted_df.union(
        spark.createDataFrame([(item, 1.0) for item in BENCHMARK_ITEMS])
    )
    expected_space = fit_latent_space(
        training_df,
        index.space.idf,
        np.flatnonzero(index.space.rows),
        RetrievalConfig().rank,
    )
    np.testing.assert_allclose(
        np.linalg.svdvals(index.space.basis.T @ expected_space.basis), 1, atol=1e-5
    )


def test_gram_matrix_product_matches_dense_reference(spark):
    texts = [random_text(n, 7 * n) for n in range(60)]
    docs = make_documents_df(spark, enumerate(texts))
    passages = make_passages(texts)
    weighted_df = docs.select("text", (col("doc_id") / 10).alias("weight"))
    space = fit_latent_space(
        weighted_df,
        compute_idf(docs)[0],
        distinct(passages.terms.ravel())[1::2],
        6,
        power_steps=0,
    )
    matrix = to_dense_matrix(space, passages.terms)
    expected = (matrix.T * passages.text / 10) @ matrix @ space.basis[1:]
    np.testing.assert_allclose(
        _multiply_by_gram_matrix(weighted_df, space)[1:], expected, atol=1e-4
    )


@pytest.mark.parametrize("block_bytes", [250_000, 25_000])
def test_flags_copies_and_light_edits_without_false_positives(spark, block_bytes):
    def make_variant(n):
        return [
            BENCHMARK_ITEMS[n],
            BENCHMARK_ITEMS[n].upper().replace(" ", ",\n"),
            replace_random_words(
                BENCHMARK_ITEMS[n], n, len(BENCHMARK_ITEMS[n].split()) // 6
            ),
        ][n % 3]

    contaminated_rows = [
        (n, embed_in_random_text(make_variant(n), n)) for n in range(200)
    ]
    contaminated_rows += [
        (200, f"{BENCHMARK_ITEMS[7]} {random_text(1, 20_000)} {BENCHMARK_ITEMS[3]}")
    ]
    clean_rows = [
        (n, embed_in_random_text(" ".join(BENCHMARK_ITEMS[n - 300].split()[:5]), n))
        for n in range(300, 500)
    ] + edge_case_rows()
    benchmark_df = make_benchmark_df(
        spark,
        [
            *enumerate(BENCHMARK_ITEMS),
            (7, BENCHMARK_ITEMS[7]),
            (900, None),
            (901, ""),
            (902, "ba"),
        ],
    )
    report_df = report_contamination(
        make_documents_df(spark, contaminated_rows + clean_rows),
        benchmark_df,
        RetrievalConfig(block_bytes=block_bytes),
    )
    expected = (
        [(n, True, [n]) for n in range(200)]
        + [(200, True, [3, 7])]
        + [(row[0], False, []) for row in clean_rows]
    )
    assert collect_sorted_rows(
        report_df, "doc_id", "contaminated", "item_ids"
    ) == sort_rows(expected)


def test_drops_loose_paraphrase_only_if_it_includes_the_answer(cramped):
    words = random_text(1, 40).split()
    paraphrase = " ".join(words[20:] + words[:20])
    rows = [
        (1, embed_in_random_text(f"{paraphrase}? Quixotic zephyr.", 50)),
        (2, embed_in_random_text(paraphrase, 50)),
        (3, BENCHMARK_ITEMS[0]),
        *edge_case_rows(),
    ]
    benchmark_df = make_benchmark_df(
        cramped,
        [(1, random_text(1, 40), "quixotic zephyr"), (None, BENCHMARK_ITEMS[0])],
    )
    clean_df = drop_contaminated(make_documents_df(cramped, rows), benchmark_df)
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        make_documents_df(cramped, [rows[1], *edge_case_rows()])
    )


def test_flags_excerpts_regardless_of_item_length(spark):
    items = [
        random_text(6000 + n, length).split()
        for n, length in enumerate((300, 100, 3000))
    ]
    excerpts = [
        (0, items[0][100:200]),
        (1, items[1][:60]),
        *((2, items[2][97 * n : 97 * n + 32]) for n in range(20)),
    ]
    contaminated_rows = [
        (n, embed_in_random_text(" ".join(words), n))
        for n, (_, words) in enumerate(excerpts)
    ]
    # The short quote is retrieved as a candidate, and the long surrounding text shares hundreds of common words with the item.
    short_quote_row = (
        100,
        f"{random_text(100, 2500)} {' '.join(items[2][1504:1524])} {random_text(101, 2500)}",
    )
    double_match_row = (
        101,
        f"{' '.join(items[0][:64])} {random_text(102, 2000)} {replace_random_words(' '.join(items[0]), 0, 30)}",
    )
    docs = make_documents_df(
        spark, [*contaminated_rows, short_quote_row, double_match_row]
    )
    report_rows = report_contamination(
        docs, make_benchmark_df(spark, enumerate(map(" ".join, items)))
    ).collect()
    expected = {n: [item_id] for n, (item_id, _) in enumerate(excerpts)} | {
        100: [],
        101: [0],
    }
    assert {row.doc_id: row.item_ids for row in report_rows} == expected
    lcs_shares = {row.doc_id: row.lcs_share for row in report_rows}
    assert [lcs_shares[n] for n in (0, 1, 101)] == pytest.approx(
        [1 / 3, 0.6, 0.9], abs=0.04
    )


def test_empty_tables(spark):
    assert (
        report_contamination(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, BENCHMARK_ITEMS[0])]),
        ).count()
        == 0
    )
    assert collect_sorted_rows(
        report_contamination(
            make_documents_df(spark, [(1, BENCHMARK_ITEMS[0])]),
            make_benchmark_df(spark, []),
        )
    ) == [(1, False, [], 0)]
