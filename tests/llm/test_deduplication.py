"""Tests for exact and line-level deduplication, using hand-computed cases and reference SQL."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import length, xxhash64

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted_rows,
    make_documents_table,
)
from wattloom.llm.boilerplate import extract_host, remove_boilerplate, strip_boilerplate
from wattloom.llm.chunk_dedup import content_defined_chunks, find_copies
from wattloom.llm.jobs import boilerplate_free_texts, exact_copies
from wattloom.llm.near_duplicates import drop_near_duplicates
from wattloom.statements import build_statement
from wattloom.workspace import stage


@pytest.mark.parametrize("job", [exact_copies, boilerplate_free_texts])
def test_job_matches_reference_sql(spark, sample, job):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        assert_same_rows(
            job(spark, sample),
            connection.sql(build_statement(job.__name__)).to_arrow_table(),
        )


def test_chunks_reconstruct_text_and_are_stable_under_insertion(spark):
    rows = [
        (1, random_text(1, 3000)),
        (2, "new start " + random_text(1, 3000)),
        *edge_case_rows(),
    ]
    chunked_rows = (
        make_documents_df(spark, rows)
        .select("doc_id", "text", content_defined_chunks("text", 128).alias("chunks"))
        .collect()
    )
    for _, text, chunks in chunked_rows:
        assert b"".join(chunks) == (text or "").encode()
        assert all(32 <= len(chunk) <= 1024 for chunk in chunks[:-1])
    chunks_by_id = {row.doc_id: set(map(bytes, row.chunks)) for row in chunked_rows}
    assert len(chunks_by_id[1]) > 50 and len(chunks_by_id[1] - chunks_by_id[2]) <= 2


@pytest.mark.parametrize("digest", [xxhash64, length], ids=["strong", "colliding"])
def test_exact_dedup_groups_only_identical_texts_and_keeps_one_per_group(
    cramped, digest
):
    texts = (
        [random_text(1, 900)] * 150
        + [random_text(1, 900) + suffix for suffix in "xxy"]
        + ["ab", "ba", "ab ", "Ab", "é", "é"]
    )
    rows = [
        (doc_id, text or "")
        for doc_id, text, *_ in [*enumerate(texts), *edge_case_rows()]
    ]
    text_counts = Counter(text for _, text in rows)
    canonical_ids = {
        text: max(
            (n for n, row_text in rows if row_text == text and n is not None),
            default=None,
        )
        for text in text_counts
    }
    actual = (
        find_copies(
            make_documents_df(cramped, [*enumerate(texts), *edge_case_rows()]),
            digest=digest,
        )
        .drop("recipe")
        .collect()
    )
    assert sort_rows(row[:3] for row in actual) == sort_rows(
        (n, canonical_ids[text], text_counts[text]) for n, text in rows
    )
    assert Counter(row.doc_id for row in actual if row.kept) == Counter(
        canonical_ids.values()
    )


def test_strips_line_only_from_sites_where_it_exceeds_max_ratio(spark):
    shop_pages = [
        "menu\none\n\nhalf\nmenu",
        " menu\r\ntwo\n\nhalf",
        "menu\n\nthree\nthree\nthree",
        "four",
    ]
    blog_pages = ["menu\nfive", "six", "seven", None]
    rows = [
        (n, text, None, site)
        for site, texts in (("shop", shop_pages), (None, blog_pages))
        for n, text in enumerate(texts)
    ]
    result_df = strip_boilerplate(
        make_documents_df(spark, rows), max_ratio=0.5, min_pages=2
    )
    stripped_rows = [
        (0, "one\n\nhalf", 5, 2),
        (1, "two\n\nhalf", 4, 1),
        (2, "\nthree\nthree\nthree", 5, 1),
    ]
    unchanged_rows = [
        (3, "four", 1, 0),
        (0, "menu\nfive", 2, 0),
        (1, "six", 1, 0),
        (2, "seven", 1, 0),
        (3, None, 0, 0),
    ]
    assert collect_sorted_rows(result_df) == sort_rows(stripped_rows + unchanged_rows)


def test_groups_by_host_and_drops_boilerplate_only_pages(cramped):
    pages = [
        (n, f"Log in\n{random_text(n, 5)}", None, f"https://Example.org/{n}")
        for n in range(400)
    ]
    other_rows = [
        (500, "Log in\n", None, "http://example.org"),
        (501, "Log in", None, "https://example.net"),
        *edge_case_rows(),
    ]
    docs = make_documents_df(cramped, pages + other_rows)
    cleaned_df = remove_boilerplate(docs, extract_host("source"))
    assert cleaned_df.dtypes == docs.dtypes
    expected = [(n, random_text(n, 5)) for n in range(400)] + [
        row[:2] for row in other_rows[1:]
    ]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == sort_rows(expected)


def test_strips_only_boilerplate_from_pages_with_many_lines(spark):
    shared_lines = "\n".join(f"entry {number}" for number in range(100_000))
    bodies = [random_text(n, 250_000) for n in range(3)]
    result_df = strip_boilerplate(
        make_documents_df(
            spark, [(n, f"{shared_lines}\n{bodies[n]}\nentry 7") for n in range(3)]
        )
    )
    assert collect_sorted_rows(result_df) == [
        (n, bodies[n], 100_002, 100_001) for n in range(3)
    ]


def test_preserves_near_duplicates_with_many_lines(spark):
    shared_lines = "\n".join(f"entry {number}" for number in range(100_000))
    rows = [(n, f"{shared_lines}\nown {n}\nentry 7") for n in range(3)]
    actual = collect_sorted_rows(strip_boilerplate(make_documents_df(spark, rows)))
    assert [row[2:] for row in actual] == [(100_002, 0)] * 3
    assert [row[:2] for row in actual] == rows


def test_large_duplicate_clusters_keep_body_text_and_deduplicate_to_one_document(spark):
    duplicate_text = f"{random_text(100, 30)}\n{random_text(101)}"
    paragraphs = [random_text(200 + i, 100) for i in range(3)]
    near_duplicates = [
        "\n".join(
            replace_random_words(line, 3 * n + i, int(i != n % 3))
            for i, line in enumerate(paragraphs)
        )
        for n in range(30)
    ]
    bodies = (
        [duplicate_text] * 30 + near_duplicates + [random_text(n) for n in range(30)]
    )
    cleaned_df = stage(
        remove_boilerplate(
            make_documents_df(
                spark, [(n, f"Log in\n{body}") for n, body in enumerate(bodies)]
            )
        )
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == sort_rows(
        enumerate(bodies)
    )
    deduplicated_df = drop_near_duplicates(cleaned_df, width=5, threshold=0.8)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        (n,) for n in [0, 30, *range(60, 90)]
    )


def test_preserves_quoted_duplicates_but_strips_template_from_short_pages(spark):
    quote = random_text(300, 30)
    template = random_text(301, 40)
    duplicate_text = f"{quote}\n{random_text(302)}"
    unique_texts = [random_text(n) for n in range(200)]
    short_texts = [random_text(n, 25) for n in range(10)] + ["brief"]
    cases_by_site = {
        "partly": [(duplicate_text, duplicate_text)] * 20
        + [
            (f"{quote}\n" * (n < 3) + text, text) for n, text in enumerate(unique_texts)
        ],
        "wholly": [(duplicate_text, duplicate_text)] * 20
        + [(f"{duplicate_text}\n{text}", text) for text in unique_texts[:3]],
        "short": [(f"{template}\n{text}", text) for text in short_texts],
    }
    cases = list(
        enumerate(
            (site, *case) for site, pages in cases_by_site.items() for case in pages
        )
    )
    rows = [(n, text, None, site) for n, (site, text, _) in cases]
    result_df = stage(strip_boilerplate(make_documents_df(spark, rows)))
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(
        (n, expected) for n, (*_, expected) in cases
    )
    with duckdb.connect() as connection:
        connection.register("documents", make_documents_table(rows))
        assert_same_rows(
            result_df,
            connection.sql(build_statement("boilerplate_free_texts")).to_arrow_table(),
        )


@pytest.mark.parametrize("operator", [find_copies, strip_boilerplate])
def test_empty_table(spark, operator):
    assert operator(make_documents_df(spark, [])).count() == 0
