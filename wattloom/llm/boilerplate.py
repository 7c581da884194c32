"""Line deduplication by site-relative frequency.

A line is boilerplate on a site if it appears in too large a fraction of that site's pages. The same line may be content
on another site. Frequently duplicated documents also count as content and are left to document-level deduplication.
Only line hashes are aggregated, so page text is shuffled just once, to join it with the line positions to drop.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    array_union,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    left,
    length,
    lit,
    lower,
    posexplode,
    right,
    size,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from wattloom.llm.columns import bind
from wattloom.operators.columns import quoted
from wattloom.operators.joins import join_lookup, salted_join
from wattloom.workspace import stage

_WHITESPACE_CHARS = " \t\r\x0b\x0c"
_PAGE_KEYS = ["site", "id_hash", "text_hash"]

# Length of the prefix and suffix used to match edited variants of a line.
_AFFIX_CHARS = 32

# A page is a duplicate if lines with a prefix or suffix frequent on its site exceed this fraction of its characters.
_DUPLICATE_PAGE_RATIO = 0.75


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it cannot be parsed."""
    return lower(try_parse_url(url, lit("HOST")))


def strip_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``text`` without boilerplate lines, the original ``n_lines`` and ``n_removed`` for each row.

    A line is frequent on a site if it appears in strictly more than ``max_ratio`` of the site's pages and in at least
    ``min_pages`` pages. A page consisting mostly of frequent lines and their edited variants is a duplicate. A frequent
    line is removed if it appears in at least ``min_pages`` distinct non-duplicate texts. If at least half of a line's
    pages are duplicates, it is removed from those duplicates only if it exceeds the ratio without counting them, and
    a duplicate is left unchanged if this would remove more than half of its characters.

    Lines are split on line feeds and trimmed before comparison. Blank lines are kept. Every row counts as a page,
    including repeated rows, and rows with a null site are grouped as one site. Null text stays null and has zero lines.
    """
    line_count = coalesce(array_size(_split_lines(col("page.text"))), lit(0)).cast(
        "long"
    )
    return _with_retained_lines(
        docs, site, max_ratio, min_pages, ["doc_id", "text"]
    ).select(
        "page.doc_id",
        array_join("kept", "\n").alias("text"),
        line_count.alias("n_lines"),
        (line_count - coalesce(array_size("kept"), lit(0))).alias("n_removed"),
    )


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
) -> DataFrame:
    """Clean each document's text as in ``strip_boilerplate`` and drop documents that contain only boilerplate."""
    pages = _with_retained_lines(docs, site, max_ratio, min_pages, docs.columns).where(
        "is_emptied IS NOT TRUE"
    )
    return pages.select(
        col("page").withField("text", array_join("kept", "\n")).alias("page")
    ).select("page.*")


def _with_retained_lines(
    docs: DataFrame, site: Column | str, max_ratio: float, min_pages: int, columns: list
) -> DataFrame:
    """Pack ``columns`` into a ``page`` struct and add the retained lines (``kept``) and the ``is_emptied`` flag."""
    key_hashes = (
        xxhash64(value).alias(name)
        for name, value in zip(_PAGE_KEYS, (site, "doc_id", "text"))
    )
    pages = docs.select(struct(*map(quoted, columns)).alias("page"), *key_hashes)
    lines = _split_lines(col("page.text"))
    dropped_lines = _find_dropped_lines(
        stage(
            pages.select(*_PAGE_KEYS, transform(lines, _line_signature).alias("lines"))
        ),
        max_ratio,
        min_pages,
    )

    def filter_lines(lines: Column) -> Column:
        retained_positions = array_except(
            transform(lines, lambda _, position: position), coalesce("dropped", array())
        )
        return transform(retained_positions, lambda position: lines[position])

    return pages.join(dropped_lines.hint("merge"), _PAGE_KEYS, "left").withColumn(
        "kept", bind(lines, filter_lines)
    )


def _find_dropped_lines(
    signatures: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``dropped`` line positions for each page with boilerplate, and whether only blank lines remain."""
    frequent_hashes = stage(_find_frequent_hashes(signatures, max_ratio, min_pages))
    occurrences = _explode_line_occurrences(signatures)
    duplicate_pages = stage(_find_duplicate_pages(occurrences, frequent_hashes)).hint(
        "merge"
    )
    boilerplate = _find_boilerplate_lines(
        signatures, frequent_hashes, duplicate_pages, max_ratio, min_pages
    )
    is_duplicate_content = col("is_copy").isNotNull() & col("is_mostly_in_copies")
    dropped_positions = collect_set("place")
    drops_most_content = _page_char_fraction(is_duplicate_content) > 0.5
    return (
        join_lookup(occurrences.drop("ends"), boilerplate, ["site", "hash"], "inner")
        .join(duplicate_pages, _PAGE_KEYS, "left")
        .where(~is_duplicate_content | col("is_common_elsewhere"))
        .groupBy(*_PAGE_KEYS)
        .agg(
            dropped_positions.alias("dropped"),
            F.max("filled").alias("filled"),
            drops_most_content.alias("loses_body"),
        )
        .where(~col("loses_body"))
        .select(
            *_PAGE_KEYS,
            "dropped",
            (size("dropped") == col("filled")).alias("is_emptied")
        )
    )


def _find_frequent_hashes(
    signatures: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``hash`` of each frequent line, prefix and suffix per site, with the page count ``site_pages``."""
    lines = array_compact("lines")
    hashes = array_union(lines["hash"], flatten(lines["ends"]))
    page_hashes = signatures.select("site", explode(hashes).alias("hash"))
    hash_counts = (
        page_hashes.groupBy("site", "hash")
        .agg(count("*").alias("pages"))
        .where(col("pages") >= min_pages)
    )
    site_totals = signatures.groupBy("site").agg(count("*").alias("site_pages"))
    frequencies = salted_join(stage(hash_counts), site_totals, ["site"])
    return frequencies.where(col("pages") / col("site_pages") > max_ratio).drop("pages")


def _explode_line_occurrences(signatures: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its position and its page's non-blank line and character counts."""
    lines = array_compact("lines")
    with_counts = signatures.withColumns(
        {"filled": size(lines), "page_chars": _total_chars(lines)}
    )
    exploded = with_counts.select(
        *_PAGE_KEYS, "filled", "page_chars", posexplode("lines").alias("place", "line")
    )
    return exploded.where(col("line").isNotNull()).select(
        *_PAGE_KEYS, "filled", "page_chars", "place", "line.*"
    )


def _find_duplicate_pages(
    occurrences: DataFrame, frequent_hashes: DataFrame
) -> DataFrame:
    """Return the pages that have little unique content, flagged with ``is_copy``."""
    affix_hashes = occurrences.withColumn("hash", explode("ends")).drop(
        "ends", "filled"
    )
    grouped_by_page = join_lookup(
        affix_hashes, frequent_hashes, ["site", "hash"], "inner"
    ).groupBy(*_PAGE_KEYS)
    return grouped_by_page.agg(
        (_page_char_fraction(lit(True)) > _DUPLICATE_PAGE_RATIO).alias("is_copy")
    ).where("is_copy")


def _find_boilerplate_lines(
    signatures: DataFrame,
    frequent_hashes: DataFrame,
    duplicate_pages: DataFrame,
    max_ratio: float,
    min_pages: int,
) -> DataFrame:
    """Return frequent lines in enough distinct non-duplicate texts, flagging whether duplicates drive their counts."""
    page_hashes = signatures.select(
        *_PAGE_KEYS, explode(array_distinct(array_compact("lines.hash"))).alias("hash")
    )
    matches = join_lookup(page_hashes, frequent_hashes, ["site", "hash"], "inner").join(
        duplicate_pages, _PAGE_KEYS, "left"
    )
    non_duplicate_hash = when(col("is_copy").isNull(), col("text_hash"))
    line_stats = matches.groupBy("site", "hash").agg(
        count_distinct(non_duplicate_hash).alias("texts"),
        (count("is_copy") >= count(non_duplicate_hash)).alias("is_mostly_in_copies"),
        (count(non_duplicate_hash) / F.max("site_pages") > max_ratio).alias(
            "is_common_elsewhere"
        ),
    )
    return line_stats.where(col("texts") >= min_pages).drop("texts")


def _page_char_fraction(condition: Column) -> Column:
    """Aggregate the fraction of a page's characters in lines matching ``condition``, counting repeated rows once."""
    return _total_chars(collect_set(when(condition, struct("place", "chars")))) / F.max(
        "page_chars"
    )


def _total_chars(lines: Column) -> Column:
    return aggregate(lines, lit(0), lambda acc, line: acc + line["chars"])


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _line_signature(line: Column) -> Column:
    """Return a trimmed line's ``hash``, prefix and suffix hashes (``ends``) and length (``chars``); null if blank."""

    def build_signature(trimmed: Column) -> Column:
        affix_hashes = array(
            *(
                xxhash64(lit("end"), affix_fn(trimmed, lit(_AFFIX_CHARS)))
                for affix_fn in (left, right)
            )
        )
        fields = (
            xxhash64(trimmed).alias("hash"),
            affix_hashes.alias("ends"),
            length(trimmed).alias("chars"),
        )
        return when(trimmed != "", struct(*fields))

    return bind(btrim(line, lit(_WHITESPACE_CHARS)), build_signature)
