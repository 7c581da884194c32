"""Personal data (PII) detection with fixed rules and pattern bootstrapping, using only built-in Spark functions.

Rule matches serve as seeds. The one or two words preceding a seed form a lexical pattern, such as ``call me _``.
Patterns and the identifiers that fill their slots form a bipartite graph whose two sides are scored alternately. The
resulting trusted patterns flag identifiers that no rule matches.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    get,
    inline,
    length,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    product,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from wattloom.llm.columns import bind, text_or_empty
from wattloom.llm.spans import (
    Rule,
    array_sum,
    merge_spans_by_start,
    find_matches,
    empty_spans,
    make_span,
)
from wattloom.operators.joins import salted_join
from wattloom.settings import MAX_BROADCAST_ROWS
from wattloom.workspace import stage

DISCOVERED_KIND = "context"

_WORD_PATTERN = r"\p{L}+"
_CONTEXT_CHARACTERS = 80


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(regexp_extract_all(reverse(match), lit("[0-9]"), 0), luhn_term)
    return length(_extract_digits(match)).between(14, 19) & (array_sum(terms) % 10 == 0)


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(10, 15)


# Matches are anchored to the start of a character run and use possessive quantifiers, so matching takes linear time.
BASE_RULES = (
    Rule(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Rule("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", _is_card_number),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)

# Candidates for a pattern's slot, at least six characters long: grouped digits, or a token containing a digit or an @.
_IDENTIFIER_PATTERN = (
    r"(?<![\w@.%/+-])(?:"
    r"[+(]?[0-9][\x20().0-9-]{4,}[0-9](?![\w@])"
    r"|(?=[A-Za-z_.%/+-]*+[0-9@])[\w@][\w@.%/+-]{4,}\w"
    r")"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for pattern bootstrapping.

    A pattern is trusted if at least ``min_selectivity`` of its occurrences in the corpus precede an identifier, at
    least ``min_support`` of those distinct identifiers are accepted, and their mean confidence reaches
    ``min_confidence``. An identifier is accepted if its combined confidence from trusted patterns reaches the same
    threshold. Patterns are scored at most ``iterations`` times.
    """

    iterations: int = 3
    min_support: int = 3
    min_selectivity: float = 0.5
    min_confidence: float = 0.5


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row, with spans sorted by start offset and then by rule order.

    Discovered identifiers have the kind ``context`` and never overlap a rule match. A null text is treated as empty and
    has no spans. Rows with null or duplicate IDs are preserved, and duplicate texts add no support to a pattern.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    scanned = stage(_scan_texts(texts))
    mentions = scanned.select("row", inline("mentions"))
    discovered = discover_identifiers(mentions, texts, config)
    if discovered.isEmpty():
        return scanned.select("doc_id", "spans")
    matched = salted_join(
        mentions.select("row", "start", "end", "instance"), discovered, ["instance"]
    )
    new_spans = matched.groupBy("row").agg(
        collect_list(make_span(DISCOVERED_KIND, col("start"), col("end"))).alias(
            "added"
        )
    )

    def has_no_overlap(span: Column) -> Column:
        return ~exists(
            "spans",
            lambda existing: (existing["start"] < span["end"])
            & (span["start"] < existing["end"]),
        )

    spans = merge_spans_by_start(
        [col("spans"), F.filter(coalesce("added", empty_spans()), has_no_overlap)]
    )
    return scanned.join(new_spans, "row", "left").select("doc_id", spans.alias("spans"))


def discover_identifiers(
    mentions: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return each accepted non-seed ``instance`` with its ``confidence``."""
    graph = _build_pattern_graph(mentions, texts, config)
    accepted = graph.select("instance", lit(0.0).alias("confidence")).limit(0)
    for _ in range(0 if graph.isEmpty() else config.iterations):
        trusted = _score_patterns(
            salted_join(graph, accepted, ["instance"], "left"), config
        )
        accepted = stage(
            _score_instances(
                salted_join(graph.where("NOT is_seed"), trusted, ["pattern"]), config
            )
        )
        if accepted.isEmpty():
            break
    return accepted


def _scan_texts(texts: DataFrame) -> DataFrame:
    """Extract each row's rule spans and identifier mentions. Both require a digit or an @, so skip other texts."""
    text = col("text")
    prefiltered = texts.withColumn(
        "text", when(text.rlike("[0-9@]"), text).otherwise("")
    )
    return prefiltered.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        merge_spans_by_start([rule.spans(text) for rule in BASE_RULES]).alias("spans"),
        transform(find_matches(text, _IDENTIFIER_PATTERN), _build_mention).alias(
            "mentions"
        ),
    )


def _build_mention(match: Column) -> Column:
    value = match["value"]

    def matches_rule(rule: Rule) -> Column:
        is_full_match = value.rlike(rf"\A(?:{rule.pattern})\z")
        return is_full_match & rule.check(value) if rule.check else is_full_match

    def hash_trailing_words(words: Column) -> Column:
        last = size(words) - 1
        return F.slice(
            _pattern_hashes(get(words, last - 1), get(words, last)), 1, size(words)
        )

    return struct(
        match["start"].alias("start"),
        match["end"].alias("end"),
        unhex(md5(value)).alias("instance"),
        reduce(or_, map(matches_rule, BASE_RULES)).alias("is_seed"),
        bind(
            _extract_words(right(match["before"], lit(_CONTEXT_CHARACTERS))),
            hash_trailing_words,
        ).alias("patterns"),
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _pattern_hashes(previous_word: Column, word: Column) -> Column:
    """Return the hashes of the unigram and bigram patterns ending in ``word``."""
    return array(xxhash64(word), xxhash64(previous_word, lit(0), word))


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the pattern-instance edges for patterns that meet ``min_selectivity`` and could reach ``min_support``."""
    edges = mentions.select(explode("patterns").alias("pattern"), "instance", "is_seed")
    edges = stage(
        edges.groupBy("pattern", "instance", "is_seed").agg(
            count("*").alias("mentions")
        )
    )
    candidates = edges.groupBy("pattern").agg(
        count("*").alias("instances"), F.sum("mentions").alias("filled")
    )
    candidates = stage(candidates.where(col("instances") >= config.min_support))
    if not (num_candidates := candidates.count()):
        return edges.limit(0)
    occurrences = _extract_pattern_occurrences(texts)
    if num_candidates <= MAX_BROADCAST_ROWS.of(texts.sparkSession):
        occurrences = occurrences.join(broadcast(candidates), "pattern", "semi")
    pattern_counts = occurrences.groupBy("pattern").count().join(candidates, "pattern")
    selective = pattern_counts.where(
        col("filled") >= config.min_selectivity * col("count")
    ).select("pattern")
    return stage(salted_join(edges, selective, ["pattern"]))


def _extract_pattern_occurrences(texts: DataFrame) -> DataFrame:
    """Return the unigram and bigram patterns for every word in the corpus, whether or not an identifier follows."""
    tokenized = texts.select(explode(array(_extract_words(col("text")))).alias("word"))
    shifted = tokenized.withColumn("previous", array_prepend("word", ""))
    bigrams = shifted.select(inline(arrays_zip("previous", "word"))).dropna()
    return bigrams.select(
        explode(_pattern_hashes(col("previous"), col("word"))).alias("pattern")
    )


def _score_patterns(edges: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the trusted patterns, scored by mean instance confidence smoothed with one negative pseudo-count."""
    confidence = when(col("is_seed"), 1.0).otherwise(col("confidence"))
    scored = edges.groupBy("pattern").agg(
        count(confidence).alias("support"),
        F.round(F.sum(confidence) / (count("*") + 1), 9).alias("confidence"),
    )
    return scored.where(
        (col("support") >= config.min_support)
        & (col("confidence") >= config.min_confidence)
    )


def _score_instances(edges: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the accepted instances, scored by the noisy-OR of their trusted patterns' confidences."""
    confidence = F.round(1 - product(1 - col("confidence")), 9)
    scored = edges.groupBy("instance").agg(confidence.alias("confidence"))
    return scored.where(col("confidence") >= config.min_confidence)
