"""Detect personal data (PII) by bootstrapping from validated seeds, using only built-in DataFrame functions.

Seeds are email addresses, IP addresses, card numbers and phone numbers that pass validation.
A mention's lexical patterns are the one or two words before or after it. Patterns and identifiers form
a bipartite graph over which confidence propagates from the seeds: a pattern is scored by the identifiers
it occurs with, and an identifier by its highest-scoring pattern. Identifiers of unknown format are
reported where they occur next to a trusted pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.tables import row_key, stored, select_texts
from tillhouse.operators.joins import spread_join

# Seed regexes, in reporting order. The possessive quantifiers and leading assertions do not change the
# matches, but keep matching time linear and avoid stack overflows on very long character runs.
SEED_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

DISCOVERED_KIND = "identifier"

# Candidate identifiers: six or more characters, including a digit or an at sign.
CANDIDATE_REGEX = r"(?<![\w.%+@/-])(?=[A-Za-z_.%+/-]*+[0-9@])[\w.%+@/-]{5,}[A-Za-z0-9]"

_REGEXES_BY_KIND = {**SEED_REGEXES, DISCOVERED_KIND: CANDIDATE_REGEX}
_WORD_REGEX = r"[\p{L}\p{N}]+"
_CONTEXT_CHARS = 80

# Number of phrase hash slots. Bounds the size of the broadcast filter that skips irrelevant phrases.
_HASH_FILTER_SLOTS = 1 << 22


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for propagating confidence from the seeds.

    A pattern is trusted if it occurs next to at least ``min_support`` known identifiers and the mean
    confidence of all its identifiers is at least ``min_confidence``. It must also be selective: at least
    ``min_selectivity`` of its phrase's occurrences in the corpus must be next to an identifier. Confidence
    is multiplied by ``decay`` in each of at most ``iterations`` steps, to limit semantic drift.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.5
    min_selectivity: float = 0.2
    decay: float = 0.95


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of ``kind``, ``start``, ``end`` and ``confidence``.

    Offsets are zero-based code-point positions in the full ``text``, with an exclusive end. Spans are
    sorted by start, then kind. Seeds of different kinds may overlap; a discovered identifier never overlaps
    a seed. Null and empty texts get an empty array. Duplicate rows and rows with a null id are handled like
    any other, and each distinct identifier counts once towards a pattern's support. Empty input
    returns no rows.
    """
    texts = select_texts(docs).withColumn("row", row_key())
    mentions = stored(_extract_mentions(texts), "mentions")
    occurrences = mentions.select("*", F.inline("patterns")).where(
        F.col("phrase").isNotNull()
    )
    occurrences = occurrences.withColumn("pattern", F.concat("side", "phrase")).drop(
        "patterns"
    )
    trusted_patterns = _find_trusted_patterns(
        _build_pattern_graph(texts, occurrences, bootstrap), bootstrap
    )

    span_keys = ["row", "start", "kind_no", "kind", "end"]
    trusted_matches = spread_join(
        occurrences.where("NOT is_seed"),
        trusted_patterns,
        "pattern",
        right_is_unique=True,
    )
    discovered = trusted_matches.groupBy(*span_keys).agg(
        F.max("confidence").alias("confidence")
    )
    seeds = mentions.where("is_seed").select(*span_keys, F.lit(1.0).alias("confidence"))
    span = F.struct("kind", "start", "end", "confidence").alias("span")
    spans = F.sort_array(F.collect_list(F.struct("start", "kind_no", span)))["span"]
    spans_by_row = (
        seeds.unionByName(discovered).groupBy("row").agg(spans.alias("spans"))
    )
    doc_spans = texts.select("doc_id", "row").join(spans_by_row, "row", "left")
    return doc_spans.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_REGEX), 0)


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract valid seeds and the candidates that do not overlap them, along with their context patterns."""
    valid_matches = _find_regex_matches(texts).where(
        _is_valid(F.col("kind"), F.col("value"))
    )
    valid_matches = valid_matches.withColumn(
        "is_seed", F.col("kind") != DISCOVERED_KIND
    )
    text_window = Window.partitionBy("row")
    max_seed_end = F.max(F.when(F.col("is_seed"), F.col("end"))).over(
        text_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(F.col("is_seed"), F.col("start"))).over(
        text_window.orderBy(F.desc("start"))
    )
    overlaps = (max_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    mentions = valid_matches.withColumn("overlaps", overlaps).where(
        "is_seed OR overlaps IS NOT TRUE"
    )
    mentions = mentions.withColumns(
        {
            "before": F.reverse(_extract_words(F.col("before"))),
            "after": _extract_words(F.col("after")),
        }
    )

    def build_pattern(side: str, *positions: int) -> Column:
        words = [F.get(side, position) for position in positions]
        phrase = F.when(F.size(side) >= len(positions), F.concat_ws(" ", *words))
        return F.struct(F.lit(f"{side}:").alias("side"), phrase.alias("phrase"))

    patterns = (
        build_pattern("before", 0),
        build_pattern("before", 1, 0),
        build_pattern("after", 0),
        build_pattern("after", 0, 1),
    )
    return mentions.select(
        *("row", "kind", "kind_no", "start", "end", "is_seed"),
        F.xxhash64(F.lower("value")).alias("instance"),
        F.array(*patterns).alias("patterns"),
    )


def _find_regex_matches(texts: DataFrame) -> DataFrame:
    """Find the leftmost matches of each regex. Offsets are running sums of the gap and match lengths."""

    def split_on_matches(kind: str, regex: str) -> Column:
        values = F.regexp_extract_all("text", F.lit(regex), 0).alias("values")
        parts = F.struct(
            F.lit(kind).alias("kind"), values, F.split("text", regex).alias("gaps")
        )
        return F.when(F.col("text").rlike(regex), parts)

    # Prefilter the texts: every regex requires a digit or an at sign.
    splits = texts.where(F.col("text").rlike("[0-9@]")).select(
        "row",
        F.posexplode(
            F.array(*(split_on_matches(*item) for item in _REGEXES_BY_KIND.items()))
        ).alias("kind_no", "cut"),
    )
    splits = splits.where(F.col("cut").isNotNull()).select("row", "kind_no", "cut.*")
    with_context = F.arrays_zip(
        F.col("values").alias("value"),
        F.slice("gaps", 1, F.size("values")).alias("before"),
        F.slice("gaps", 2, F.size("values")).alias("after"),
    )
    matches = splits.select(
        "row", "kind_no", "kind", F.posexplode(with_context).alias("place", "match")
    ).select(
        *("row", "kind_no", "kind", "place", "match.value"),
        (F.length("match.before") + F.length("match.value")).alias("advance"),
        F.right("match.before", F.lit(_CONTEXT_CHARS)).alias("before"),
        F.left("match.after", F.lit(_CONTEXT_CHARS)).alias("after"),
    )
    end = F.sum("advance").over(Window.partitionBy("row", "kind_no").orderBy("place"))
    with_offsets = matches.repartition("row").distinct().withColumn("end", end)
    return with_offsets.withColumn("start", F.col("end") - F.length("value"))


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(
            kind == "ip",
            F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255),
        )
        .when(
            kind == "card",
            F.when(F.length(digits).between(14, 19), _passes_luhn(digits)),
        )
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("."), 0)
    terms = F.transform(
        reversed_digits, lambda digit, index: digit.cast("int") * (index % 2 + 1)
    )
    checksum = F.aggregate(
        terms,
        F.lit(0),
        lambda acc, term: acc + F.when(term > 9, term - 9).otherwise(term),
    )
    return checksum % 10 == 0


def _build_pattern_graph(
    texts: DataFrame, occurrences: DataFrame, bootstrap: BootstrapSettings
) -> DataFrame:
    """Build the pattern-identifier edges for patterns that meet the support and selectivity thresholds."""
    edges = occurrences.groupBy("pattern", "phrase", "instance").agg(
        F.bool_or("is_seed").alias("is_seed"), F.count("*").alias("sightings")
    )
    edges = stored(edges, "pattern-edges")
    pattern_stats = edges.groupBy("pattern", "phrase").agg(
        F.count("*").alias("instances"), F.sum("sightings").alias("sightings")
    )
    frequent_patterns = stored(
        pattern_stats.where(F.col("instances") >= bootstrap.min_support), "patterns"
    )
    counts = frequent_patterns.join(
        _count_phrases(texts, frequent_patterns.select("phrase")), "phrase"
    )
    selective_patterns = counts.where(
        F.col("sightings") >= F.col("count") * bootstrap.min_selectivity
    ).select("pattern")
    graph = spread_join(
        edges,
        stored(selective_patterns, "cues"),
        "pattern",
        "left_semi",
        right_is_unique=True,
    )
    return stored(graph.select("pattern", "instance", "is_seed"), "pattern-graph")


def _count_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count the given unigrams and bigrams across all texts. Hash collisions may add a few other phrases."""
    words = texts.select(_extract_words(F.col("text")).alias("word"))
    adjacent_words = F.arrays_zip(
        "word", F.slice("word", 2, F.size("word")).alias("next_word")
    )
    pairs = words.select(F.inline_outer(adjacent_words))
    bigram = F.concat("word", F.lit(" "), "next_word")
    occurrences = pairs.select(F.explode(F.array("word", bigram)).alias("phrase"))
    slot = F.pmod(F.xxhash64("phrase"), F.lit(_HASH_FILTER_SLOTS)).alias("slot")
    hash_filter = F.broadcast(phrases.select(slot).distinct())
    return (
        occurrences.select("phrase", slot)
        .join(hash_filter, "slot", "left_semi")
        .groupBy("phrase")
        .count()
    )


def _find_trusted_patterns(graph: DataFrame, bootstrap: BootstrapSettings) -> DataFrame:
    """Alternately score patterns and identifiers until the trusted pattern count converges or iterations run out."""
    known_instances = seeds = graph.where("is_seed").select(
        "instance", F.lit(1.0).alias("confidence")
    )
    trusted_patterns = graph.select("pattern", F.lit(1.0).alias("confidence")).limit(0)
    count = 0
    for _ in range(bootstrap.iterations):
        instances = stored(
            known_instances.groupBy("instance").agg(
                F.max("confidence").alias("confidence")
            ),
            "instances",
        )
        scored_edges = spread_join(
            graph, instances, "instance", "left", right_is_unique=True
        )
        # Smooth the mean with one extra unknown identifier, so that low-support patterns score lower.
        confidence = F.round(F.sum("confidence") / (F.count("*") + 1), 9)
        pattern_scores = scored_edges.groupBy("pattern").agg(
            F.count("confidence").alias("support"), confidence.alias("confidence")
        )
        is_trusted = (F.col("support") >= bootstrap.min_support) & (
            F.col("confidence") >= bootstrap.min_confidence
        )
        trusted_patterns = stored(
            pattern_scores.where(is_trusted).drop("support"), "trusted-patterns"
        )
        count, previous_count = trusted_patterns.count(), count
        if count == previous_count:
            break
        trusted_edges = spread_join(
            graph, trusted_patterns, "pattern", right_is_unique=True
        )
        known_instances = seeds.union(
            trusted_edges.select("instance", F.col("confidence") * bootstrap.decay)
        )
    return trusted_patterns
