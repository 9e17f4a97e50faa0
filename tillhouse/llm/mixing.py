"""Mix sources to target weights with Pareto order sampling, using only built-in DataFrame functions.

If a source's target is 1.4 times its size, every document gets one guaranteed copy. The remaining 0.4
is sampled without replacement, with a higher inclusion probability for preferred documents.
Documents are ranked by random odds divided by inclusion odds, and a predetermined number of them
is selected. Sampling is stratified by document length, so that a fixed document count also gives
a nearly fixed word count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted
from tillhouse.llm.tables import join_to_texts, null_safe_key, null_to_empty, stored
from tillhouse.operators.joins import spread_join
from tillhouse.operators.ordering import ascending, with_position
from tillhouse.runtime import repartition_small_input, get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CLASSES_PER_DOUBLING = 2

_MIN_RANK_BINS = 64
_STRATUM_COLUMNS = ["source_key", "length_class"]

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(default)))

    return assign_weights


def weights_round_robin(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted in code-point order with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        index = ((F.col("position") - 1) % len(weights)).cast("int")
        return with_position(sources, ascending("source")).withColumn(
            "weight", F.lit(list(weights))[index]
        )

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_copies: int = 2,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``inclusion`` and ``copies`` for each row.

    Sizes and targets are word counts. A total of ``budget`` times the corpus size is allocated to the
    sources by weight. Each is capped at ``max_copies`` times its own size, and the excess is redistributed.
    ``preference`` ranges from 0 to 1 and defaults to the fraction of distinct words in ``text``.

    A null ``source`` is treated as a separate source. Null, empty and blank texts have size 0 and no copies.
    Long texts are never truncated. Every row counts as a document, even if it is a duplicate or has no id.
    Random draws depend only on id and seed, and ties go to the smaller id. Empty input returns no rows.
    """
    doc_sizes = stored(_with_word_counts(docs, preference), "sizes")
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"),
        F.try_divide(F.sum(F.col("size") * F.col("preference")), F.sum("size")).alias(
            "mean_preference"
        ),
    )
    targets = _with_targets(
        stored(weighting(stored(sources, "sources")), "weights"), budget, max_copies
    )
    candidates = spread_join(
        doc_sizes.drop("source"), targets, "source_key", right_is_unique=True
    )
    candidates = stored(_with_pareto_rank(candidates, max_copies, seed), "ranks")
    copies = F.when(
        F.col("size") > 0, F.col("certain") + F.col("drawn").cast("int")
    ).otherwise(0)
    return _with_sample_flag(candidates).select(
        "doc_id", "size", "source_size", "target", "inclusion", copies.alias("copies")
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row of ``docs`` once per copy of its id, numbered from 1 in ``copy``.

    An existing ``copy`` column is replaced, and rows with a null id are dropped.
    """
    copy_counts = (
        mix.where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copy"))
    )
    docs = docs.drop("copy")
    sampled_docs = join_to_texts(docs, stored(copy_counts, "copies"), "doc_id", "inner")
    return sampled_docs.select(
        *map(quoted, docs.columns),
        F.explode(F.sequence(F.lit(1), "copy")).alias("copy"),
    )


def _with_word_counts(docs: DataFrame, preference: Column | None) -> DataFrame:
    preference_cols = [] if preference is None else [preference.alias("preference")]
    df = repartition_small_input(
        docs.select("doc_id", "source", null_to_empty("text"), *preference_cols)
    )
    df = df.withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
    distinct_word_ratio = F.try_divide(
        F.size(F.array_distinct("words")), F.size("words")
    )
    raw_preference = F.col("preference") if preference_cols else distinct_word_ratio
    return df.select(
        "doc_id",
        "source",
        null_safe_key("source").alias("source_key"),
        F.size("words").cast("bigint").alias("size"),
        F.least(F.greatest(raw_preference, F.lit(0.0)), F.lit(1.0)).alias("preference"),
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            target = F.least(cap, weight * level).alias("target")
            return sources.select(
                "source_key", "source_size", "mean_preference", target
            )
        level = next_level


def _with_pareto_rank(df: DataFrame, max_copies: int, seed: int) -> DataFrame:
    rate = F.least(F.try_divide("target", "source_size"), F.lit(float(max_copies)))
    fraction = rate % 1
    # Centring on the size-weighted mean preserves the expected word count and keeps probabilities in [0, 1].
    deviation = F.col("preference") - F.coalesce("mean_preference", F.lit(0.0))
    inclusion = F.when(
        F.col("size") > 0, fraction + F.least(fraction, 1 - fraction) * deviation
    ).otherwise(0.0)
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2**52
    # Store the odds ratio q as q / (1 + q), which preserves the ordering and avoids infinities.
    odds_for = uniform * (1 - F.col("inclusion"))
    odds_against = (1 - uniform) * F.col("inclusion")
    return df.withColumn("inclusion", inclusion).select(
        "doc_id",
        "size",
        "source_key",
        "source_size",
        "target",
        "inclusion",
        F.floor(rate).cast("int").alias("certain"),
        F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING).alias("length_class"),
        (odds_for / (odds_for + odds_against)).alias("pareto_rank"),
    )


def _compute_sample_sizes(bin_stats: DataFrame) -> DataFrame:
    """Compute each stratum's ``sample_size`` by rounding its expected number of draws.

    Length classes are processed from longest to shortest, carrying the rounding error (in words)
    forward to the next class. A source has at most two classes per doubling of length.
    """
    strata = bin_stats.groupBy(*_STRATUM_COLUMNS).agg(
        F.sum("rows").alias("rows"),
        F.sum("words").alias("words"),
        F.try_divide(F.sum("words"), F.sum("draws")).alias("mean_size"),
    )
    stratum_stats = F.struct("length_class", "rows", "words", "mean_size")
    sources = (
        strata.where("words > 0")
        .groupBy("source_key")
        .agg(F.sort_array(F.collect_list(stratum_stats), asc=False).alias("strata"))
    )

    def round_with_carry(acc: Column, stratum: Column) -> Column:
        target_words = acc["owed"] + stratum["words"]
        sample_size = F.greatest(
            F.least(F.round(target_words / stratum["mean_size"]), stratum["rows"]),
            F.lit(0),
        )
        entry = F.struct(
            stratum["length_class"].alias("length_class"),
            sample_size.alias("sample_size"),
        )
        return F.struct(
            (target_words - sample_size * stratum["mean_size"]).alias("owed"),
            F.array_append(acc["sizes"], entry).alias("sizes"),
        )

    empty_sizes = F.array().cast(
        "array<struct<length_class: bigint, sample_size: double>>"
    )
    initial_state = F.struct(F.lit(0.0).alias("owed"), empty_sizes.alias("sizes"))
    return sources.select(
        "source_key",
        F.inline(F.aggregate("strata", initial_state, round_with_carry)["sizes"]),
    )


def _with_sample_flag(df: DataFrame) -> DataFrame:
    """Flag the lowest ranks in each stratum as ``drawn``, sorting only the rank bin that contains the cutoff.

    That bin is near the middle, where ranks are sparse. The outermost bins can hold most of a source.
    """
    bin_count = max(_MIN_RANK_BINS, get_shuffle_partitions(df.sparkSession))
    binned = df.withColumn("bin", F.floor(F.col("pareto_rank") * bin_count))
    keys = [*_STRATUM_COLUMNS, "bin"]
    bin_stats = binned.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        # Decimal sums are independent of row order, so rounding is deterministic across runs.
        F.sum(F.col("inclusion").cast("decimal(24,9)")).alias("draws"),
        F.sum((F.col("inclusion") * F.col("size")).cast("decimal(24,9)")).alias(
            "words"
        ),
    )
    bin_stats = stored(bin_stats, "rank-bins")
    rows_before = F.sum("rows").over(
        Window.partitionBy(*_STRATUM_COLUMNS).orderBy("bin")
    ) - F.col("rows")
    join_key = F.struct(*keys).alias("cell")
    quotas = bin_stats.join(
        _compute_sample_sizes(bin_stats), _STRATUM_COLUMNS, "left"
    ).select(
        join_key,
        "rows",
        (F.coalesce("sample_size", F.lit(0)) - rows_before).alias("openings"),
    )
    joined = spread_join(
        binned.select("*", join_key),
        stored(quotas, "openings"),
        "cell",
        right_is_unique=True,
    )
    is_eligible = (F.col("inclusion") > 0) & (F.col("openings") > 0)
    in_cutoff_bin = is_eligible & (F.col("openings") < F.col("rows"))
    rank_in_bin = F.row_number().over(
        Window.partitionBy("cell").orderBy("pareto_rank", "doc_id", "size")
    )
    cutoff_rows = joined.where(in_cutoff_bin).withColumn(
        "drawn", rank_in_bin <= F.col("openings")
    )
    return cutoff_rows.unionByName(
        joined.where(~in_cutoff_bin).withColumn("drawn", is_eligible)
    )
