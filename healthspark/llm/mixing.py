"""Mix sources to target weights using weighted sampling without replacement.

Each source first contributes as many full epochs as fit in its target. The remainder is sampled
following Efraimidis and Spirakis ("Weighted random sampling with a reservoir", 2006): each document
gets an exponential key divided by its quality weight, and the smallest keys are selected until the
budget is reached.

Only sizes and sampling keys are sorted, using range partitions that split large sources. This
yields one cutoff key per source, so the text itself need not be shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from healthspark.errors import InvalidArgumentError
from healthspark.llm.expressions import SYMBOLS, WORD_PATTERN, count_matches
from healthspark.llm.joins import salted_join, staged, unique_column_name
from healthspark.operators.skew import add_row_numbers

MAX_BROADCAST_SOURCES = 100_000
MIN_QUALITY = 1e-9

_PLAN_COLUMNS = ("size", "source_size", "target", "copies")


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = staged(docs.select("source").distinct())
    numbered_df = add_row_numbers(sources, [], [F.asc_nulls_last("source")], "place")
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return numbered_df.select(
        "source", weights[(F.col("place") - 1) % len(weight_cycle)].alias("weight")
    )


def prose_quality() -> Column:
    """Return a fallback quality weight: 1 for plain prose, 1/2 at 1% markup symbols."""
    symbol_count = count_matches(F.col("text"), f"[{SYMBOLS}]")
    return 1 / (1 + 100 * symbol_count / F.greatest(F.octet_length("text"), F.lit(1)))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    size: Column | None = None,
    total_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (times the row appears in the mix).

    A budget of ``total_share`` times the corpus size is allocated to sources by ``weights``
    (``source``, ``weight``). Each target is capped at ``max_epochs`` times its source size, and the
    excess is redistributed by weight. Documents are never split, so a source deviates from its
    target by at most half a document.

    ``size`` defaults to the word count and ``quality`` to 1. Null is a valid source, and sources
    without a positive weight contribute nothing. A null size counts as 0. Rows with null or
    non-positive quality are sampled last. Rows with the same ID, text and quality are sampled
    together as one document. Sampling depends on ``seed``, IDs and text, never on row order or
    partitioning. Text is never truncated, and empty input returns an empty DataFrame. Other columns
    are preserved unless overwritten by an output column of the same name.
    """
    if total_share < 0 or max_epochs < 1:
        raise InvalidArgumentError(
            "total_share must not be negative and max_epochs must be at least 1"
        )
    size = count_matches(F.col("text"), WORD_PATTERN) if size is None else size
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        _source_key().alias("source_key"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        _exponential_sampling_key(
            F.lit(1.0) if quality is None else quality, seed
        ).alias("draw"),
    )
    sampling_keys_df = staged(keyed_df.drop("row"))
    budgets_df = staged(
        _compute_source_budgets(sampling_keys_df, weights, total_share, max_epochs)
    )
    source_plan_df = staged(
        budgets_df.join(
            _find_sampling_cutoffs(sampling_keys_df, budgets_df), "source_key", "left"
        )
    )
    is_sampled = F.coalesce(F.col("draw") <= F.col("last_winner"), F.lit(False))
    plan_df = _join_by_source(keyed_df, source_plan_df).withColumn(
        "copies", F.col("epochs") + is_sampled.cast("int")
    )
    passthrough_columns = (
        name for name in docs.columns if name.lower() not in _PLAN_COLUMNS
    )
    return plan_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *_PLAN_COLUMNS,
    )


def mix_corpus(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return each row unchanged, repeated ``copies`` times per ``plan_mix`` with ``options``."""
    original_column = unique_column_name(docs, "original")
    plan_df = plan_mix(
        docs.withColumn(original_column, F.struct("*")), weights, **options
    )
    return plan_df.select(F.inline(F.array_repeat(original_column, F.col("copies"))))


def _source_key() -> Column:
    """Hash ``source`` to a fixed-width join key, so the source count bounds the size in bytes."""
    return F.unhex(F.coalesce(F.sha2(F.col("source").cast("string"), 256), F.lit("")))


def _exponential_sampling_key(quality: Column, seed: int) -> Column:
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    weight = F.greatest(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY))
    return -F.log((hash_bits + 0.5) / 2.0**52) / weight


def _join_by_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    if lookup_df.count() <= MAX_BROADCAST_SOURCES:
        return df.join(F.broadcast(lookup_df), "source_key", "left")
    return salted_join(df, lookup_df, "source_key", spread_by="draw")


def _compute_source_budgets(
    sampling_keys_df: DataFrame, weights: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a sampled ``remainder``."""
    has_positive_weight = (F.col("weight") > 0) & ~F.isnan("weight")
    source_weights_df = (
        weights.filter(has_positive_weight)
        .groupBy(_source_key().alias("source_key"))
        .agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    )
    source_sizes_df = sampling_keys_df.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = staged(
        source_sizes_df.join(source_weights_df, "source_key", "left").fillna(
            0.0, ["weight"]
        )
    )
    max_size = (F.col("source_size") * max_epochs).cast("double")
    target = F.least(
        max_size,
        F.col("weight") * _solve_size_per_weight(sources, max_size, total_share),
    )
    epochs = F.coalesce(F.floor(F.try_divide(target, F.col("source_size"))), F.lit(0))
    return sources.select(
        "source_key",
        "source_size",
        target.alias("target"),
        epochs.cast("int").alias("epochs"),
        (target - epochs * F.col("source_size")).alias("remainder"),
    )


def _solve_size_per_weight(
    sources: DataFrame, max_size: Column, total_share: float
) -> float:
    """Return the size per unit of weight after redistributing the excess of capped sources.

    Every iteration but the last caps at least one more source, and usually most of them.
    """
    size_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * size_per_weight >= max_size
        remaining_budget = F.sum("source_size") * total_share - F.sum(
            F.when(is_capped, max_size).otherwise(0.0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        next_estimate = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_estimate is None or next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate


def _find_sampling_cutoffs(
    sampling_keys_df: DataFrame, budgets_df: DataFrame
) -> DataFrame:
    """Find each source's sampling key at which the cumulative size is closest to the remainder.

    Keys are range-partitioned. A source's per-partition totals give each range its starting offset,
    so the prefix sums within the ranges can be computed in parallel.
    """
    partitioned_df = staged(
        _join_by_source(sampling_keys_df, budgets_df.select("source_key", "remainder"))
        .filter(F.col("remainder") > 0)
        .groupBy("source_key", "remainder", "draw")
        .agg(F.sum("size").alias("size"))
        .repartitionByRange("source_key", "draw")
        .withColumn("range_no", F.spark_partition_id())
    )
    range_keys = ["source_key", "range_no"]
    source_window = Window.partitionBy("source_key").orderBy("range_no")
    preceding_size = F.sum("size").over(source_window) - F.col("size")
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(F.sum("size").alias("size"))
        .select(*range_keys, preceding_size.alias("offset"))
    )
    cumulative_size = F.col("offset") + F.sum("size").over(
        Window.partitionBy(*range_keys).orderBy("draw")
    )
    return (
        partitioned_df.join(offsets_df, range_keys)
        .withColumn("midpoint", cumulative_size - F.col("size") / 2)
        .filter(F.col("midpoint") <= F.col("remainder"))
        .groupBy("source_key")
        .agg(F.max("draw").alias("last_winner"))
    )
