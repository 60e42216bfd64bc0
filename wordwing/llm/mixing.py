"""Mix sources to target weights by capped water-filling, using only DataFrame functions.

A word budget is allocated across sources by weight. A source that would be repeated more than
``max_epochs`` times is capped, and its excess is redistributed until no source exceeds its cap.
Each document is then repeated once per full epoch of its source. For the fractional epoch, a
source's documents are sampled in seeded order while they fit. The remaining gap, smaller than one
document, is topped up greedily from the rest, largest fit first, until no further document would
bring the source closer to its target. The result is independent of partitioning and row order.

Documents are deduplicated with ``corpus.deduplicate_by_id``. A null text has zero words, and a null
source is treated as a regular source. A source with no words or no positive weight is allocated
nothing; duplicate weights are summed. If the budget exceeds the total of the caps, every source
stops at its cap. Each text is counted in a single task, however long. Empty input returns no rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.functions.numeric import zero_if_null, sum_or_zero
from wordwing.llm.corpus import WORD, deduplicate_by_id
from wordwing.plans.ordering import with_running_totals
from wordwing.plans.scratch import materialize, materialize_and_measure
from wordwing.plans.skew import count_rows_per_key, lookup_join


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    ``budget`` is the size of the mix as a multiple of the corpus word count. ``max_epochs`` caps
    each source at that multiple of its own word count.
    """

    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs < 0:
            raise ValueError(
                "neither the budget nor the number of epochs can be negative"
            )


def assign_cyclic_weights(docs: DataFrame, pattern: tuple[float, ...]) -> DataFrame:
    """Assign each ``source`` a ``weight``, cycling ``pattern`` in code point order, nulls last."""
    sources = deduplicate_by_id(docs).select("source").distinct()
    ranked = with_running_totals(
        sources, [], [F.col("source").asc_nulls_last()], {"place": F.lit(1)}
    )
    pattern_index = ((F.col("place") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source", F.lit([float(w) for w in pattern])[pattern_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute each document's repeat count in the mix, given a ``weight`` per ``source``.

    Returns ``doc_id``, ``source``, the document's ``size`` in words, the source's ``source_size``
    and ``target``, and ``repeats``. Other columns are ignored.
    """
    sizes, n_words = _sizes(deduplicate_by_id(docs))
    quotas = _compute_source_quotas(sizes, n_words, weights, config)
    return lookup_join(sizes, quotas, ["source_key"], counted_in="n_docs").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        _repeat_count(config).alias("repeats"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each document according to ``plan_mix``, numbering the copies from 1 in ``epoch``.

    All input columns are preserved; ``epoch`` is prefixed with ``mix_`` until its name is unique.
    Sampling depends only on a document's id and its source's quota, so texts are not shuffled
    unless the quota table is large.
    """
    docs, epoch_col = deduplicate_by_id(docs), "epoch"
    while epoch_col in map(str.lower, docs.columns):
        epoch_col = f"mix_{epoch_col}"
    quotas = _compute_source_quotas(*_sizes(docs), weights, config)
    keyed_docs = docs.select(_source_join_key(), "doc_id", F.struct("*").alias("row"))
    return (
        lookup_join(keyed_docs, quotas, ["source_key"], counted_in="n_docs")
        .filter(_repeat_count(config) > 0)
        .select(
            "row.*",
            F.explode(F.sequence(F.lit(1), _repeat_count(config))).alias(epoch_col),
        )
    )


def _source_join_key() -> Column:
    """Build a non-null join key that distinguishes a null source from an empty string."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")


def _sample_key(config: MixConfig) -> Column:
    """Return a document's seeded sort key. Hashing a single 64-bit integer is collision-free."""
    return F.xxhash64(F.lit(config.seed), F.col("doc_id").cast("bigint"))


def _repeat_count(config: MixConfig) -> Column:
    is_sampled = (_sample_key(config) <= F.col("last_draw")) | F.array_contains(
        "fillers", _sample_key(config)
    )
    return F.col("whole_epochs") + zero_if_null(is_sampled.cast("int"))


def _sizes(docs: DataFrame) -> tuple[DataFrame, int]:
    size = (
        zero_if_null(F.regexp_count("text", F.lit(WORD))).cast("bigint").alias("size")
    )
    sizes, metrics = materialize_and_measure(
        docs.select("doc_id", "source", _source_join_key(), size), words=F.sum("size")
    )
    return sizes, metrics["words"]


def _compute_source_quotas(
    sizes: DataFrame, n_words: int, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``target``, ``whole_epochs`` and fractional-epoch sample.

    The sample consists of all sample keys up to ``last_draw``, plus those listed in ``fillers``.
    """
    weights = weights.filter(F.col("weight") > 0).groupBy(_source_join_key())
    sources = materialize(
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        .join(
            weights.agg(F.sum("weight").cast("double").alias("weight")),
            "source_key",
            "left",
        )
        .fillna({"weight": 0.0})
        .withColumn("cap", F.col("source_size") * float(config.max_epochs))
    )
    target = _water_filling_target(sources, config.budget * n_words)
    targets = sources.select(
        "source_key",
        "n_docs",
        "source_size",
        target.alias("target"),
        zero_if_null(F.floor(F.try_divide(target, "source_size"))).alias(
            "whole_epochs"
        ),
    )

    keyed_sizes = sizes.select("source_key", _sample_key(config).alias("draw"), "size")
    cumulative_sizes = with_running_totals(
        keyed_sizes, ["source_key"], ["draw"], {"so_far": F.col("size")}
    )
    remainder = F.col("target") - F.col("whole_epochs") * F.col("source_size")
    fits = (F.col("so_far") <= remainder) & (remainder > 0)
    quotas = materialize(
        lookup_join(cumulative_sizes, targets, ["source_key"], counted_in="n_docs")
        .groupBy(*targets.columns)
        .agg(
            F.max(F.when(fits, F.col("draw"))).alias("last_draw"),
            (remainder - zero_if_null(F.max(F.when(fits, F.col("so_far"))))).alias(
                "gap"
            ),
        )
    )
    candidates = lookup_join(
        keyed_sizes, quotas, ["source_key"], counted_in="n_docs"
    ).filter("(last_draw is null or draw > last_draw) and size > 0 and size < 2 * gap")
    return quotas.join(_select_top_up_samples(candidates), "source_key", "left")


def _select_top_up_samples(candidates: DataFrame) -> DataFrame:
    """Select the sample keys that fill each source's ``gap``.

    There are fewer of these than words in one document. The number to take of each size is chosen
    greedily from a histogram of sizes. Once nothing else fits, the smallest remaining document is
    also taken if it overshoots the target by less than the remaining gap.
    """

    def take_from_bucket(acc: Column, bucket: Column) -> Column:
        n = F.least(bucket["count"], F.floor(acc["gap"] / bucket["size"]))
        return F.struct(
            (acc["gap"] - n * bucket["size"]).alias("gap"),
            F.concat(acc["sizes"], F.array_repeat(bucket["size"], n.cast("int"))).alias(
                "sizes"
            ),
            F.when(n < bucket["count"], bucket["size"])
            .otherwise(acc["left"])
            .alias("left"),
        )

    def round_up(acc: Column) -> Column:
        extended_sizes = F.array_append(acc["sizes"], acc["left"])
        return F.when(acc["left"] < 2 * acc["gap"], extended_sizes).otherwise(
            acc["sizes"]
        )

    bucket_keys = ["source_key", "size"]
    histogram = F.sort_array(
        F.collect_list(F.struct("size", "count")), asc=False
    ).alias("stocks")
    initial = F.expr(
        "struct(gap, cast(array() as array<bigint>) as sizes, bigint(null) as left)"
    )
    selected_sizes = (
        count_rows_per_key(candidates, [*bucket_keys, "gap"])
        .withColumnRenamed("n_rows", "count")
        .groupBy("source_key", "gap")
        .agg(histogram)
        .select(
            "source_key",
            F.explode(F.aggregate("stocks", initial, take_from_bucket, round_up)).alias(
                "size"
            ),
        )
    )
    eligible = lookup_join(
        candidates.select(*bucket_keys, "draw"),
        count_rows_per_key(selected_sizes, bucket_keys),
        bucket_keys,
    )
    ranked = with_running_totals(eligible, bucket_keys, ["draw"], {"place": F.lit(1)})
    selected = ranked.filter(F.col("place") <= F.col("n_rows")).groupBy("source_key")
    return selected.agg(F.collect_list("draw").alias("fillers"))


def _water_filling_target(sources: DataFrame, budget: float) -> Column:
    """Compute source targets, raising the words per unit weight until no more sources hit a cap."""
    level, n_capped = 0.0, -1
    while True:
        is_capped = F.col("cap") <= F.col("weight") * level
        stats = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            sum_or_zero(F.when(is_capped, F.col("cap"))).alias("held"),
            sum_or_zero(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
        ).first()
        if stats["n_full"] == n_capped or not stats["open_weight"]:
            return F.least("cap", F.col("weight") * level)
        n_capped = stats["n_full"]
        level = max(level, (budget - stats["held"]) / stats["open_weight"])
