"""Word segmentation for text written without spaces.

Dynamic programming (Viterbi) finds the minimum-cost segmentation given a corpus's word counts. No
task needs the full lexicon. A bounded set of the most frequent words, which account for nearly all
matches, is shipped with each task. The remaining words are joined to their occurrences by prefix,
so only those few matches and the texts are shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.functions.evaluation import evaluate_once
from wordwing.functions.text import LETTERS_PATTERN
from wordwing.plans import limits
from wordwing.plans.scratch import materialize, materialize_and_measure
from wordwing.plans.skew import (
    anti_join,
    ensure_min_partitions,
    lookup_join,
    apply_bloom_filter,
    join_on_unique_keys,
)

# Matches a run of scripts written without word spacing, including the Japanese long vowel mark.
UNSPACED_PATTERN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}ー\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]+"
# Maximum length of a broadcast word and the memory budgeted for each one, both in bytes.
_LONGEST_COMMON_WORD = 32
_BYTES_PER_COMMON_WORD = 256
# Maximum length, in code points, of the prefix used as the join key for the remaining words.
_PREFIX_LENGTH = 8


class Lexicon(NamedTuple):
    """A table of ``word`` and ``cost``, plus the cost of an out-of-vocabulary code point."""

    words: DataFrame
    unknown_cost: int

    @classmethod
    def of(cls, documents: DataFrame) -> "Lexicon":
        """Build a lexicon by counting the ``letter_words`` in the ``text`` column.

        A word that accounts for n of T occurrences costs floor(1000 ln((T + 1) / n)). An unknown
        code point costs the same as a word that occurs once.
        """
        words = documents.select(F.explode(letter_words("text")).alias("word"))
        counts, stats = materialize_and_measure(
            words.groupBy("word").count(), n=F.sum("count")
        )
        cost = F.floor(1000 * F.ln((stats["n"] + 1) / F.col("count"))).cast("int")
        unknown_cost = math.floor(1000 * math.log(stats["n"] + 1))
        return cls(counts.select("word", cost.alias("cost")), unknown_cost)


def letter_words(text: Column | str) -> Column:
    """Extract and lowercase the runs of Unicode letters and marks, in any script."""
    return F.transform(F.regexp_extract_all(text, F.lit(LETTERS_PATTERN), 0), F.lower)


def segment_texts(
    texts: DataFrame, lexicon: Lexicon, id_column: str = "line_id"
) -> DataFrame:
    """Return the ``pieces`` and ``cost`` of the minimum-cost segmentation of each ``text``.

    Ids must be unique. A piece is a lexicon word or any single code point, so the pieces always
    concatenate to the text. Ties are broken by the longest first piece, then the longest second, and
    so on. An empty or null text has no pieces. Each text is loaded in full by a single task.
    """
    text = F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")
    texts = ensure_min_partitions(
        materialize(texts.select(F.col(id_column).alias("id"), text)), "id"
    )
    common = _select_broadcast_words(lexicon.words)
    matches = _find_word_occurrences(
        texts, materialize(anti_join(lexicon.words, common.select("word")))
    )
    match_list = F.collect_list(F.struct("start", "length", "cost")).alias("matches")
    with_matches = join_on_unique_keys(
        texts, matches.groupBy("id").agg(match_list), ["id"], "left"
    )
    segment_fn = partial(
        _segment_batches, common=common.toArrow(), unknown_cost=lexicon.unknown_cost
    )
    schema = f"id {dict(texts.dtypes)['id']}, pieces array<string>, cost bigint"
    return with_matches.mapInArrow(segment_fn, schema).withColumnRenamed(
        "id", id_column
    )


def insert_word_boundaries(
    documents: DataFrame, lexicon: Lexicon, pattern: str = UNSPACED_PATTERN
) -> DataFrame:
    """Insert spaces between the words of every run matching ``pattern`` in the ``text`` column.

    Everything else is unchanged. Runs are deduplicated and each is segmented once, as written.
    """
    exploded_runs = F.posexplode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias(
        "place", "run"
    )
    runs = materialize(documents.select("line_id", exploded_runs))
    segmented = segment_texts(
        runs.select("run", F.col("run").alias("text")).distinct(), lexicon, "run"
    )
    spaced_runs = segmented.select("run", F.array_join("pieces", " ").alias("spaced"))
    ordered_runs = F.sort_array(F.collect_list(F.struct("place", "spaced")))[
        "spaced"
    ].alias("_spaced")
    replacements = (
        lookup_join(runs, spaced_runs, ["run"]).groupBy("line_id").agg(ordered_runs)
    )
    interleaved = F.zip_with(
        F.split("text", pattern), "_spaced", lambda a, b: F.concat_ws("", a, b)
    )
    return (
        join_on_unique_keys(documents, replacements, ["line_id"], "left")
        .withColumn("text", F.coalesce(F.array_join(interleaved, ""), "text"))
        .select(*documents.columns)
    )


def _select_broadcast_words(words: DataFrame) -> DataFrame:
    """Select the lowest-cost short words that fit within the broadcast size limit.

    Costs are small integers, so a histogram gives the cutoff without sorting the words.
    """
    short_words = words.filter(F.octet_length("word") <= _LONGEST_COMMON_WORD)
    capacity = limits.broadcast_bytes(words.sparkSession) // _BYTES_PER_COMMON_WORD
    for cost, n_words in sorted(short_words.groupBy("cost").count().collect()):
        capacity -= n_words
        if capacity < 0:
            return short_words.filter(F.col("cost") < cost)
    return short_words


def _find_word_occurrences(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Return each occurrence of ``words`` as ``id``, 0-based ``start``, ``length`` and ``cost``."""
    length = F.length("word")
    prefixes = materialize(
        words.groupBy(F.left("word", F.lit(_PREFIX_LENGTH)).alias("stem")).agg(
            F.min(F.when(length <= _PREFIX_LENGTH, F.col("cost"))).alias("cost"),
            F.collect_set(F.when(length > _PREFIX_LENGTH, length)).alias("longer"),
        )
    )
    prefix_lengths = F.lit(
        prefixes.agg(F.collect_set(F.length("stem"))).first()[0]
    ).cast("array<int>")
    # A regex lookahead at each code point takes linear time; substring calls would be quadratic.
    lookahead = F.regexp_extract_all(
        "text", F.lit(f"(?s)(?=(.{{1,{_PREFIX_LENGTH}}}))."), 1
    )
    probes = (
        texts.select("id", F.posexplode(lookahead).alias("start", "ahead"))
        .withColumn("length", F.explode(prefix_lengths))
        .filter(F.col("length") <= F.length("ahead"))
        .select(
            "id",
            "start",
            "length",
            evaluate_once(F.left("ahead", "length")).alias("stem"),
        )
    )
    filtered_probes = materialize(apply_bloom_filter(probes, prefixes.select("stem")))
    prefix_matches = materialize(lookup_join(filtered_probes, prefixes, ["stem"]))

    spans = prefix_matches.select("id", "start", F.explode("longer").alias("length"))
    spans_by_id = spans.groupBy("id").agg(
        F.collect_list(F.struct("start", "length")).alias("tries")
    )
    text_spans = join_on_unique_keys(texts, spans_by_id, ["id"], "inner").select(
        "id", "text", F.inline("tries")
    )
    substring = F.substring("text", F.col("start") + 1, F.col("length"))
    candidates = (
        text_spans.withColumn("word", evaluate_once(substring))
        .filter(length == F.col("length"))
        .drop("text")
    )
    long_matches = lookup_join(
        candidates, words.filter(length > _PREFIX_LENGTH), ["word"]
    ).drop("word")
    return (
        prefix_matches.filter("cost is not null")
        .drop("stem", "longer")
        .unionByName(long_matches)
    )


def _segment_batches(
    batches: Iterator[pa.RecordBatch], common: pa.Table, unknown_cost: int
) -> Iterator[pa.RecordBatch]:
    words, costs = common.to_pydict().values()
    # Include word prefixes at infinite cost so that the forward scan can stop at the first miss.
    word_costs = {word[:end]: math.inf for word in words for end in range(1, len(word))}
    word_costs.update(zip(words, costs))
    for batch in filter(len, batches):
        rows = zip(batch["text"].to_pylist(), batch["matches"].to_pylist())
        pieces, total_costs = zip(
            *(_min_cost_segmentation(*row, word_costs, unknown_cost) for row in rows)
        )
        columns = [
            batch["id"],
            pa.array(pieces, pa.list_(pa.string())),
            pa.array(total_costs),
        ]
        yield pa.record_batch(columns, ["id", "pieces", "cost"])


def _min_cost_segmentation(
    text: str,
    matches: list[dict] | None,
    word_costs: dict[str, float],
    unknown_cost: int,
) -> tuple[list[str], int]:
    """Return the best pieces and their cost, iterating backwards so the first piece breaks ties."""
    matches_by_start = defaultdict(list)
    for match in matches or ():
        matches_by_start[match["start"]].append(
            (match["start"] + match["length"], match["cost"])
        )
    suffix_costs = [0] * (len(text) + 1)
    ends = [0] * len(text)
    for start in reversed(range(len(text))):
        best_cost = unknown_cost + suffix_costs[start + 1]
        best_end = start + 1
        end = start + 1
        while (
            end < len(suffix_costs)
            and (cost := word_costs.get(text[start:end])) is not None
        ):
            if cost + suffix_costs[end] <= best_cost:
                best_cost = cost + suffix_costs[end]
                best_end = end
            end += 1
        for end, cost in matches_by_start.get(start, ()):
            if (cost + suffix_costs[end], best_end) < (best_cost, end):
                best_cost = cost + suffix_costs[end]
                best_end = end
        suffix_costs[start], ends[start] = best_cost, best_end
    pieces, start = [], 0
    while start < len(text):
        pieces.append(text[start : ends[start]])
        start = ends[start]
    return pieces, suffix_costs[0]
