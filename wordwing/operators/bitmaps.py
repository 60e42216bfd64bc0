"""Sets of documents as compressed bitmaps over their line ids.

Line ids are split into chunks of 64 words of 64 bits. A bitmap has one row per non-empty ``chunk``,
whose ``words`` column lists the position (``place``) and ``bits`` of each non-zero word. A bitmap of
any size is therefore stored as small rows, and all operations work chunk by chunk.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.functions.evaluation import let, evaluate_once
from wordwing.functions.numeric import zero_if_null
from wordwing.functions.text import STANDARD_ANALYZER, Analyzer
from wordwing.plans import limits

# A chunk has 2**6 words, and a word has 2**6 bits.
_WORD_SHIFT = 6
_WORD_BITS = 1 << _WORD_SHIFT
# Sentinel term that matches every document, including those with no other terms.
ALL_DOCS_TERM = ""

# Returns the index rows for a DataFrame of ``term``s, scanning as little other data as possible.
TermReader = Callable[[DataFrame], DataFrame]


def build_term_bitmaps(
    documents: DataFrame, analyzer: Analyzer = STANDARD_ANALYZER
) -> DataFrame:
    """Build a document bitmap for each ``term``, with the per-chunk document frequency ``df``.

    Each document is shuffled to its chunk as a single row and only then exploded into postings.
    """
    terms = F.array_append(F.array_distinct(analyzer.terms("text")), ALL_DOCS_TERM)
    chunk = F.shiftright("line_id", 2 * _WORD_SHIFT).alias("chunk")
    tokenized = documents.select("line_id", chunk, evaluate_once(terms).alias("terms"))
    postings = tokenized.repartition(
        limits.task_count(documents.sparkSession), "chunk"
    ).select(
        F.explode("terms").alias("term"),
        "chunk",
        F.pmod(word_index("line_id"), _WORD_BITS).cast("int").alias("place"),
        bit_mask("line_id").alias("bits"),
    )
    words = F.sort_array(F.collect_list(F.struct("place", "bits"))).alias("words")
    chunks = _union_words(postings, ["term"]).groupBy("term", "chunk")
    return chunks.agg(F.sum(F.bit_count("bits")).alias("df"), words)


def word_index(col_name: str) -> Column:
    """Return the index of the bitmap word that contains the column's value."""
    return F.shiftright(col_name, _WORD_SHIFT)


def bit_mask(col_name: str) -> Column:
    """Return a word with only the bit for the column's value set."""
    return F.expr(f"shiftleft(1L, int(pmod(`{col_name}`, {_WORD_BITS})))")


def vocabulary(index: DataFrame) -> DataFrame:
    """Return each ``term`` from ``build_term_bitmaps`` with its ``df``, without reading bitmaps."""
    terms = index.filter(F.col("term") != ALL_DOCS_TERM)
    return terms.groupBy("term").agg(F.sum("df").alias("df"))


def to_dense_chunk(words: Column | str) -> Column:
    """Expand a chunk's sparse ``words`` into a dense array that includes the zero words."""
    return let(
        F.map_from_entries(words),
        lambda word_map: F.transform(
            _word_positions(), lambda pos: zero_if_null(F.try_element_at(word_map, pos))
        ),
    )


def empty_chunk() -> Column:
    """Return a dense chunk with no bits set."""
    return F.array_repeat(F.lit(0).cast("bigint"), _WORD_BITS)


def to_sparse_chunk(chunk: Column) -> Column:
    """Convert a dense chunk to its sparse ``words`` representation."""
    words = F.transform(
        chunk, lambda bits, pos: F.struct(pos.alias("place"), bits.alias("bits"))
    )
    return F.filter(words, lambda word: word.bits != 0)


def members(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each bitmap, identified by ``keys``, into one row per ``line_id``."""
    bits = bitmaps.select(*keys, "chunk", F.inline("words")).withColumn(
        "bit", F.explode(_word_positions())
    )
    set_bits = bits.filter(F.bit_get("bits", "bit") == 1)
    return set_bits.select(*keys, _bit_to_line_id(F.col("bit")).alias("line_id"))


def summarize_bitmaps(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n_docs``, ``first_line_id`` and ``last_line_id`` for each non-empty bitmap."""
    digits = F.bin("bits")
    lowest_bit = F.length(digits) - F.length(F.rtrim(digits, F.lit("0")))
    highest_bit = F.length(digits) - 1
    return (
        bitmaps.select(*keys, "chunk", F.inline("words"))
        .groupBy(*keys)
        .agg(
            F.sum(F.bit_count("bits")).alias("n_docs"),
            F.min(_bit_to_line_id(lowest_bit)).alias("first_line_id"),
            F.max(_bit_to_line_id(highest_bit)).alias("last_line_id"),
        )
    )


def union_cardinalities(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the cardinality ``n_docs`` of the union of the bitmaps that share the same ``keys``."""
    unioned = _union_words(bitmaps.select(*keys, "chunk", F.inline("words")), keys)
    return unioned.groupBy(*keys).agg(F.sum(F.bit_count("bits")).alias("n_docs"))


def _union_words(words: DataFrame, keys: Sequence[str]) -> DataFrame:
    return words.groupBy(*keys, "chunk", "place").agg(F.bit_or("bits").alias("bits"))


def _word_positions() -> Column:
    return F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))


def _bit_to_line_id(bit: Column) -> Column:
    return (F.col("chunk") * _WORD_BITS + F.col("place")) * _WORD_BITS + bit
