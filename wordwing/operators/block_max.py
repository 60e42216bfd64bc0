"""The exact top k by summed tf-idf over ``posting_blocks``, opening as few of them as it can.

A search starts with a *floor*, a score that k documents are known to reach by a single term. In a
shard, a document is sought through the rarest searched term that it holds, and merely looked up
under the commoner ones (Turtle and Flood, 1995). The floor rises with what is found. A block stays
closed if its highest tf falls short even with all that those other terms can add, so the long lists
of common terms are seldom walked. Where shards are many, what the first few of them hold raises the
floors for all the others. All of that is lossless.

The postings of the searched terms are shuffled once, however many searches share them. Searches
reach the shards in compressed parcels, and a shard gives out at most k documents per search.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwing.functions.arrays import (
    rank_within_groups,
    prefix_sums,
    concat_ranges,
    batch_slices,
)
from wordwing.functions.numeric import zero_if_null
from wordwing.operators import index, posting_blocks
from wordwing.plans import limits
from wordwing.plans.ordering import top_per_group
from wordwing.plans.scratch import materialize_and_measure
from wordwing.plans.shards import first_pass_shard_count, probe_shards
from wordwing.plans.skew import lookup_join

# Scores are compared at nine decimals, so what lies this little below a floor may still tie.
SCORE_TOLERANCE = 2e-9
# A task walks about this many postings at a time.
POSTINGS_AT_ONCE = 100_000
# So many postings take about as much of a task's memory as an ordinary row.
POSTINGS_PER_ROW = 12
# With more terms than this, adding up all their postings is cheaper than the lookups.
MANY_TERMS_THRESHOLD = 16
# The filter that spares most lookups has at least this many bits for each posting.
FILTER_BITS = 16

_RESULTS_SCHEMA = (
    "search binary, n_opened bigint,"
    " hits array<struct<doc_key: string, score: double, billionths: bigint>>"
)
_LOW_32_MASK = 0xFFFFFFFF


class RankingResult(NamedTuple):
    """The ``hits``, the rows that full scoring would open over all searches, and those skipped.

    None of a skipped row's postings is walked, though single documents may be looked up in it.
    """

    hits: DataFrame
    n_blocks: int
    n_skipped: int


def best_documents(
    blocks: DataFrame, n_docs: int, asked: DataFrame, k: int
) -> RankingResult:
    """Each search's ``k`` best documents with a positive score, in a corpus of ``n_docs``.

    ``asked`` has a row for each binary ``search`` key and distinct ``term``, and ``blocks`` all
    rows of those terms. A term may have a positive ``weight`` in its search, which scales what it
    adds. A hit is ``search``, ``rank``, ``doc_key`` and ``score``; scores that agree to nine
    decimals go by ``doc_key``.
    """
    if k < 1:
        raise ValueError(f"the number of results must be at least 1, got {k}")
    terms, size = materialize_and_measure(
        _get_informative_terms(blocks, n_docs, k), postings=F.sum("df")
    )
    n_shards = limits.tasks_for(
        blocks.sparkSession, size["postings"] // POSTINGS_PER_ROW
    )
    telling = lookup_join(
        blocks, terms.select("term", "n_blocks"), ["term"], counted_in="n_blocks"
    )
    sharded = telling.select(
        "term", "entries", F.pmod(F.hash("block"), n_shards).alias("shard")
    )
    weighed, full = materialize_and_measure(
        _build_search_plans(_apply_term_weights(lookup_join(asked, terms, ["term"]))),
        blocks=F.sum("n_blocks"),
    )

    def search(first: int, end: int, searches: DataFrame) -> tuple[DataFrame, int]:
        shards = sharded.filter(F.col("shard").between(first, end - 1))
        parcels = searches.select("search", "floor", "terms").mapInArrow(
            _compress_batches, "parcel binary"
        )
        visits = parcels.withColumn(
            "shard", F.explode(F.sequence(F.lit(first), F.lit(end - 1)))
        )
        answers = probe_shards(
            shards, visits, end, partial(_ShardSearcher, k=k), _RESULTS_SCHEMA
        )
        answers, opened = materialize_and_measure(answers, blocks=F.sum("n_opened"))
        return answers.select("search", F.inline("hits")), opened["blocks"]

    def best(hits: DataFrame) -> DataFrame:
        return top_per_group(
            hits, ["search"], [F.col("billionths").desc(), "doc_key"], k
        )

    n_ahead = first_pass_shard_count(n_shards)
    hits, n_opened = search(0, n_ahead, weighed)
    if n_ahead < n_shards:
        reached = best(hits).filter(F.col("rank") == k).select("search", "score")
        raised = weighed.join(reached.hint("merge"), "search", "left")
        raised = raised.withColumn("floor", F.greatest("floor", "score"))
        more_hits, n_more = search(n_ahead, n_shards, raised)
        hits, n_opened = hits.union(more_hits), n_opened + n_more
    ranked = best(hits).select("search", F.col("rank").cast("int"), "doc_key", "score")
    return RankingResult(ranked, full["blocks"], full["blocks"] - n_opened)


def _get_informative_terms(blocks: DataFrame, n_docs: int, k: int) -> DataFrame:
    """The terms of positive ``idf``, with the ``kth`` most that they add."""
    idf = index.idf(n_docs)
    return (
        posting_blocks.term_totals(blocks, k)
        .filter(idf > 0)
        .withColumns({"idf": idf, "kth": idf * zero_if_null("kth_tf")})
        .drop("max_tf", "kth_tf")
    )


def _apply_term_weights(asked: DataFrame) -> DataFrame:
    """Fold any ``weight`` into a term's idf and bounds, which then hold for its search alone."""
    if "weight" not in asked.columns:
        return asked
    scaled = {name: F.col(name) * F.col("weight") for name in ("idf", "kth")}
    return asked.withColumns(scaled).drop("weight")


def _build_search_plans(asked: DataFrame) -> DataFrame:
    """Each search with its ``floor``, its ``terms``, rarest first, and their ``n_blocks``."""
    rarest_first = F.sort_array(F.collect_list(F.struct("df", "term", "idf")))
    return asked.groupBy("search").agg(
        F.max("kth").alias("floor"),
        F.transform(rarest_first, lambda term: term.dropFields("df")).alias("terms"),
        F.sum("n_blocks").alias("n_blocks"),
    )


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch as a single compressed value, which is cheap to copy to every shard."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        parcel = pa.BufferOutputStream()
        with pa.ipc.new_stream(parcel, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"parcel": [parcel.getvalue().to_pybytes()]})


def _to_fixed_point(scores: np.ndarray) -> np.ndarray:
    return np.floor(scores * 1e9 + 0.5).astype(np.int64)


def _unique_with_inverse(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in rising order, and the place of each value among them."""
    coded = values.dictionary_encode()
    distinct, places = np.unique_inverse(coded.dictionary.to_numpy())
    return distinct, places.astype(np.int32)[coded.indices.to_numpy()]


class _ShardPostings:
    """A shard's postings, with its documents numbered in the order that breaks ties.

    They are held twice: each term's by falling tf, to be walked, and by document, to be looked up.
    """

    def __init__(self, rows: pa.RecordBatch):
        terms = rows["term"].dictionary_encode()
        entries = rows["entries"].flatten()
        self.terms = terms.dictionary
        sizes = rows["entries"].value_lengths().to_numpy()
        row_term = terms.indices.to_numpy()
        term = np.repeat(row_term, sizes)
        self.df = np.bincount(row_term, sizes).astype(np.int64)
        self.first = prefix_sums(self.df)
        self._first_row = prefix_sums(np.bincount(row_term))
        doc = self._number_documents(entries)
        # A tf is held as its level, which is 0 for the shard's highest.
        self._minus_tfs, level = _unique_with_inverse(pc.negate(entries.field("tf")))
        self._peaks = np.sort(
            _composite_key(
                row_term, np.minimum.reduceat(level, prefix_sums(sizes)[:-1])
            )
        )
        self.max_tf = self._tf(self._peaks[self._first_row[:-1]] & _LOW_32_MASK)
        self._order_by_tf(term, doc, level)
        self._order_by_document(term, doc, level)
        self._fill_filter()

    def _number_documents(self, entries: pa.StructArray) -> np.ndarray:
        doc_nos, doc = _unique_with_inverse(entries.field("doc_no"))
        sample = np.empty(len(doc_nos), np.int32)
        sample[doc] = np.arange(len(doc), dtype=np.int32)
        keys = entries.field("doc_key").take(sample)
        by_key = pc.sort_indices(keys)
        self.doc_keys = keys.take(by_key)
        return np.argsort(by_key).astype(np.int32)[doc]

    def _order_by_tf(
        self, term: np.ndarray, doc: np.ndarray, level: np.ndarray
    ) -> None:
        keys = _composite_key(term, level)
        order = np.argsort(keys)
        self._docs, self._levels = doc[order], level[order]
        keys.sort()
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        self._runs, self._run_starts = keys[starts], np.append(starts, len(keys))

    def _order_by_document(
        self, term: np.ndarray, doc: np.ndarray, level: np.ndarray
    ) -> None:
        self._held = _composite_key(term, doc)
        self._held_levels = level[np.argsort(self._held)]
        self._held.sort()

    def _fill_filter(self) -> None:
        """A term has a bit for each stretch of documents; the rarer it is, the longer they are."""
        n_docs = len(self.doc_keys)
        self._shift = np.log2(np.maximum(n_docs // (FILTER_BITS * self.df), 1)).astype(
            np.int64
        )
        n_words = (n_docs >> self._shift) // 64 + 1
        self._first_bit, self._filter = 64 * prefix_sums(n_words), np.empty(
            n_words.sum(), "<u8"
        )
        self._word_starts = np.empty(len(self._filter), np.int32)
        for part in batch_slices(self.df, POSTINGS_AT_ONCE):
            held = self._held[self.first[part.start] : self.first[part.stop]]
            start, end = self._first_bit[[part.start, part.stop]]
            bits = np.zeros(end - start, bool)
            marked = self._bit(held >> 32, held & _LOW_32_MASK)
            bits[marked - start] = True
            words = slice(start // 64, end // 64)
            ahead = self.first[part.start]
            self._filter[words] = np.packbits(bits, bitorder="little").view("<u8")
            self._word_starts[words] = ahead + np.searchsorted(
                marked, np.arange(start, end, 64)
            )

    def _bit(self, term: np.ndarray, doc: np.ndarray) -> np.ndarray:
        return self._first_bit[term] + (doc >> self._shift[term])

    def _tf(self, level: np.ndarray) -> np.ndarray:
        return -self._minus_tfs[level]

    def reaching(
        self, term: np.ndarray, tf: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """How many of each term's postings have at least that tf, and in how many blocks."""
        end = _composite_key(term, np.searchsorted(self._minus_tfs, -tf, "right"))
        n_postings = (
            self._run_starts[np.searchsorted(self._runs, end)] - self.first[term]
        )
        return n_postings, np.searchsorted(self._peaks, end) - self._first_row[term]

    def walk(
        self, term: np.ndarray, n_postings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The documents and tfs of so many of each term's best postings."""
        entry = concat_ranges(self.first[term], n_postings)
        return self._docs[entry], self._tf(self._levels[entry])

    def look_up(
        self, term: np.ndarray, doc: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The positions at which the document holds the term, and its tf there.

        The marks below its own in the filter tell where a posting lies, unless some share a mark.
        """
        bit = self._bit(term, doc)
        marks = self._filter[bit >> 6] << (~bit & 63).view(np.uint64)
        maybe = np.flatnonzero(marks.view(np.int64) < 0)
        wanted = _composite_key(term[maybe], doc[maybe])
        place = self._word_starts[bit[maybe] >> 6] + np.bitwise_count(marks[maybe]) - 1
        beyond = np.flatnonzero(self._held[place] < wanted)
        place[beyond] = np.searchsorted(self._held[:-1], wanted[beyond])
        found = self._held[place] == wanted
        return maybe[found], self._tf(self._held_levels[place[found]])


def _composite_key(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Two 32-bit numbers as one that sorts by both."""
    return high.astype(np.int64) << 32 | low


class _TopKCollector:
    """The best ``k`` hits so far of some searches, whose ``floor`` they raise."""

    def __init__(self, floor: np.ndarray, k: int):
        self.floor, self.k = floor, k
        self.hits = np.empty(0, np.int64)
        self.scores = np.empty(0)

    def best_of(
        self, hits: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each search's best ``k`` of some distinct hits, which pair a search with a document."""
        rivals = np.flatnonzero(
            scores >= self._rough_kth(hits >> 32, scores) - SCORE_TOLERANCE
        )
        hits, scores = hits[rivals], scores[rivals]
        places = rank_within_groups(hits >> 32, -_to_fixed_point(scores), hits)
        np.maximum.at(
            self.floor, hits[places == self.k - 1] >> 32, scores[places == self.k - 1]
        )
        return hits[places < self.k], scores[places < self.k]

    def _rough_kth(self, search: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """For each score, one just below the k-th of its search, else 0, from one plain sort.

        Positive floats order as their bits do.
        """
        in_order = np.sort(
            _composite_key(search, scores.astype(np.float32).view(np.int32))
        )
        counts = np.bincount(search)
        kth = np.zeros(len(counts), np.int32)
        enough = counts >= self.k
        kth[enough] = in_order[np.cumsum(counts)[enough] - self.k] & _LOW_32_MASK
        return np.nextafter(kth.view(np.float32), 0).astype(np.float64)[search]

    def admit(self, found: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """A document that is met again, through a commoner term, keeps its first and full score."""
        hits, scores = map(np.concatenate, zip((self.hits, self.scores), *found))
        if len(hits) == len(self.hits):
            return
        contested = np.zeros(len(self.floor), bool)
        contested[hits[len(self.hits) :] >> 32] = True
        open_to = contested[hits >> 32]
        distinct, first = np.unique(hits[open_to], return_index=True)
        best, best_scores = self.best_of(distinct, scores[open_to][first])
        self.hits = np.append(hits[~open_to], best)
        self.scores = np.append(scores[~open_to], best_scores)


class _ShardSearcher:
    """Answers parcels of searches from a shard's rows."""

    def __init__(self, rows: pa.RecordBatch, k: int):
        self.postings, self.k = _ShardPostings(rows), k

    def __call__(self, visits: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        at_once = max(POSTINGS_AT_ONCE // self.k, 1)
        for parcel in visits["parcel"]:
            for searches in (
                pa.ipc.open_stream(parcel.as_buffer()).read_all().to_batches(at_once)
            ):
                yield self._answer(searches)

    def _terms_of(
        self, searches: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every searched term in the shard: the number of its search, its own, and its idf."""
        asked = searches["terms"].flatten()
        search = np.repeat(np.arange(len(searches)), searches["terms"].value_lengths())
        term = (
            pc.index_in(asked.field("term"), self.postings.terms)
            .fill_null(-1)
            .to_numpy()
        )
        held = term >= 0
        return (
            search[held],
            term[held].astype(np.int64),
            asked.field("idf").to_numpy()[held],
        )

    def _answer(self, searches: pa.RecordBatch) -> pa.RecordBatch:
        search, term, idf = self._terms_of(searches)
        leaders = _TopKCollector(searches["floor"].to_numpy().copy(), self.k)
        long = np.bincount(search)[search] > MANY_TERMS_THRESHOLD
        opened = np.zeros(len(search), np.int64)
        for chosen, method in ((~long, self._seek), (long, self._add_up)):
            opened[chosen] = method(search[chosen], term[chosen], idf[chosen], leaders)
        n_opened = np.bincount(search, opened, len(searches)).astype(np.int64)

        order = np.argsort(leaders.hits)
        hits = leaders.hits[order]
        scores = leaders.scores[order]
        columns = [
            self.postings.doc_keys.take(hits & _LOW_32_MASK),
            scores,
            _to_fixed_point(scores),
        ]
        found = pa.StructArray.from_arrays(columns, ["doc_key", "score", "billionths"])
        offsets = np.searchsorted(hits >> 32, np.arange(len(searches) + 1)).astype(
            np.int32
        )
        answers = [
            searches["search"],
            n_opened,
            pa.ListArray.from_arrays(offsets, found),
        ]
        return pa.record_batch(answers, ["search", "n_opened", "hits"]).filter(
            n_opened > 0
        )

    def _seek(
        self,
        search: np.ndarray,
        term: np.ndarray,
        idf: np.ndarray,
        leaders: _TopKCollector,
    ) -> np.ndarray:
        """Walk the first terms of all searches, then the second, and count each term's blocks."""
        places = np.arange(len(search)) - np.searchsorted(search, search)
        turns = [
            np.flatnonzero(places == place)
            for place in range(places.max(initial=0) + 1)
        ]
        most = idf * self.postings.max_tf[term]
        rest = np.zeros(len(search))
        for turn in reversed(turns[1:]):
            rest[turn - 1] = rest[turn] + most[turn]

        opened = np.zeros(len(search), np.int64)
        for turn in turns:
            # What a document needs up to each term, if all commoner ones add the most they can.
            needed = leaders.floor[search] - SCORE_TOLERANCE - rest
            found = []
            n_walked, opened[turn] = self.postings.reaching(
                term[turn], needed[turn] / idf[turn]
            )
            for part in batch_slices(n_walked, POSTINGS_AT_ONCE):
                at = np.repeat(turn[part], n_walked[part])
                doc, tf = self.postings.walk(term[turn[part]], n_walked[part])
                score, scored = idf[at] * tf, []
                while len(at):
                    alive, last = score >= needed[at], rest[at] == 0
                    done = np.flatnonzero(alive & last)
                    going = np.flatnonzero(alive & ~last)
                    scored.append(
                        (_composite_key(search[at[done]], doc[done]), score[done])
                    )
                    at = at[going] + 1
                    doc = doc[going]
                    score = score[going]
                    holding, tf = self.postings.look_up(term[at], doc)
                    score[holding] += idf[at[holding]] * tf
                if scored:
                    found.append(leaders.best_of(*map(np.concatenate, zip(*scored))))
            leaders.admit(found)
        return opened

    def _add_up(
        self,
        search: np.ndarray,
        term: np.ndarray,
        idf: np.ndarray,
        leaders: _TopKCollector,
    ) -> np.ndarray:
        """Score one search after another from all its postings, and count each term's blocks."""
        found = []
        for number in np.unique(search):
            own = slice(*np.searchsorted(search, [number, number + 1]))
            df = self.postings.df[term[own]]
            doc, tf = self.postings.walk(term[own], df)
            scores = np.bincount(doc, np.repeat(idf[own], df) * tf)
            rivals = np.flatnonzero(
                (scores > 0) & (scores >= leaders.floor[number] - SCORE_TOLERANCE)
            )
            if len(rivals) > self.k:
                kth = np.partition(scores[rivals], -self.k)[-self.k]
                rivals = rivals[scores[rivals] >= kth - SCORE_TOLERANCE]
            found.append((number << 32 | rivals, scores[rivals]))
        leaders.admit(found)
        return self.postings.reaching(term, np.zeros(len(term)))[1]
