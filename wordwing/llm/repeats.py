"""Find and remove long repeated passages by compacting the corpus's de Bruijn graph.

Each run of ``window`` consecutive words is an *edge* from the *node* of its first ``window - 1``
words to the node of its last ``window - 1`` words, so a document is a walk through the graph.

1. Count edges across the corpus and drop those that occur only once.
2. Find the *junctions*: nodes where walks start or end, or that walks traverse via different edges.
   Between two junctions lies a nonbranching path, which a walk traverses entirely or not at all.
3. Join the junctions to the walks to split them into such paths. Positions order a path's edges,
   so this single join compacts paths of any length (as in Minkin, Pham and Medvedev, 2017).
4. Verify the matches, since the steps above use word hashes. Each path is read from its document
   by position, and counts as repeated only if its words have the same SHA-256 digest elsewhere.

Words are split on ASCII whitespace and compared without normalization. Input is handled as in
``corpus.document_texts``: duplicate rows count as one document rather than a repeat, and other
columns are ignored. Null, empty and short texts have no windows and are left unchanged. Each text,
however long, is held in memory by a single task. Empty input produces empty output.
"""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordwing.llm import tokens
from wordwing.llm.corpus import WORD, document_texts, deduplicate_by_id, sanitized_text
from wordwing.llm.tallies import CountedBlock, Ngrams
from wordwing.plans.scratch import materialize
from wordwing.plans.skew import lookup_join, join_on_unique_keys
from wordwing.plans.workspace import Workspace, workspace

_VISITS_SCHEMA = (
    "doc_id bigint, node bigint, route bigint, arrives boolean, leaves boolean,"
    " positions array<int>"
)
_PATHS_SCHEMA = "doc_id bigint, digest binary, n_edges int, starts array<int>"

_WORD_WITH_TRAILING_SPACE = re.compile(rf"{WORD}[\x20\x09-\x0D]*")


def find_repeated_spans(
    docs: DataFrame, window: int = 50, keep_first: bool = False
) -> DataFrame:
    """Find spans covered by ``window``-word sequences that repeat within or across documents.

    Returns ``doc_id``, the word positions ``start`` (0-based) and ``end`` (exclusive), and the
    occurrence count ``n_copies`` for each repeated path. Adjacent paths overlap. With
    ``keep_first``, each window's first occurrence, by document id and position, is excluded.
    """
    return _find_repeated_spans(document_texts(docs), window, keep_first)


def remove_repeats(
    docs: DataFrame, window: int = 50, keep_first: bool = False
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each document.

    Returns ``doc_id``, ``text``, ``n_words`` (before removal) and ``n_removed``. Each word is
    removed with its trailing whitespace, and other formatting is preserved. Null texts and texts
    with every word removed become empty strings.
    """
    return _remove_repeated_text(document_texts(docs), window, keep_first)


def remove_repeats_from_docs(
    docs: DataFrame, window: int = 50, keep_first: bool = False
) -> DataFrame:
    """Apply ``remove_repeats``, keeping all columns and dropping documents with every word removed.

    ``n_chars``, if present, is recomputed for modified texts. Other rows are unchanged.
    """
    docs = deduplicate_by_id(docs)
    passthrough_struct = F.struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != "text")
    )
    nested_df = docs.select(
        F.col("doc_id").cast("bigint"),
        sanitized_text(),
        F.col("text").isNotNull().alias("has_text"),
        passthrough_struct.alias("others"),
    )
    is_modified = F.col("n_removed") > 0
    columns = {name: F.col("others")[name] for name in docs.columns}
    columns["text"] = F.when(F.col("has_text"), F.col("text"))
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_modified, length).otherwise(columns["n_chars"])
    return (
        _remove_repeated_text(nested_df, window, keep_first)
        .filter(~is_modified | (F.col("n_removed") < F.col("n_words")))
        .select(*(column.alias(name) for name, column in columns.items()))
    )


def _remove_repeated_text(docs: DataFrame, window: int, keep_first: bool) -> DataFrame:
    """Remove repeated spans from ``text`` and append ``n_words`` and ``n_removed`` columns."""
    spans = _find_repeated_spans(docs.select("doc_id", "text"), window, keep_first)
    span_list = F.collect_list(F.array("start", "end")).alias("spans")
    spans_by_doc = _merge_spans(spans).groupBy("doc_id").agg(span_list)
    schema = (
        StructType(list(docs.schema)).add("n_words", "long").add("n_removed", "long")
    )
    return join_on_unique_keys(docs, spans_by_doc, ["doc_id"], "left").mapInArrow(
        _remove_spans, schema.toNullable()
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("stretch", F.count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def _find_repeated_spans(texts: DataFrame, window: int, keep_first: bool) -> DataFrame:
    if window < 2:
        raise ValueError(f"a window needs at least two words, got {window}")
    with workspace(texts.sparkSession) as scratch:
        with workspace(texts.sparkSession) as count_scratch:
            edges = Ngrams(texts, (window,), count_scratch)
            walks = edges.map_counted(
                edges.own_counts(),
                partial(_extract_node_visits, window=window),
                _VISITS_SCHEMA,
            )
            visits = scratch.save(walks)
        candidate_docs = join_on_unique_keys(
            texts, visits.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        docs_with_junctions = candidate_docs.join(
            _find_junction_positions(visits, scratch).hint("merge"), "doc_id"
        )
        paths = scratch.save(
            docs_with_junctions.mapInArrow(
                partial(_hash_paths, window=window), _PATHS_SCHEMA
            )
        )
        return materialize(_filter_repeated_paths(paths, window, keep_first))


def _extract_node_visits(block: CountedBlock, window: int) -> pa.Table:
    """Return the nodes each document visits via repeated edges.

    ``route`` is a hash of the incoming and outgoing edges. Visits to a node by the same document
    and route are grouped into one row.
    """
    words = block.words
    repeated_starts = words.window_starts(window)[block.counts > 1]
    edges = tokens.window_hashes(words.values, window)[repeated_starts] | np.uint64(1)
    edge_out, edge_in = np.zeros((2, len(words.values)), np.uint64)
    edge_out[repeated_starts], edge_in[repeated_starts + 1] = edges, edges

    word_indices = np.flatnonzero(edge_in | edge_out)
    doc_indices = words.owners[word_indices]
    routes = tokens.combine_hashes(edge_in[word_indices], edge_out[word_indices])
    order = np.lexsort([routes, doc_indices])
    word_indices = word_indices[order]
    doc_indices = doc_indices[order]
    routes = routes[order]
    run_starts = tokens.find_run_starts(doc_indices, routes)
    positions = (word_indices - words.offsets[doc_indices]).astype(np.int32)
    return pa.table(
        {
            "doc_id": block.doc_ids[doc_indices[run_starts]],
            "node": tokens.window_hashes(words.values, window - 1)[
                word_indices[run_starts]
            ].view(np.int64),
            "route": routes[run_starts].view(np.int64),
            "arrives": edge_in[word_indices[run_starts]] > 0,
            "leaves": edge_out[word_indices[run_starts]] > 0,
            "positions": tokens.to_list_array(positions, run_starts),
        }
    )


def _find_junction_positions(visits: DataFrame, scratch: Workspace) -> DataFrame:
    """Collect each document's junction positions, and the subset that have an outgoing edge."""
    is_branch = F.min("route") != F.max("route")
    is_endpoint = ~F.bool_and(F.col("arrives") & F.col("leaves"))
    junctions = scratch.save(
        visits.groupBy("node")
        .agg(
            (is_branch | is_endpoint).alias("is_junction"),
            F.count("*").alias("n_visits"),
        )
        .filter("is_junction")
        .drop("is_junction")
    )
    junction_visits = lookup_join(
        visits.drop("route", "arrives"), junctions, ["node"], counted_in="n_visits"
    )
    return junction_visits.groupBy("doc_id").agg(
        F.flatten(F.collect_list("positions")).alias("stops"),
        F.flatten(F.collect_list(F.when(F.col("leaves"), F.col("positions")))).alias(
            "departures"
        ),
    )


def _hash_paths(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Hash the words from each junction with an outgoing edge to the document's next junction."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "digest": pa.binary(),
            "n_edges": pa.int32(),
            "starts": pa.list_(pa.int32()),
        }
    )
    for block in tokens.iter_text_blocks(batches):
        starts_by_path = defaultdict(list)
        for doc in block.to_pylist():
            words = doc["text"].encode().split()
            path_starts = set(doc["departures"])
            for start, stop in pairwise(sorted(doc["stops"])):
                if start in path_starts:
                    digest = hashlib.sha256(
                        b" ".join(words[start : stop + window - 1])
                    ).digest()
                    starts_by_path[doc["doc_id"], digest, stop - start].append(start)
        rows = [
            dict(zip(schema.names, (*path, starts)))
            for path, starts in starts_by_path.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _filter_repeated_paths(
    paths: DataFrame, window: int, keep_first: bool
) -> DataFrame:
    """Return a span for each occurrence of a path whose digest appears more than once."""
    path_counts = paths.groupBy("digest").agg(
        F.count("*").alias("n_docs"),
        F.sum(F.size("starts")).alias("n_copies"),
        F.min("doc_id").alias("first_doc"),
    )
    repeated_paths = lookup_join(
        paths, path_counts.filter("n_copies > 1"), ["digest"], counted_in="n_docs"
    )
    spans = repeated_paths.select("*", F.posexplode("starts").alias("nth", "start"))
    if keep_first:
        spans = spans.filter(
            (F.col("doc_id") != F.col("first_doc")) | (F.col("nth") > 0)
        )
    end = F.col("start") + F.col("n_edges") + (window - 1)
    return spans.select("doc_id", "start", end.alias("end"), "n_copies")


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in tokens.iter_text_blocks(batches):
        texts = tokens.to_python_strings(block["text"])
        n_words = tokens.split_words(block["text"]).lengths
        n_removed = np.zeros_like(n_words)
        for row, spans in enumerate(block["spans"].to_pylist()):
            if spans:
                words = _WORD_WITH_TRAILING_SPACE.findall(texts[row])
                indent = texts[row][: texts[row].index(words[0])]
                for start, end in spans:
                    words[start:end] = [""] * (end - start)
                n_removed[row] = words.count("")
                texts[row] = (indent if words[0] else "") + "".join(words)
        columns = {name: block[name] for name in block.column_names if name != "spans"}
        updated_columns = {
            "text": pa.array(texts, pa.string()),
            "n_words": n_words,
            "n_removed": n_removed,
        }
        yield pa.record_batch(columns | updated_columns)
