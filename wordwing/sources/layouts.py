"""Parquet storage layouts that let key lookups skip most of the data in a folder.

``Clustered`` and ``Bucketed`` organize data by the first key, which must be a string column.
"""

import re
import uuid
from bisect import bisect, bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordwing.plans import limits
from wordwing.plans.ordering import with_running_totals
from wordwing.plans.skew import (
    lookup_join,
    materialize_and_check_size,
    apply_bloom_filter,
)
from wordwing.sources import files

# Maximum number of literals in an IN filter, which Parquet can use to skip row groups.
MAX_PROBES = 1000
# Larger lookups are split across up to this many scans. Any remaining files are scanned in full.
MAX_SCANS = 64
# Maximum number of prefix filters pushed down to Parquet for row group skipping.
MAX_PREFIX_PROBES = 100
# A bucket is considered hot (skewed) if it exceeds the average bucket size by this factor.
HOT_BUCKET_FACTOR = 4
# Number of small entries per bucket that a single task can sort.
ENTRIES_PER_BUCKET = 500_000
# Keep row groups in bucket files small so that several tasks can read one file in parallel.
ROW_GROUP_BYTES = 8 * 1024 * 1024
# Per-file min key, max key and row count. Spark ignores this folder when listing data files.
_FILE_RANGES_PATH = "_ranges/files"


@dataclass(frozen=True)
class Folder:
    """A Parquet folder whose rows are looked up by ``keys``."""

    spark: SparkSession
    path: str
    keys: Sequence[str]
    partition_by: Sequence[str] = ()

    def read(self, schema: StructType) -> DataFrame:
        """Read all rows, regardless of layout."""
        return self.spark.read.schema(schema).parquet(self.path)


class Wanted:
    """The distinct non-null ``values`` of a DataFrame with a single string column.

    If they are small enough and all valid UTF-8, they are also collected, sorted, into ``listed``.
    """

    def __init__(self, values: DataFrame):
        (self.column,) = values.columns
        n_invalid_utf8 = F.count_if(~F.is_valid_utf8(self.column))
        self.values, is_small, stats = materialize_and_check_size(
            values.dropna().distinct(), n=F.count("*"), raw=n_invalid_utf8
        )
        self._few = stats["n"] <= MAX_PROBES and not stats["raw"]
        self.listed = None
        if self._few or (is_small and not stats["raw"]):
            self.listed = sorted(self.values.toArrow()[0].to_pylist())

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to the lookup keys. No shuffle is needed if the keys are ``listed``."""
        if self._few:
            return rows.filter(_in_list_sql(self.column, self.listed))
        values = self.values.hint("merge" if self.listed is None else "broadcast")
        return rows.join(values, self.column, "semi")


class Prefixes:
    """Key prefixes from a DataFrame with a single string column. They may overlap or be empty."""

    def __init__(self, values: DataFrame):
        self.wanted = Wanted(values)
        # Safe to collect: n distinct lengths imply at least about n * n / 2 bytes, so n is small.
        lengths = self.wanted.values.select(
            F.octet_length(self.wanted.column)
        ).distinct()
        self._sizes = sorted(length for (length,) in lengths.collect())

    def prefilter(self, rows: DataFrame, key: str) -> DataFrame:
        """Return a superset of the prefix matches, skipping row groups if the prefixes are few."""
        if not self.wanted.listed or len(self.wanted.listed) > MAX_PREFIX_PROBES:
            return rows
        predicates = (
            f"startswith(`{key}`, {_literal(prefix)})" for prefix in self.wanted.listed
        )
        return rows.filter(" or ".join(predicates))

    def attach(self, rows: DataFrame, key: str) -> DataFrame:
        """Pair each row with every matching prefix, using an equi-join on the truncated ``key``.

        If the prefixes are too large to broadcast, a Bloom filter drops non-matches before the join.
        """
        column = self.wanted.column
        values = self.wanted.values
        exploded = rows.withColumn(
            "_size", F.explode(F.lit(self._sizes).cast("array<int>"))
        )
        truncated_key = F.substring(F.col(key).cast("binary"), 1, F.col("_size")).cast(
            "string"
        )
        candidates = exploded.filter(F.col("_size") <= F.octet_length(key)).withColumn(
            column, truncated_key
        )
        if self.wanted.listed is None:
            candidates = apply_bloom_filter(candidates, values)
        return lookup_join(candidates.drop("_size"), values, [column])


class _Span(NamedTuple):
    """A file whose key range covers the slice ``[start:stop]`` of the sorted lookup keys."""

    start: int
    stop: int
    file: str
    n_rows: int


@dataclass(frozen=True)
class Layout:
    """Default layout: sort within partitions, which avoids a shuffle and supports range scans."""

    def write(self, rows: DataFrame, folder: Folder) -> None:
        """Write ``rows`` to a new folder."""
        _sorted_writer(rows, folder).parquet(folder.path)

    def rewrite(self, stored: DataFrame, new_rows: DataFrame, folder: Folder) -> None:
        """Write ``new_rows`` and ``stored``, still partitioned as read, to a new folder."""
        self.write(stored.union(new_rows), folder)

    def around(
        self, folder: Folder, schema: StructType, prefixes: Prefixes
    ) -> DataFrame:
        """Return a superset of the rows whose first key starts with one of the prefixes."""
        return prefixes.prefilter(folder.read(schema), folder.keys[0])

    def describe(self) -> dict:
        """Serialize the layout to a dict that ``build_layout`` can restore it from."""
        return {"kind": type(self).__name__, **asdict(self)}


@dataclass(frozen=True)
class Clustered(Layout):
    """Range-partitioned files with a Bloom filter per row group, suited to point lookups.

    The filters take four bytes per key and are sized for a false positive rate of 1 in 100,000.
    """

    rows_per_group: int = 32_768

    @staticmethod
    def ranged(
        rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
    ) -> DataFrame:
        """Range-partition ``rows`` by ``keys``. Spark picks the partition count if none is given."""
        # The row hash lets a skewed key span several files.
        range_cols = [*keys, F.xxhash64(*rows.columns)]
        return rows.repartitionByRange(
            *([num_partitions, *range_cols] if num_partitions else range_cols)
        )

    def write(self, rows: DataFrame, folder: Folder) -> None:
        self.write_ranged(self.ranged(rows, folder.keys), folder)

    def write_ranged(self, rows: DataFrame, folder: Folder) -> None:
        """Write rows already partitioned by ``ranged`` to a new folder, without a shuffle."""
        key = folder.keys[0]
        options = {
            "parquet.block.row.count.limit": self.rows_per_group,
            f"parquet.enable.dictionary#{key}": False,
            f"parquet.bloom.filter.enabled#{key}": True,
            f"parquet.bloom.filter.expected.ndv#{key}": self.rows_per_group,
            f"parquet.bloom.filter.fpp#{key}": "0.00001",
        }
        _sorted_writer(rows, folder).options(**options).parquet(folder.path)
        folder_name = folder.path.rpartition("/")[2]
        relative_path = F.substring_index(
            "_metadata.file_path", f"/{folder_name}/", -1
        ).alias("file")
        ranges = (
            folder.read(rows.schema)
            .groupBy(relative_path)
            .agg(F.min(key), F.max(key), F.count("*"))
        )
        ranges.toDF("file", "low", "high", "n_rows").write.parquet(
            f"{folder.path}/{_FILE_RANGES_PATH}"
        )

    def find(self, folder: Folder, schema: StructType, wanted: Wanted) -> DataFrame:
        """Look up rows by first key, pruning files by their key range.

        Within those files, sparse lookups use Bloom filters to skip row groups. Large key sets are
        split across several scans, so each file is probed only for its own and nearby files' keys.
        """
        ranges = _read_file_ranges(folder)
        read_files = partial(_read_files, folder, schema)
        if wanted.listed is None or len(wanted.listed) <= MAX_PROBES:
            return wanted.narrow(read_files(_prune_files_by_range(ranges, wanted)))
        batches, full_scan_spans = self._batches(
            _find_file_spans(ranges, wanted.listed)
        )
        scans = [wanted.narrow(read_files([span.file for span in full_scan_spans]))]
        for batch in batches:
            keys = wanted.listed[batch[0].start : max(span.stop for span in batch)]
            scans.append(
                read_files([span.file for span in batch]).filter(
                    _in_list_sql(wanted.column, keys)
                )
            )
        return reduce(DataFrame.unionByName, scans)

    def around(
        self, folder: Folder, schema: StructType, prefixes: Prefixes
    ) -> DataFrame:
        """Read only the files whose key range contains a prefix or whose min key starts with one."""
        ranges = _read_file_ranges(folder)
        min_key_matches = (
            prefixes.attach(ranges, "low").select("file").distinct().collect()
        )
        names = {file for (file,) in min_key_matches}.union(
            _prune_files_by_range(ranges, prefixes.wanted)
        )
        return prefixes.prefilter(
            _read_files(folder, schema, sorted(names)), folder.keys[0]
        )

    def _batches(self, spans: list[_Span]) -> tuple[list[list[_Span]], list[_Span]]:
        """Split files into batches that each share a filtered scan, and files to scan in full.

        A file with more lookup keys than row groups would skip too few to be worth probing.
        """
        batches, full_scan_spans = [], []
        for span in sorted(spans):
            if span.stop - span.start > min(
                span.n_rows // self.rows_per_group, MAX_PROBES
            ):
                full_scan_spans.append(span)
            elif batches and span.stop - batches[-1][0].start <= MAX_PROBES:
                batches[-1].append(span)
            elif len(batches) < MAX_SCANS:
                batches.append([span])
            else:
                full_scan_spans.append(span)
        return batches, full_scan_spans


@dataclass(frozen=True)
class Bucketed(Layout):
    """Sorted Spark hash buckets on the first key, for unpartitioned tables.

    Hot (skewed) buckets are written and read by several tasks.
    """

    n_buckets: int

    @classmethod
    def for_entries(cls, spark: SparkSession, n_entries: int) -> "Bucketed":
        """Create a layout with buckets of roughly 10 MB for ``n_entries`` small entries."""
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        entries_per_bucket = min(16 * limits.rows_per_task(spark), ENTRIES_PER_BUCKET)
        return cls(min(max(n_entries // entries_per_bucket, 8), max_buckets))

    def write(self, rows: DataFrame, folder: Folder) -> None:
        self._save(self._dealt(rows, folder.keys[0]), folder)

    def rewrite(self, stored: DataFrame, new_rows: DataFrame, folder: Folder) -> None:
        """Write a new folder, shuffling only ``new_rows`` since ``stored`` is read by bucket."""
        self._save(stored.union(self._dealt(new_rows, folder.keys[0])), folder)

    def _dealt(self, rows: DataFrame, key: str) -> DataFrame:
        """Repartition by bucket. Spark uses the same hash for shuffle partitions and buckets."""
        return rows.hint("rebalance", self.n_buckets, key)

    def _save(self, partitioned_df: DataFrame, folder: Folder) -> None:
        writer = partitioned_df.write.bucketBy(self.n_buckets, folder.keys[0]).sortBy(
            *folder.keys
        )
        writer = writer.option("parquet.block.size", ROW_GROUP_BYTES).option(
            "compression", "zstd"
        )
        with _temporary_table_name(folder.spark) as table_name, _use_small_partitions(
            folder.spark
        ):
            writer.saveAsTable(
                table_name,
                "parquet",
                path=files.qualify_path(folder.spark, folder.path),
            )

    def find(self, folder: Folder, schema: StructType, wanted: Wanted) -> DataFrame:
        """Look up rows by first key, using bucket pruning and avoiding a shuffle of the table.

        Key sets too large to broadcast use a bucketed join, with one task per bucket. Hot buckets
        are excluded from that join and are joined with their keys separately.
        """
        bucket_id = self._bucket_of(wanted.column)
        if wanted.listed is not None:
            matching_buckets = [
                bucket
                for (bucket,) in wanted.values.select(bucket_id).distinct().collect()
            ]
            return wanted.narrow(_prune_buckets(folder.read(schema), matching_buckets))
        hot_buckets = self._hot_buckets(folder)
        regular_buckets = set(range(self.n_buckets)).difference(hot_buckets)
        matches = wanted.narrow(
            _prune_buckets(self._by_bucket(folder, schema), regular_buckets)
        )
        if not hot_buckets:
            return matches
        hot_rows = _prune_buckets(folder.read(schema), hot_buckets)
        hot_keys = wanted.values.filter(bucket_id.isin(hot_buckets))
        return matches.unionByName(lookup_join(hot_rows, hot_keys, [wanted.column]))

    def _bucket_of(self, key: str) -> Column:
        return F.pmod(F.hash(key), self.n_buckets)

    def _hot_buckets(self, folder: Folder) -> list[int]:
        listing = folder.spark.read.format("binaryFile").load(folder.path)
        bucket_sizes = dict(
            listing.groupBy(F.expr(_bucket_id_sql("path")))
            .agg(F.sum("length"))
            .collect()
        )
        threshold = HOT_BUCKET_FACTOR * sum(bucket_sizes.values()) / self.n_buckets
        return [
            bucket
            for bucket, size in bucket_sizes.items()
            if bucket is not None and size > threshold
        ]

    def _by_bucket(self, folder: Folder, schema: StructType) -> DataFrame:
        """Read the folder as a bucketed table so that Spark knows its partitioning."""
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        location = files.qualify_path(folder.spark, folder.path)
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(folder.spark) as table_name:
            folder.spark.sql(
                f"CREATE TABLE {table_name} ({columns}) USING parquet CLUSTERED BY (`{folder.keys[0]}`)"
                f" INTO {self.n_buckets} BUCKETS LOCATION '{escaped_location}'"
            )
            return folder.spark.table(table_name)


def build_layout(kind: str = "Layout", **settings) -> Layout:
    """Build a layout from the output of ``describe``."""
    return {
        layout_cls.__name__: layout_cls for layout_cls in (Layout, Clustered, Bucketed)
    }[kind](**settings)


def _sorted_writer(rows: DataFrame, folder: Folder) -> DataFrameWriter:
    sort_cols = [*folder.partition_by, *folder.keys]
    sorted_df = rows.sortWithinPartitions(*sort_cols) if sort_cols else rows
    return sorted_df.write.partitionBy(*folder.partition_by)


def _literal(text: str) -> str:
    """Return a SQL string literal, hex-encoded so that it needs no escaping."""
    return f"cast(X'{text.encode().hex()}' as string)"


def _in_list_sql(column: str, values: Sequence[str]) -> str:
    """Build a SQL IN predicate, which is much faster to pass to Spark than many literals."""
    return f"`{column}` in ({', '.join(map(_literal, values))})" if values else "false"


def _read_file_ranges(folder: Folder) -> DataFrame:
    reader = folder.spark.read.schema(
        "file string, low string, high string, n_rows bigint"
    )
    return reader.parquet(f"{folder.path}/{_FILE_RANGES_PATH}")


def _read_files(folder: Folder, schema: StructType, names: Sequence[str]) -> DataFrame:
    if not names:
        return folder.spark.createDataFrame([], schema).limit(0)
    paths = (f"{folder.path}/{unquote(name)}" for name in names)
    return (
        folder.spark.read.schema(schema).option("basePath", folder.path).parquet(*paths)
    )


def _find_file_spans(ranges: DataFrame, sorted_keys: Sequence[str]) -> list[_Span]:
    """Return a span for each file whose key range contains at least one of ``sorted_keys``."""
    encoded_keys = [key.encode() for key in sorted_keys]
    bounds = ranges.selectExpr(
        "binary(low)", "binary(high)", "file", "coalesce(n_rows, 0)"
    ).collect()
    spans = (
        _Span(bisect_left(encoded_keys, low), bisect(encoded_keys, high), *rest)
        for low, high, *rest in bounds
    )
    return [span for span in spans if span.start < span.stop]


def _prune_files_by_range(ranges: DataFrame, wanted: Wanted) -> list[str]:
    """Return each ``file`` that has a lookup key between its ``low`` and ``high`` bounds.

    Large key sets are sorted together with the bounds, and a file matches if the running key count
    increases between its bounds. As with any scan, the driver holds one entry per file.
    """
    if wanted.listed is not None:
        return [span.file for span in _find_file_spans(ranges, wanted.listed)]
    low, high = F.col("low"), F.col("high")
    bounds = ranges.select("file", low, F.lit(-1)).union(
        ranges.select("file", high, F.lit(1))
    )
    bounds_and_keys = bounds.union(
        wanted.values.select(F.lit(None), "*", F.lit(0))
    ).toDF("file", "key", "side")
    is_lookup_key = (F.col("side") == 0).cast("int")
    running_counts = with_running_totals(
        bounds_and_keys, [], ["key", "side", "file"], {"n": is_lookup_key}
    ).dropna()
    file_matches = running_counts.groupBy("file").agg(F.max("n") > F.min("n")).collect()
    return [file for file, has_match in file_matches if has_match]


def _bucket_id_sql(path: str) -> str:
    """Build SQL that extracts the bucket ID Spark appends to a file name."""
    return f"try_cast(regexp_extract({path}, '_([0-9]+)[.][^_/]*$') as int)"


def _prune_buckets(scan: DataFrame, buckets: Sequence[int] | set[int]) -> DataFrame:
    """Scan only the files of ``buckets``. A SQL string is much faster to pass than many literals."""
    bucket_ids = ", ".join(map(str, [-1, *buckets]))
    return scan.filter(f"{_bucket_id_sql('_metadata.file_name')} in ({bucket_ids})")


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``64m`` or ``128MB``, to bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def _use_small_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap shuffle and scan partition sizes so that each task can sort in memory.

    Spark sizes partitions by compressed bytes, but rows are many times larger in memory, especially
    those read from Parquet. The settings are session-wide, so concurrent jobs get small tasks too.
    """
    max_bytes = limits.bytes_per_task(spark)
    size_limits = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": max_bytes,
        "spark.sql.files.maxPartitionBytes": max_bytes // 2,
    }
    original_conf = {name: spark.conf.get(name, None) for name in size_limits}
    try:
        for name, size in size_limits.items():
            spark.conf.set(name, min(size, _parse_byte_size(spark.conf.get(name))))
        yield
    finally:
        for name, size in original_conf.items():
            if size is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, size)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark keeps bucket specs only in its catalog.

    Dropping the table on exit does not affect its files or the DataFrames created from it.
    """
    name = f"wordwing_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
