"""A versioned Parquet table with atomic overwrites and upserts by key.

Data folders are immutable. A small numbered commit record lists the folders that make up the
table, and a write becomes visible only once its record exists. An upsert writes only the changed
rows and a tombstone for each deleted key; these are merged with the base on read, using an
anti join.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordwing.plans.skew import build_key_filter
from wordwing.sources import files
from wordwing.sources.layouts import (
    Bucketed,
    Clustered,
    Folder,
    Layout,
    Prefixes,
    Wanted,
    build_layout,
)

# Change folders are compacted into the base once they reach this fraction of its size.
MAX_CHANGE_SHARE = 0.25
# Otherwise, they are compacted into a single change folder once there are this many.
MAX_CHANGE_FOLDERS = 8
# Marks a deleted key. The column is null for live rows and never present in a base folder.
_TOMBSTONE_COLUMN = "_deleted"


@dataclass(frozen=True)
class Commit:
    """The metadata for one version of a table.

    ``upserted`` is the folder of rows written by this commit, or ``None`` for an overwrite.
    ``notes`` is writer-defined metadata, such as the last batch applied. ``founded`` is the version
    that last overwrote the table, and ``layout`` describes the physical layout of its folders.
    """

    version: int
    schema: dict
    base: str
    changes: list[str]
    upserted: str | None
    notes: dict
    founded: int = 1
    layout: dict = field(default_factory=dict)

    def followed_by(self, **updates) -> "Commit":
        """Return the next commit, with the given fields updated."""
        return replace(self, version=self.version + 1, **updates)


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table at ``path`` that supports a single writer and concurrent readers.

    ``keys`` must not be null. A key may have several rows; an upsert replaces them together. In a
    table without keys, an upsert only appends.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    partition_by: Sequence[str] = ()

    def version(self) -> int:
        """Return the latest commit version, or 0 if the table was never written.

        Versions are contiguous, so an exponential search finds the latest in a few probes. Listing
        the commits is not practical, as a stream creates far too many.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        upper_bound = next(filter(is_missing, (2**power for power in count())))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def commit(self, version: int | None = None) -> Commit | None:
        """Return the given commit (default: latest), or ``None`` if the table was never written."""
        if version is None:
            version = self.version()
        if not version:
            return None
        return Commit(
            **json.loads(files.read_small_file(self.spark, self._commit_path(version)))
        )

    def existing_commit(self, version: int | None = None) -> Commit:
        """Like ``commit``, but raise ``FileNotFoundError`` if the table does not exist."""
        commit = self.commit(version)
        if commit is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return commit

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def notes(self) -> dict:
        """Return the writer-defined metadata of the latest commit."""
        commit = self.commit()
        return commit.notes if commit else {}

    def read(
        self, version: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table at the latest version, or as of an earlier ``version``.

        ``matching`` holds a subset of the key columns and limits the result to rows with those
        values. The cost then scales with the number of values: files outside their range are
        skipped, and the rest are filtered without a shuffle unless the values are too many to
        broadcast. Layouts that support lookups also skip data between values of the first key.
        """
        commit = self.existing_commit(version)
        return _drop_tombstones(
            self._overlay([commit.base, *commit.changes], commit, matching)
        )

    def read_prefixes(
        self, prefixes: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Join each value in ``prefixes`` to the rows whose first key starts with it.

        ``prefixes`` has a single string column. Keys that match no prefix may be read from one
        folder and skipped in the next, so they are dropped only after the folders are merged.
        """
        commit = self.existing_commit(version)
        key_prefixes = Prefixes(prefixes)
        rows = _drop_tombstones(
            self._overlay([commit.base, *commit.changes], commit, key_prefixes)
        )
        return key_prefixes.attach(rows, self.keys[0])

    def replace(self, rows: DataFrame, layout: Layout | None = None, **notes) -> None:
        """Overwrite the table with ``rows``, keeping its layout unless ``layout`` is given."""
        self._replace(self.commit(), rows, layout, notes)

    def replace_ranged(self, rows: DataFrame, layout: Clustered, **notes) -> None:
        """Overwrite without a shuffle, given rows partitioned by ``Clustered.ranged``."""
        last, base = self.commit(), uuid.uuid4().hex
        layout.write_ranged(rows, self._folder(base))
        self._found(last, rows.schema, base, layout, notes)

    def upsert(
        self, rows: DataFrame, deleted: DataFrame | None = None, **notes
    ) -> None:
        """Upsert ``rows`` by key, creating the table if it does not exist.

        The keys in ``deleted`` are removed in the same commit and must not also appear in ``rows``.
        """
        last = self.commit()
        if last is None:
            self._replace(None, rows, None, notes)
            return
        layout = build_layout(**last.layout)
        rows = _conform_to_schema(rows, last.schema)
        if deleted is not None:
            tombstones = deleted.select(
                *self.keys, F.lit(True).alias(_TOMBSTONE_COLUMN)
            )
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        upserted = self._write(rows, layout)
        base = last.base
        changes = [*last.changes, upserted]
        if sum(map(self._size, changes)) >= MAX_CHANGE_SHARE * self._size(base):
            base = self._write(
                _drop_tombstones(self._overlay([base, *changes], last)), layout
            )
            changes = []
        elif len(changes) >= MAX_CHANGE_FOLDERS:
            changes = [self._write(self._overlay(changes, last), layout)]
        notes = last.notes | notes
        self._record(
            last.followed_by(base=base, changes=changes, upserted=upserted, notes=notes)
        )

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], new_rows: DataFrame, **notes
    ) -> None:
        """Apply ``transform`` to the stored rows and append ``new_rows``, whose keys must be new.

        This takes one pass, whereas upserting much of the table takes several. ``transform`` should
        neither modify keys nor shuffle rows, or the write produces many small files.
        """
        last = self.existing_commit()
        base = uuid.uuid4().hex
        updated = transform(
            _drop_tombstones(self._overlay([last.base, *last.changes], last))
        )
        updated = _conform_to_schema(updated, last.schema)
        new_rows = _conform_to_schema(new_rows, last.schema)
        layout = build_layout(**last.layout)
        notes = last.notes | notes
        if last.changes:
            layout.write(updated.union(new_rows), self._folder(base))
        else:
            layout.rewrite(updated, new_rows, self._folder(base))
        version = last.version + 1
        self._record(
            Commit(version, last.schema, base, [], None, notes, version, last.layout)
        )

    def rearrange(self, layout: Layout) -> None:
        """Rewrite the same rows in a new layout, which later writes also use."""
        last = self.existing_commit()
        rows = self.read(last.version)
        base = self._write(rows, layout)
        empty_folder = self._write(rows.limit(0), layout)
        self._record(
            last.followed_by(
                base=base, changes=[], upserted=empty_folder, layout=layout.describe()
            )
        )

    def rows_upserted_since(self, version: int) -> DataFrame | None:
        """Return current rows upserted after ``version``, or ``None`` if overwritten since."""
        changes = self._changes_since(version)
        return None if changes is None else _drop_tombstones(changes)

    def keys_upserted_since(self, version: int) -> DataFrame | None:
        """Return the distinct keys of ``rows_upserted_since``, plus any keys deleted since."""
        changes = self._changes_since(version)
        return None if changes is None else changes.select(*self.keys).distinct()

    def unused_folders(self) -> list[str]:
        """List the data folders left over from earlier versions or aborted writes, for cleanup."""
        commit = self.commit()
        active_names = {commit.base, *commit.changes} if commit else set()
        folder_names = files.list_names(self.spark, f"{self.path}/data")
        return [
            self._folder(name).path for name in folder_names if name not in active_names
        ]

    def _replace(
        self, last: Commit | None, rows: DataFrame, layout: Layout | None, notes: dict
    ) -> None:
        layout = layout or build_layout(**(last.layout if last else {}))
        self._found(last, rows.schema, self._write(rows, layout), layout, notes)

    def _found(
        self,
        last: Commit | None,
        schema: StructType,
        base: str,
        layout: Layout,
        notes: dict,
    ) -> None:
        version = last.version + 1 if last else 1
        schema_json = schema.jsonValue()
        self._record(
            Commit(
                version, schema_json, base, [], None, notes, version, layout.describe()
            )
        )

    def _changes_since(self, version: int) -> DataFrame | None:
        commits = [self.commit(v) for v in range(version + 1, self.version() + 1)]
        if not all(commit.upserted for commit in commits):
            return None
        return self._overlay([commit.upserted for commit in commits], commits[-1])

    def _overlay(
        self,
        folder_names: list[str],
        commit: Commit,
        matching: DataFrame | Prefixes | None = None,
    ) -> DataFrame:
        """Merge folders, given oldest first, keeping each matching key's latest rows or tombstone."""
        schema = StructType.fromJson(commit.schema)
        if folder_names != [commit.base]:
            schema = schema.add(_TOMBSTONE_COLUMN, "boolean")
        scan = self._scanner(build_layout(**commit.layout), schema, matching)
        oldest_df, *newer_dfs = (
            _conform_to_schema(scan(self._folder(name)), schema.jsonValue())
            for name in folder_names
        )
        if not (newer_dfs and self.keys):
            return reduce(DataFrame.union, newer_dfs, oldest_df)
        changes = reduce(
            DataFrame.union,
            [df.withColumn("_age", F.lit(-i)) for i, df in enumerate(newer_dfs)],
        )
        unchanged = oldest_df.join(
            changes.select(*self.keys), list(self.keys), "left_anti"
        )
        if len(newer_dfs) > 1:
            recency_rank = F.rank().over(Window.partitionBy(*self.keys).orderBy("_age"))
            changes = changes.withColumn("_age", recency_rank).filter(
                F.col("_age") == 1
            )
        return changes.drop("_age").unionByName(unchanged)

    def _scanner(
        self, layout: Layout, schema: StructType, matching: DataFrame | Prefixes | None
    ) -> Callable[[Folder], DataFrame]:
        """Return a function that reads the matching rows from a folder."""
        scan, first_key = partial(Folder.read, schema=schema), list(self.keys[:1])
        if matching is None:
            return scan
        if isinstance(matching, Prefixes):
            return partial(layout.around, schema=schema, prefixes=matching)
        if (
            isinstance(layout, Bucketed | Clustered)
            and first_key[0] in matching.columns
        ):
            scan = partial(
                layout.find, schema=schema, wanted=Wanted(matching.select(first_key))
            )
            if matching.columns == first_key:
                return scan
        key_filter = build_key_filter(matching)
        return lambda folder: key_filter(scan(folder))

    def _write(self, rows: DataFrame, layout: Layout) -> str:
        name = uuid.uuid4().hex
        layout.write(rows, self._folder(name))
        return name

    def _record(self, commit: Commit) -> None:
        files.write_note(
            self.spark, self._commit_path(commit.version), json.dumps(asdict(commit))
        )

    def _size(self, name: str) -> int:
        return files.size_in_bytes(self.spark, self._folder(name).path)

    def _folder(self, name: str) -> Folder:
        return Folder(
            self.spark, f"{self.path}/data/{name}", self.keys, self.partition_by
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}"


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(F.col(_TOMBSTONE_COLUMN).isNull()).drop(_TOMBSTONE_COLUMN)
        if _TOMBSTONE_COLUMN in rows.columns
        else rows
    )


def _conform_to_schema(rows: DataFrame, schema: dict) -> DataFrame:
    """Select the table's columns from ``rows``, in schema order."""
    return rows.selectExpr(*(f"`{column['name']}`" for column in schema["fields"]))
