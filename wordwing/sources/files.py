"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path exists. Jobs call this first to fail fast."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a directory or a glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a success marker, meaning the job that wrote it finished."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of everything under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def row_group_count(spark: SparkSession, path: str) -> int:
    """Read the number of row groups from a Parquet file's footer."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint the files at ``path`` by name, size and modification time to detect changes."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return f"{path} {listing.agg(digest).first()[0]}"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the JVM exits."""
    folder = f"{parent}/wordwing-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new temporary directory under ``parent`` and delete it when the block exits."""
    folder = make_temporary_folder(spark, parent)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as a commit record, into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    with _staging_path(spark, path) as temp_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())


@contextmanager
def new_output(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``folder`` when the block succeeds.

    Fails before any work is done if ``folder`` exists. An interrupted run leaves nothing at
    ``folder``, so it is safe to retry. The success marker is written last, which also covers
    object stores that rename a directory one file at a time.
    """
    with _staging_path(spark, folder) as temp_path:
        yield temp_path
    mark_complete(spark, folder)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the success marker to a completed output directory."""
    fs, marker_path = _resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    fs.create(marker_path, True).close()


@contextmanager
def _staging_path(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden sibling of ``path`` and rename it to ``path`` when the block succeeds."""
    require_path_absent(spark, path)
    fs, target = _resolve_hadoop_path(spark, path)
    parent = fs.makeQualified(target).getParent().toString()
    temp_path = f"{parent}/.{target.getName()}.{uuid.uuid4().hex}.draft"
    yield temp_path
    if fs.exists(target):
        raise FileExistsError(
            f"{path} was created by another run; this run's copy is {temp_path}"
        )
    if not fs.rename(_resolve_hadoop_path(spark, temp_path)[1], target):
        raise OSError(f"could not move {temp_path} to {path}")
