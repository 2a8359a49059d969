"""Path utilities and small text file I/O for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession

from floodgauge.schemas import InputError


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> dict[str, bool]:
    """Map each full path matching ``pattern`` to whether it is a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    if fs.exists(hadoop_path):
        statuses = [fs.getFileStatus(hadoop_path)]
    else:
        statuses = fs.globStatus(hadoop_path)
    if not statuses:
        raise InputError(f"path does not exist: {pattern}")
    return {status.getPath().toString(): status.isDirectory() for status in statuses}


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains any non-hidden entries, without a full listing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return False
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not entries.next().getPath().getName().startswith((".", "_")):
            return True
    return False


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that executors can open with PyArrow."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    scheme, _, rest = (
        fs.makeQualified(hadoop_path).toUri().toASCIIString().partition(":")
    )
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
