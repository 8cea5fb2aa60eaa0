"""File utilities for table storage on any Hadoop-compatible file system."""

from collections.abc import Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_CODEC_FACTORY_CLASS = "org.apache.hadoop.io.compress.CompressionCodecFactory"
_FILE_UTIL_CLASS = "org.apache.hadoop.fs.FileUtil"

# Folders allocated by this process. No other folder is ever deleted.
_OWNED_FOLDERS: set[str] = set()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_files_recursive(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of every file under a folder, including those Spark's readers skip.

    The listing stays in the JVM. Listing a file returns the file itself, so the traversal is
    complete once the result stops changing.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    deep_equals = _get_java_class(spark, "java.util.Objects").deepEquals
    to_paths = _get_java_class(spark, _FILE_UTIL_CLASS).stat2Paths
    previous_paths = None
    paths = to_paths(fs.listStatus(hadoop_path))
    while not deep_equals(previous_paths, paths):
        previous_paths = paths
        paths = to_paths(fs.listStatus(paths))
    commons = _get_java_class(spark, "org.apache.commons.collections4")
    to_string = commons.TransformerUtils.stringValueTransformer()
    path_strings = commons.CollectionUtils.collect(
        commons.iterators.ArrayIterator(paths), to_string
    )
    encoder = _get_java_class(spark, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(path_strings, encoder).toDF(), spark
    ).toDF("path")


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    paths = _get_java_class(spark, _FILE_UTIL_CLASS).stat2Paths(entries)
    # Fetch a single "{path,path}" string from the JVM to avoid several Py4J calls per entry.
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return f",{listing[1:-1]}".split(f",{qualify_path(spark, folder)}/")[1:]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_bytes(spark: SparkSession, uri: str, n_bytes: int) -> bytes:
    """Read the first decompressed bytes of a file, given its URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    codec = _get_java_class(spark, _CODEC_FACTORY_CLASS)(
        spark._jsc.hadoopConfiguration()
    ).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        if codec is not None:
            stream = codec.createInputStream(stream)
        return bytes(stream.readNBytes(n_bytes))
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    staging_path = _make_staging_path(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, staging_path, path)


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Rename a file or folder. The target must not exist."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, old), _resolve_hadoop_path(
        spark, new
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{new} was already written by another run")


def write_parquet_if_absent(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a Parquet folder atomically. Do nothing if it already exists."""
    if not exists(rows.sparkSession, folder):
        staging_path = _make_staging_path(folder)
        rows.write.partitionBy(*partition_by).parquet(staging_path)
        rename(rows.sparkSession, staging_path, folder)


def allocate_owned_folder(parent: str) -> str:
    """Return a unique folder path and register it so that this process may delete it later."""
    folder = f"{parent}/{uuid4().hex}"
    _OWNED_FOLDERS.add(folder)
    return folder


def remove_owned_folder(spark: SparkSession, folder: str) -> bool:
    """Delete a folder if it came from ``allocate_owned_folder``. Return whether it was deleted."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return folder in _OWNED_FOLDERS and fs.delete(hadoop_path, True)


def create_folder(spark: SparkSession, folder: str, transient: bool = False) -> None:
    """Create a folder, failing if it exists. A transient folder is deleted on application exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    if transient:
        fs.deleteOnExit(hadoop_path)


def _make_staging_path(path: str) -> str:
    return f"{path.rpartition('/')[0]}/_{uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
