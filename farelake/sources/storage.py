"""Utilities for paths and small control files on any file system accessible to the Spark session."""

from py4j.java_gateway import JavaClass, JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

from farelake.errors import InputError

# Maps PyArrow S3 options to the corresponding Hadoop S3A config keys.
_S3_SETTINGS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}


def join_path(base_path: str, *parts: str) -> str:
    """Join path segments onto a directory or object storage prefix."""
    return "/".join((base_path.rstrip("/"), *parts))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths in a directory whose names match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, directory)
    statuses = file_system.listStatus(
        hadoop_path, _hadoop_class(spark, "GlobFilter")(pattern)
    )
    # Transferring one string over Py4J is much faster than transferring one object per entry.
    paths = _hadoop_class(spark, "FileUtil").stat2Paths(statuses)
    joined = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return joined.split("\0") if joined else []


def get_arrow_file_system(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Return a PyArrow file system for Python tasks and the path within it. S3 uses the session's Hadoop config."""
    uri = absolute_uri(spark, path)
    if uri.startswith("s3a://"):
        hadoop_conf = spark._jsc.hadoopConfiguration()
        options = {
            option: value
            for option, key in _S3_SETTINGS.items()
            if (value := hadoop_conf.get(key))
        }
        return fs.S3FileSystem(**options), absolute_path(spark, path).removeprefix(
            "s3a://"
        ).rstrip("/")
    try:
        file_system, base_path = fs.FileSystem.from_uri(uri)
    except (OSError, ValueError) as error:
        raise InputError(f"PyArrow cannot reach {path}: {error}") from error
    return file_system, base_path.rstrip("/")


def require_parquet_table(
    spark: SparkSession, path: str, allowed_glob: str = "{part-*.parquet,*=*}"
) -> None:
    """Raise unless the path is absent, or its non-hidden entries all match ``allowed_glob`` and lead to Parquet files.

    An overwrite deletes the whole directory, so this guards against data loss from a mistyped output path. Only
    the first partition is inspected.
    """
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return
    glob_filter = _hadoop_class(spark, "GlobFilter")
    visible, matching = (
        file_system.listStatus(hadoop_path, glob_filter(glob))
        for glob in ("[!._]*", allowed_glob)
    )
    if len(visible) > len(matching):
        raise InputError(
            f"{path} is not the kind of table that belongs there: it holds more than {allowed_glob}"
        )
    if matching and matching[0].isDirectory():
        require_parquet_table(spark, matching[0].getPath().toString())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute path as a percent-encoded URI, the format Spark uses for a row's source file."""
    _, hadoop_path = _resolve(spark, absolute_path(spark, path))
    return hadoop_path.toUri().toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file at exactly the given path."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
