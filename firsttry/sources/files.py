"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they support any path that Spark can read.
"""

from pyspark.sql import SparkSession

PARQUET_MAGIC = b"PAR1"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, for libraries unaware of Spark's default file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. Fails if the file exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a file, or the first data file in a folder, is Parquet rather than text."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    for status in fs.globStatus(hadoop_path) or []:
        file_iterator = fs.listFiles(status.getPath(), True)
        while file_iterator.hasNext():
            file_path = file_iterator.next().getPath()
            if (
                file_path.getName().startswith(("_", "."))
                or "/_spark_metadata/" in file_path.toString()
            ):
                continue
            stream = fs.open(file_path)
            try:
                return bytes(stream.readNBytes(len(PARQUET_MAGIC))) == PARQUET_MAGIC
            finally:
                stream.close()
    return False
