"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or folder at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def group_by_container(
    file_paths: Iterable[str], root_paths: Iterable[str]
) -> dict[str, list[str]]:
    """Group files by their nearest root path, which may be a file or folder. Every file must be at or under a root."""
    files_by_root = {root: [] for root in root_paths}
    for file_path in file_paths:
        root = file_path
        while root and root not in files_by_root:
            root = root.rpartition("/")[0]
        files_by_root[root].append(file_path)
    return files_by_root


def sizes(spark: SparkSession, paths: Sequence[str]) -> dict[str, int]:
    """Return the size in bytes of each fully qualified file or folder. Spark parallelizes large listings."""
    listing_df = spark.read.load(
        list(paths), "binaryFile", recursiveFileLookup=True
    ).select("path", "length")
    file_sizes = dict(listing_df.collect())
    return {
        path: sum(map(file_sizes.get, file_paths))
        for path, file_paths in group_by_container(file_sizes, paths).items()
    }


def from_uri(uri: str) -> str:
    """Normalize a file URI reported by Spark to the format returned by ``qualify_path``."""
    return unquote(uri).replace(":///", ":/", 1)


def list_input_files(rows: DataFrame) -> list[str]:
    """Return the fully qualified paths of a DataFrame's input files."""
    return sorted(map(from_uri, rows.inputFiles()))


def iter_children(spark: SparkSession, folder: str) -> Iterator[str]:
    """Iterate over the names in a folder, skipping those Spark treats as hidden. A missing folder yields nothing."""
    fs, hadoop_path = _resolve(spark, folder)
    names = (
        (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else ()
    )
    return (name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent``. Only that folder is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/marketbars-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent``. Only that folder is deleted when the context exits."""
    folder = create_temp_folder(spark, parent)
    try:
        yield folder
    finally:
        remove_owned_path(spark, folder)


def remove_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder. Use only for paths the caller named and created in the current run."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def set_modified(spark: SparkSession, path: str, epoch_ms: int) -> None:
    """Set a file's modification time, which file streams use to order their input."""
    fs, hadoop_path = _resolve(spark, path)
    fs.setTimes(hadoop_path, epoch_ms, -1)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    fs, destination_path = _resolve(spark, destination)
    if fs.exists(destination_path) or not fs.rename(
        _resolve(spark, source)[1], destination_path
    ):
        error_type = FileExistsError if fs.exists(destination_path) else OSError
        raise error_type(f"cannot move {source} to {destination}")


def read_bytes(spark: SparkSession, path: str, count: int | None = None) -> bytes:
    """Read a small file in full, or the first ``count`` bytes of a file of any size."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if count is None else stream.readNBytes(count)
        )
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises ``FileExistsError`` if ``path`` already exists."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)
