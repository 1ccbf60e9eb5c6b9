"""File system utilities for operations that Spark's readers and writers do not support."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from itertools import chain, groupby, islice, pairwise
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Folder:
    """A folder on any Hadoop-compatible file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.location = self._system.makeQualified(self._path(location)).toString()
        self._reserved: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def glob(self, pattern: str) -> list[str]:
        """List the paths matching ``pattern``, relative to this folder."""
        statuses = self._system.globStatus(self._path(self / pattern)) or []
        return [
            status.getPath().toString().removeprefix(self / "") for status in statuses
        ]

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._path(self.location))

    def mark(self, name: str) -> None:
        """Create an empty marker file called ``name``."""
        self._system.create(self._path(self / name), False).close()

    def reserve(self, name: str) -> str:
        """Reserve the entry ``name``, which must not exist yet, and return its full path."""
        if self._system.exists(self._path(self / name)):
            raise FileExistsError(self / name)
        self._reserved.add(name)
        return self / name

    def discard(self, path: str) -> bool:
        """Delete ``path`` only if it is in an entry this instance reserved. Return True if deleted."""
        is_reserved = path.partition("/")[0] in self._reserved
        return is_reserved and self._system.delete(self._path(self / path), True)

    def move(self, name: str, target: "Folder") -> None:
        """Move the entry ``name`` into ``target``, atomically if the file system supports it."""
        if not self._system.rename(self._path(self / name), self._path(target / name)):
            raise OSError(f"could not move {self / name} to {target / name}")


@contextmanager
def new_folder(spark: SparkSession, location: str) -> Iterator[Folder]:
    """Create a temporary folder, which must not exist yet, and delete it on exit."""
    folder = Folder(spark, location)
    filesystem = folder._system
    path = folder._path(folder.location)
    if filesystem.exists(path):
        raise FileExistsError(location)
    folder.create()
    try:
        yield folder
    finally:
        filesystem.delete(path, True)


def write_files(df: DataFrame, location: str, header: str = "") -> int:
    """Write the ``content`` of consecutive rows with the same relative ``path`` as a UTF-8 file.

    Spark's writers cannot set file names, so tasks stream the files directly. Each file is written
    to a staging path and renamed over any existing version only once complete, which makes task
    retries and failures safe. If a path has only null content, an existing file is truncated to
    the ``header`` and no new file is created. Returns the number of files with content.
    """
    folder = Folder(df.sparkSession, location)
    folder.create()
    uri = quote(folder.location.replace("s3a:", "s3:", 1), safe="/:@")
    staging_folder = f".drafts-{uuid.uuid4().hex}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, root), file_count, pending_move = (
            fs.FileSystem.from_uri(uri),
            0,
            None,
        )

        def concat_by_path(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[str, pa.Buffer | None]]:
            paths = pc.run_end_encode(batch["path"])
            run_bounds = pairwise([0, *paths.run_ends.to_pylist()])
            for path, (start, end) in zip(paths.values.to_pylist(), run_bounds):
                values = batch["content"][start:end].drop_null()
                joined = pc.binary_join(
                    pa.ListArray.from_arrays([0, len(values)], values),
                    pa.scalar(b"", values.type),
                )
                yield path, joined[0].as_buffer() if len(values) else None

        chunks = chain.from_iterable(map(concat_by_path, batches))
        for path, group in groupby(chunks, key=lambda chunk: chunk[0]):
            if pending_move:
                filesystem.move(*pending_move)
            target_path, pending_move = f"{root}/{path}", None
            contents = (content for _, content in group if content is not None)
            first_chunk = list(islice(contents, 1))
            if first_chunk or filesystem.get_file_info(target_path).is_file:
                staging_path = f"{root}/{staging_folder}/{uuid.uuid4().hex}"
                filesystem.create_dir(posixpath.dirname(target_path))
                with filesystem.open_output_stream(
                    staging_path, buffer_size=2**16
                ) as stream:
                    stream.writelines(chain([header.encode()], first_chunk, contents))
                pending_move = [staging_path, target_path]
                file_count = file_count + len(first_chunk)
        final_move = pa.array([pending_move], pa.list_(pa.string()))
        yield pa.record_batch({"files": [file_count], "waiting": final_move})

    # A task cannot distinguish truncated input from the end of its input, so the driver commits
    # each task's last file only after the job has succeeded.
    with new_folder(df.sparkSession, folder / staging_folder):
        encoded_df = df.select("path", F.col("content").cast("binary"))
        task_results = encoded_df.mapInArrow(
            write_partition, "files long, waiting array<string>"
        ).collect()
        filesystem, _ = fs.FileSystem.from_uri(uri)
        for result in task_results:
            if result.waiting:
                filesystem.move(*result.waiting)
    return sum(result.files for result in task_results)
