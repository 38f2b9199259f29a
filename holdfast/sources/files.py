"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import logging
import re
import shutil
import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import ArrowException, fs
from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", str(path))


class Files:
    """Wrapper around the Hadoop FileSystem for ``root`` and the paths under it."""

    def __init__(self, spark: SparkSession, root: str):
        self._context = spark.sparkContext
        self._gateway = spark.sparkContext._gateway
        self._jvm = spark.sparkContext._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(root).getFileSystem(self._configuration)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names(self, folder: str, suffix: str = "") -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        names = [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        ]
        return sorted(name for name in names if name.endswith(suffix))

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted entry names that match a glob pattern, filtering in the JVM."""
        statuses = (
            self._fs.globStatus(self._path(f"{literal_path(folder)}/{pattern}")) or []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def copy(self, path: str, target: str) -> None:
        """Copy a file or directory to a new path on any file system, using one task per file.

        Tasks use PyArrow file systems. Files they fail to copy are copied on the driver instead.
        """
        target_fs = self._path(target).getFileSystem(self._configuration)
        target = target_fs.makeQualified(self._path(target)).toString()

        def prepare_copy_pairs(status, dst: str) -> Iterator[tuple[str, str]]:
            if status.isFile():
                yield status.getPath().toString(), dst
                return
            target_fs.mkdirs(self._path(dst))
            for child in self._fs.listStatus(status.getPath()):
                yield from prepare_copy_pairs(
                    child, f"{dst}/{child.getPath().getName()}"
                )

        # Nested functions are pickled by value, so executors do not need this package installed.
        def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
            root, uri_path = re.fullmatch(
                r"([^:]+:(?://[^/]*)?)(/.*)", uri, re.DOTALL
            ).groups()
            return fs.FileSystem.from_uri(root.replace("s3a:", "s3:") + quote(uri_path))

        def try_copy(pair: tuple[str, str]) -> Iterator[tuple[str, str, str]]:
            try:
                (src_fs, src), (dst_fs, dst) = map(resolve_uri, pair)
                with (
                    src_fs.open_input_stream(src, compression=None) as input_stream,
                    dst_fs.open_output_stream(dst, compression=None) as output_stream,
                ):
                    shutil.copyfileobj(input_stream, output_stream)
            except (OSError, ArrowException) as error:
                yield *pair, str(error)

        pairs = list(
            prepare_copy_pairs(self._fs.getFileStatus(self._path(path)), target)
        )
        failures = (
            self._context.parallelize(pairs, len(pairs) or 1)
            .flatMap(try_copy)
            .collect()
        )
        for *pair, reason in failures:
            _log.warning("%s is not copied in a task: %s", pair[0], reason)
            src, dst = map(self._path, pair)
            self._hadoop.FileUtil.copy(
                self._fs, src, target_fs, dst, False, True, self._configuration
            )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(
                self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            ).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(
            self._path(temp_path), self._path(path)
        ):
            self.remove_own(temp_path)
            raise FileExistsError(path)

    def publish(self, temp_path: str, path: str) -> None:
        """Rename a completed file to its final path, overwriting any existing file."""
        options = getattr(self._hadoop, "Options$Rename")
        overwrite = self._gateway.new_array(options, 1)
        overwrite[0] = options.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._configuration
        )
        src, dst = (
            self._fs.makeQualified(self._path(name)) for name in (temp_path, path)
        )
        context.rename(src, dst, overwrite)

    def remove_own(self, path: str) -> None:
        """Recursively delete a path. Use only for paths that this run generated and created."""
        self._fs.delete(self._path(path), True)

    def create_folder(self, folder: str) -> str:
        """Create a directory if it is missing and return its fully qualified path."""
        self._fs.mkdirs(self._path(folder))
        return self._fs.makeQualified(self._path(folder)).toString()

    def create_temporary(self, folder: str) -> None:
        """Create a directory that is deleted when the application exits."""
        self._fs.mkdirs(self._path(folder))
        self._fs.deleteOnExit(self._path(folder))
