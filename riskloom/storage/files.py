"""File listing, renames and small metadata files on any Hadoop-compatible file system."""

import json
import logging
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


class Files:
    """Wraps the Hadoop FileSystem API, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._name_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to ``folder``."""
        fs, hadoop_path = self._locate(f"{folder}/{pattern}")
        depth = pattern.count("/") + 1
        paths = (
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def modification_times(self, folder: str, pattern: str = "*") -> dict[str, float]:
        """Map the name of each matching folder entry to its modification time in Unix seconds."""
        fs, hadoop_path = self._locate(folder)
        entries = fs.listStatus(hadoop_path, self._name_filter(pattern))
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they don't exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` rather than overwriting the target."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Create a small JSON file atomically."""
        temp_path = f"{posixpath.dirname(path)}/.draft-{uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def folder_until_exit(self, parent: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = f"{parent}/{uuid4().hex}"
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return folder

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder, yield its path and delete it when the context exits."""
        folder = f"{parent}/{uuid4().hex}"
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)
        try:
            yield folder
        finally:
            fs.delete(hadoop_path, True)

    @contextmanager
    def marker(self, folder: str, heartbeat_seconds: float) -> Iterator[str]:
        """Create an empty marker file, yield its unique name and delete it when the context exits.

        A heartbeat thread rewrites the file, so its age shows whether its owner is still alive.
        """
        name, stop_event = uuid4().hex, Event()
        fs, hadoop_path = self._locate(f"{folder}/{name}")
        fs.create(hadoop_path, False).close()

        def run_heartbeat() -> None:
            while not stop_event.wait(heartbeat_seconds):
                try:
                    fs.create(hadoop_path, True).close()
                except Py4JJavaError as error:
                    log.warning("could not renew %s/%s: %s", folder, name, error)

        heartbeat_thread = Thread(target=run_heartbeat, daemon=True)
        heartbeat_thread.start()
        try:
            yield name
        finally:
            stop_event.set()
            heartbeat_thread.join()
            fs.delete(hadoop_path, False)
