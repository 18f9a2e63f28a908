"""Small-file I/O and directory listings on any file system accessible to Spark."""

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable
from threading import RLock
from typing import Any
from weakref import WeakMethod

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

_GLOB_CHARACTERS = "\\*?[]{}"


def glob_escaped(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return "".join(f"\\{c}" if c in _GLOB_CHARACTERS else c for c in path)


class Folder:
    """A directory on a Hadoop file system. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._new_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def address(self) -> str:
        """The fully qualified URI, independent of how the path was specified."""
        return self._fs.makeQualified(self._new_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._fs.exists(self._new_path(self / name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._new_path(self / name)).getLength()

    def glob(self, pattern: str, depth: int | None = None) -> list[str]:
        """Return sorted matches, keeping the last ``depth`` segments (default: the pattern's)."""
        statuses = self._fs.globStatus(
            self._new_path(f"{glob_escaped(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        # Concatenate the paths in the JVM to avoid one Py4J call per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        depth = depth or pattern.count("/") + 1
        return sorted(
            "/".join(line.split("/")[-depth:]) for line in listing.split("\n")
        )

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._new_path(self / name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a new file atomically. If two writers race, one fails."""
        is_local = self._fs.getScheme() == "file"
        fs = self._fs.getRawFileSystem() if is_local else self._fs
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = fs.create(self._new_path(self / temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not is_local:
            self.reveal(temp_name, name)
            return
        # A local rename overwrites its target, whereas a hard link fails if the target exists.
        src, dst = (
            fs.pathToFile(self._new_path(self / n)).toPath() for n in (temp_name, name)
        )
        nio_files = getattr(self._jvm, "java.nio.file.Files")
        try:
            nio_files.createLink(dst, src)
        except Py4JJavaError:
            self.reveal(temp_name, name)
        finally:
            nio_files.deleteIfExists(src)

    def reveal(self, temp_name: str, name: str) -> None:
        """Rename a fully written temporary file or directory, failing if the target exists."""
        paths = (self._new_path(self / n) for n in (temp_name, name))
        if self.exists(name) or not self._fs.rename(*paths):
            raise FileExistsError(f"{self / name} was made by another writer")


class ManagedFolder(Folder):
    """A directory with a unique random name. The library never deletes any other kind."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/chainfold-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._new_path(self.path), True)


class StateFile:
    """A small JSON document stored as numbered versions. The highest version is current."""

    # Keyed by URI, so all instances for the same file in this process share a lock and listeners.
    _locks: dict[str, RLock] = {}
    _listeners: dict[str, list[WeakMethod]] = defaultdict(list)

    def __init__(self, spark: SparkSession, path: str, initial: dict[str, Any]):
        self._folder = Folder(spark, path)
        self._address = self._folder.address
        self._lock = self._locks.setdefault(self._address, RLock())
        names = self._folder.glob("[0-9]*.json")
        self._version = int(names[-1].removesuffix(".json")) if names else 0
        self._document = json.loads(self._folder.read(names[-1])) if names else initial

    @property
    def known(self) -> dict[str, Any]:
        """The cached state last read or written by this instance. It must not be modified."""
        return self._document

    def current(self) -> dict[str, Any]:
        """Refresh ``known`` with any versions from other writers and return it."""
        with self._lock:
            while self._folder.exists(self._next_name()):
                self._document = json.loads(self._folder.read(self._next_name()))
                self._version += 1
            return self._document

    def update[T](
        self, mutate: Callable[[dict[str, Any]], T], announce: bool = False
    ) -> T:
        """Apply ``mutate`` to a copy of the state and, on success, save it as the next version.

        If another process writes that version first, ``mutate`` is retried on the new state.
        """
        with self._lock:
            while True:
                new_state = json.loads(json.dumps(self.current()))
                result = mutate(new_state)
                if new_state == self._document:
                    return result
                try:
                    self._folder.create(
                        self._next_name(), json.dumps(new_state).encode()
                    )
                    break
                except FileExistsError:
                    logger.debug("another process has changed %s", self._address)
            self._document, self._version = new_state, self._version + 1
        if announce:
            self._announce()
        return result

    def listen(self, listener: Callable[[], object]) -> None:
        """Register a bound method, held weakly, to run after announced updates in this process."""
        listeners = self._listeners[self._address]
        listeners.append(WeakMethod(listener, listeners.remove))

    def _announce(self) -> None:
        """Notify listeners. The update is already saved, so errors must not fail the writer."""
        for listener in filter(
            None, [ref() for ref in [*self._listeners[self._address]]]
        ):
            try:
                listener()
            except Exception:
                logger.exception("a listener to %s failed", self._address)

    def _next_name(self) -> str:
        return f"{self._version + 1:012d}.json"
