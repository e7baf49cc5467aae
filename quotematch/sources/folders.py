"""List, read and write files by exact name from within Spark tasks.

Spark's built-in file sources ignore names starting with `_` or `.`, skip empty files, treat some
characters as glob wildcards and fail on others. Mail archives contain all of these cases. Paths
here are bytes relative to the root directory, since file names may not be valid UTF-8.
"""

import os
import posixpath
import re
import stat
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote_to_bytes, urlsplit

from pyarrow import fs


class FileEntry(NamedTuple):
    """File or subdirectory metadata. A file's `stamp` changes whenever its content may have changed.

    `is_folder` is None until the metadata has been fetched; see `stat_entry`.
    """

    raw_path: bytes
    is_folder: bool | None = False
    byte_count: int | None = None
    modified_micros: int | None = None
    stamp: str | None = None
    read_error: str | None = None


class MountedFolder:
    """A directory mounted at the same local path on every executor."""

    def __init__(self, uri: str):
        self._root = unquote_to_bytes(urlsplit(uri).path or "/")

    def _full(self, path: bytes) -> bytes:
        return posixpath.normpath(posixpath.join(self._root, path))

    def entry(self, path: bytes) -> FileEntry:
        """Stat `path`, following symlinks. Raise OSError for a symlink to an ancestor directory."""
        full_path = self._full(path)
        status = os.stat(full_path)
        if stat.S_ISDIR(status.st_mode):
            ancestors = (
                full_path[: slash.end()] for slash in re.finditer(b"/", full_path)
            )
            if (
                path
                and os.path.islink(full_path)
                and any(os.path.samefile(full_path, parent) for parent in ancestors)
            ):
                raise OSError("the link leads back to a folder that holds it")
            return FileEntry(path, is_folder=True)
        if not stat.S_ISREG(status.st_mode):
            raise OSError("it is not a regular file")
        stamp = f"{status.st_size} {status.st_mtime_ns} {status.st_ctime_ns}"
        return FileEntry(path, False, status.st_size, status.st_mtime_ns // 1000, stamp)

    def entries(self, dir_path: bytes) -> Iterator[FileEntry]:
        """List entries without metadata, since each stat costs a round trip on a network mount."""
        prefix = posixpath.join(dir_path, b"")
        with os.scandir(self._full(dir_path)) as children:
            for child in children:
                yield FileEntry(prefix + child.name, is_folder=None)

    def read(self, path: bytes) -> bytes:
        with open(self._full(path), "rb") as file:
            return file.read()

    def add(self, path: bytes, content: bytes, modified_micros: int | None) -> None:
        """Write a file atomically, skipping it if the path already exists."""
        if os.path.lexists(target := self._full(path)):
            return
        os.makedirs(posixpath.dirname(target), exist_ok=True)
        with open(temp_path := self._full(_temp_sibling_path(path)), "xb") as file:
            file.write(content)
        if modified_micros is not None:
            os.utime(temp_path, ns=(1000 * modified_micros,) * 2)
        os.rename(temp_path, target)


class RemoteFolder:
    """A directory in HDFS or an object store, accessed via Arrow. A file's mtime is always its write time."""

    def __init__(self, uri: str):
        self._system, root = fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
        self._root = root.rstrip("/")

    def _full(self, path: bytes) -> str:
        return f"{self._root}/{path.decode()}".rstrip("/")

    def _described(self, info: fs.FileInfo) -> FileEntry:
        path = info.path.removeprefix(self._root).lstrip("/").encode()
        if info.type == fs.FileType.Directory:
            return FileEntry(path, is_folder=True)
        return FileEntry(
            path,
            False,
            info.size,
            (info.mtime_ns or 0) // 1000,
            f"{info.size} {info.mtime_ns}",
        )

    def entry(self, path: bytes) -> FileEntry:
        info = self._system.get_file_info(self._full(path))
        if info.type == fs.FileType.NotFound:
            raise FileNotFoundError("no such file or folder")
        return self._described(info)

    def entries(self, dir_path: bytes) -> Iterator[FileEntry]:
        return map(
            self._described,
            self._system.get_file_info(fs.FileSelector(self._full(dir_path))),
        )

    def read(self, path: bytes) -> bytes:
        with self._system.open_input_file(self._full(path)) as file:
            return file.read()

    def add(self, path: bytes, content: bytes, _modified_micros: int | None) -> None:
        if (
            self._system.get_file_info(target := self._full(path)).type
            != fs.FileType.NotFound
        ):
            return
        self._system.create_dir(posixpath.dirname(target))
        temp_path = self._full(_temp_sibling_path(path))
        with self._system.open_output_stream(temp_path, compression=None) as file:
            file.write(content)
        self._system.move(temp_path, target)


Folder = MountedFolder | RemoteFolder


def _temp_sibling_path(path: bytes) -> bytes:
    return posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.part".encode())


def open_folder(uri: str) -> Folder:
    return MountedFolder(uri) if uri.startswith("file:") else RemoteFolder(uri)


def stat_entry(folder: Folder, path: bytes) -> FileEntry:
    """Return the metadata for a listed path, or a file entry with `read_error` if the stat fails."""
    try:
        return folder.entry(path)
    except OSError as error:
        return FileEntry(path, read_error=explain(error))


def explain(error: OSError) -> str:
    return f"cannot be read: {error.strerror or error}"
