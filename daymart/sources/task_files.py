"""Single files in a shared folder, opened by the Python code of a task."""

from __future__ import annotations

import posixpath
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that ``folders.qualified`` gave, and its path there.

    Files of a mounted file system are read through a memory map.
    """
    scheme, _, rest = folder.partition(":")
    file_system, path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
    return (
        fs.LocalFileSystem(use_mmap=True) if scheme == "file" else file_system
    ), path


def write_file_atomically(
    file_system: fs.FileSystem, path: str, content: bytes | pa.Buffer
) -> None:
    """Write a file that appears whole or not at all, so that the task can be retried."""
    draft = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(draft, compression=None) as stream:
        stream.write(content)
    file_system.move(draft, path)
