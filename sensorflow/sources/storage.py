"""Single files in a shared folder, by name: for what Spark's own writers and readers cannot name or see.

Works on local and mounted paths and on every store that has a URI scheme
known to Arrow, from tasks as well as from the session's process.
"""

from __future__ import annotations

import os
import re
import uuid

from pyarrow import fs


def plain_path(path: str) -> str:
    """A path as the file columns show it: without a ``file:`` scheme, without a closing slash."""
    return re.sub(r"^file:/*", "/", path).rstrip("/")


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``folder``, and the folder's path in it."""
    folder = plain_path(folder)
    return fs.FileSystem.from_uri(folder if "://" in folder else os.path.abspath(folder))


def write_file(store: fs.FileSystem, path: str, content: bytes) -> None:
    """Write a file whole or not at all; one of the same name is replaced.

    The content goes to a hidden name first, so no reader sees half a file
    and a task that runs again leaves the same single file.
    """
    folder, name = path.rsplit("/", 1)
    store.create_dir(folder, recursive=True)
    part = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(content)
    store.move(part, path)


def remove_own_folder(folder: str) -> None:
    """Remove a folder that the caller made in this run, if it is there."""
    store, path = file_system(folder)
    if store.get_file_info(path).type != fs.FileType.NotFound:
        store.delete_dir(path)
