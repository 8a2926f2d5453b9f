"""Files that tasks write themselves, in a folder that all executors share."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it, made if missing."""
    system, path = fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))
    system.create_dir(path, recursive=True)
    return system, path


def open_file(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def new_name(kind: str, part: int, suffix: str) -> str:
    """A name of its own for each task attempt, so that a repeated or speculative task never writes to another's file."""
    return f"{kind}-{part:06d}-{uuid.uuid4().hex[:12]}{suffix}"
