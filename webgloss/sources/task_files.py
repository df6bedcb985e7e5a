"""File access for Python tasks on executors, which cannot use the JVM's Hadoop file systems."""

from __future__ import annotations

import re

from pyarrow import fs

_QUALIFIED_PATH_PATTERN = re.compile(r"(\w+):(?://([^/]*))?(/.*)", re.DOTALL)
# Hadoop URI schemes mapped to their Arrow equivalents, where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path from ``storage.qualify_path`` to an Arrow file system and a path within it."""
    scheme, authority, uri_path = _QUALIFIED_PATH_PATTERN.fullmatch(path).groups("")
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, root.rstrip("/") + uri_path
