"""Opening the session's storage paths from Python tasks."""

from __future__ import annotations

import re

import pyarrow.fs as pafs


def arrow_uri(path: str) -> str:
    """The URI by which Arrow knows a path that Hadoop accepts: ``s3a://`` is ``s3://``, ``file:/x`` is ``file:///x``."""
    if not re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", path):
        return f"file://{path}"
    path = re.sub(r"^s3[an]://", "s3://", path)
    return re.sub(r"^file:/+", "file:///", path)


def open_filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """Arrow's filesystem for ``path`` and the path within it."""
    return pafs.FileSystem.from_uri(arrow_uri(path))
