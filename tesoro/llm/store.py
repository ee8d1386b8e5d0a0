"""Read and write files of the shared folder from inside Spark's Python tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path for a local path or a URI of any store that Arrow knows (file, hdfs, s3, gs, ...)."""
    local = re.fullmatch(r"(?:file:/*)?(/.*)|file:/+(.*)", path)
    if local:
        return fs.LocalFileSystem(), local[1] or f"/{local[2]}"
    return fs.FileSystem.from_uri(path)
