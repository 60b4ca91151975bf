"""Access shared storage from within a Spark task."""

from __future__ import annotations

import re

from pyarrow import fs


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
