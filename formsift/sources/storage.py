"""Files as a task reaches them: through Arrow's file systems, which can read any range of bytes."""

import re

from pyarrow import fs

_URI = re.compile(r"(?:([a-z][a-z0-9]*):(?://([^/]*))?)?(.*)", re.DOTALL)

# Schemes that Hadoop and Arrow spell differently.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that serves a full path in Hadoop's spelling, which escapes nothing, and the path within it."""
    scheme, authority, path = _URI.fullmatch(uri).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    file_system, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    )
    return file_system, root.rstrip("/") + path
