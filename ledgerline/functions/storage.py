"""File-system access for driver- and executor-side file checks (``pyarrow.fs``)."""

from __future__ import annotations

from ledgerline.functions.shipping import ship_by_value

ship_by_value(__name__)


def filesystem_for(path: str):
    """``(filesystem, path)`` for a local path, a ``file:`` URI or any URI pyarrow knows.

    Spark's names for S3 addresses (``s3a``, ``s3n``) are understood too.
    """
    from pyarrow import fs

    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return fs.LocalFileSystem(), local
    if path.startswith(("s3a://", "s3n://")):
        path = "s3://" + path.split("://", 1)[1]
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def list_dirs(path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    from pyarrow import fs

    filesystem, base = filesystem_for(path)
    infos = filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
    return [i.base_name for i in infos if i.type == fs.FileType.Directory]


def exists(path: str) -> bool:
    """True when ``path`` names an existing file or folder."""
    from pyarrow import fs

    filesystem, local = filesystem_for(path)
    return filesystem.get_file_info(local).type != fs.FileType.NotFound
