"""File effects run on executors: atomic writes, the deletion manifest, inventory.

Each helper works on one pandas batch inside `mapInPandas`, so the work is
spread over the cluster and nothing passes through the Spark driver.  Paths
are on storage every executor sees (a shared mount).  Writes go to a
temporary name in the target folder and are renamed into place, so a file is
either whole or absent; re-running after a stop finds finished files and
skips them.
"""

from __future__ import annotations

import os
import re
import tempfile


def local_path(path: str) -> str:
    """`path` without a leading `file:`; other schemes are refused, as a plain
    write would end up on the disk of one machine."""
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*://", path):
        raise ValueError(f"files are written to folders that every machine has mounted, not to {path}")
    return path


def safe_join(folder: str, name: str) -> str | None:
    """Path of `name` directly inside `folder`, or None if either leads elsewhere."""
    if ".." in folder.split("/") or not name or name in (".", "..") or "/" in name or "\\" in name or "\0" in name:
        return None
    return os.path.join(folder, name)


def write_atomic(path: str, data: bytes) -> None:
    path = local_path(path)
    folder = os.path.dirname(path)
    os.makedirs(folder, exist_ok=True)
    fd, tmp = tempfile.mkstemp(prefix=".part-", dir=folder)
    try:
        with os.fdopen(fd, "wb") as fh:
            fh.write(data)
        os.replace(tmp, path)
    except BaseException:
        if os.path.exists(tmp):
            os.unlink(tmp)
        raise


def write_if_changed(path: str, data: bytes) -> str:
    """Write `data` unless the file already holds it; returns the outcome."""
    try:
        with open(local_path(path), "rb") as fh:
            if fh.read() == data:
                return "unchanged"
    except FileNotFoundError:
        pass
    write_atomic(path, data)
    return "written"


def stale_file_entry(folder: str, name: str) -> str:
    """Check a stale name for the deletion manifest.

    The library never removes files it did not write in the same run; stale
    files are listed in the run's manifest for the storage's retention
    tooling.  Only regular files directly inside `folder` qualify: a name
    leaving the folder, or naming a directory, is refused.
    """
    path = safe_join(folder, name)
    if path is None:
        return "refused"
    if os.path.isdir(path) and not os.path.islink(path):
        return "refused"
    return "listed"


def list_folder(folder: str) -> list[tuple[str, int]]:
    """Every regular file directly inside `folder` with its size, hidden and
    empty ones included; a missing folder is empty."""
    try:
        entries = list(os.scandir(local_path(folder)))
    except FileNotFoundError:
        return []
    out = []
    for e in entries:
        if e.is_file(follow_symlinks=False) and not e.name.startswith(".part-"):
            out.append((e.name, e.stat(follow_symlinks=False).st_size))
    return out
