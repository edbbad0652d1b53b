"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job benefits from.  AQE re-plans joins and coalesces small
# shuffle partitions at run time; skew-join splitting guards hot keys.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column doubles the time to build a
    # query; set this to true to see those lines in error messages.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # JSON allows repeated object keys (the last one wins); accept them.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "almanac",
                  conf: dict | None = None) -> SparkSession:
    """Return a session with the defaults above; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors and the Spark driver share, as configured.

    That is `spark.checkpoint.dir`, with its URI scheme kept.  A session that
    runs in a single process may leave it unset: a private folder is then made
    and registered.  On a cluster an unset folder is an error, because tables
    written to one machine's disk are missing on the others.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="almanac-work-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for tables and files that jobs write, under the shared folder."""
    path = "/".join([shared_dir(spark), "almanac", *parts])
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        path = local
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED_KEY = "almanac.pyfile"
_DIGEST: list[str] = []


def _sources() -> list[str]:
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    found = []
    for folder, _, names in os.walk(pkg_dir):
        for name in sorted(names):
            if name.endswith((".py", ".sql")):
                found.append(os.path.join(folder, name))
    return sorted(found)


def build_digest() -> str:
    """Digest of this package's sources, naming the build that wrote a state folder."""
    if not _DIGEST:
        import hashlib

        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        h = hashlib.sha256()
        for path in _sources():
            with open(path, "rb") as fh:
                h.update(os.path.relpath(path, pkg_dir).encode() + b"\0" + fh.read())
        _DIGEST.append(h.hexdigest())
    return _DIGEST[0]


def job_folder(spark: SparkSession, kind: str, root: str, *parts: str) -> str:
    """State and output folder of a job run over the tables under `root`.

    The folder is named for the input root and the library build, so re-runs
    of the same build resume their own state (checkpoints, progress, plans)
    while a new build never picks up state written by another.
    """
    import hashlib

    tag = hashlib.sha256(f"{root.rstrip('/')}|{build_digest()}".encode()).hexdigest()[:16]
    return work_dir(spark, kind, tag, *parts)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Jobs that run Python on executors (`mapInPandas`, pandas UDFs) call this.
    The package is zipped once per application into the shared work folder and
    added with `addPyFile`, which distributes it to every executor.
    """
    if spark.conf.get(_SHIPPED_KEY, None):
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    sources = _sources()
    folder = work_dir(spark, "pyfiles")
    if "://" in folder:
        # The code zip is written with local file calls; when the work folder
        # is a remote URI it goes to a folder on the Spark driver instead, and
        # `addPyFile` ships it to the executors from there.
        folder = tempfile.mkdtemp(prefix="almanac-pyfiles-")
    target = os.path.join(folder, f"almanac-{build_digest()[:16]}.zip")
    if not os.path.exists(target):
        tmp = target + f".{os.getpid()}.tmp"
        with zipfile.ZipFile(tmp, "w", zipfile.ZIP_DEFLATED) as zf:
            for path in sources:
                zf.write(path, os.path.relpath(path, os.path.dirname(pkg_dir)))
        os.replace(tmp, target)
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_KEY, target)
