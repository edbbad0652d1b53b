"""Fetching URLs on executors: listing pages, API responses and files.

Rows are spread so that at most `max_per_host` tasks talk to one host at a
time; every request has a timeout and a failed URL is reported in its own
row without stopping the others.  `download_to` fuses the fetch with an
atomic write, so file bytes go straight from the response to the landing
folder and never travel through Spark rows.  Any URL scheme the standard
library opens works (`http`, `https`, `file`).
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.session import ship_package
from almanac.sources import files

FETCH_SCHEMA = ("url string, http_status int, content binary, error string, "
                "fetched_at timestamp_ntz")
DOWNLOAD_SCHEMA = ("dest string, name string, url string, http_status int, n_bytes bigint, "
                   "effect string, error string")
# Sent with every request; some servers refuse clients without a User-Agent.
DEFAULT_HEADERS = {"User-Agent": "almanac-mirror/1.0"}


def _get(url: str, headers: dict, timeout: float) -> tuple[int | None, bytes | None, str | None]:
    req = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return getattr(resp, "status", None) or 200, resp.read(), None
    except urllib.error.HTTPError as exc:
        return exc.code, None, f"HTTP {exc.code}"
    except (urllib.error.URLError, OSError, ValueError) as exc:
        return None, None, f"{type(exc).__name__}: {exc}"


def spread_by_host(df: DataFrame, url_col: str, max_per_host: int) -> DataFrame:
    """Deal rows out so that at most `max_per_host` tasks serve one host."""
    host = F.regexp_extract(F.col(url_col), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)
    return df.repartition(host, F.pmod(F.xxhash64(url_col), F.lit(max_per_host)))


def fetch_urls(df: DataFrame, url_col: str = "url", headers: dict | None = None,
               timeout: float = 60.0, max_per_host: int = 4, on_error: str = "record") -> DataFrame:
    """One row per input url: status, body bytes (when 2xx), error, time.

    With `on_error="raise"` the first url that fails stops the job.
    """
    if on_error not in ("record", "raise"):
        raise ValueError(f"on_error is 'record' or 'raise', not {on_error!r}")
    ship_package(df.sparkSession)
    hdrs = {**DEFAULT_HEADERS, **(headers or {})}

    def run(batches):
        for pdf in batches:
            out = []
            for url in pdf[url_col]:
                status, body, error = _get(url, hdrs, timeout)
                ok = status is not None and 200 <= status < 300
                if not ok and on_error == "raise":
                    raise OSError(f"{url}: {error or status}")
                out.append((url, status, body if ok else None, error,
                            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(out, columns=["url", "http_status", "content", "error",
                                             "fetched_at"])

    return spread_by_host(df.select(url_col), url_col, max_per_host).mapInPandas(run, FETCH_SCHEMA)


def download_to(df: DataFrame, landing_root: str, headers: dict | None = None,
                timeout: float = 300.0, max_per_host: int = 4) -> DataFrame:
    """Fetch each (dest, name, url) row and write the body to
    `landing_root` + dest + '/' + name, whole or not at all.  A file already
    holding the same bytes is left alone.  One row per input row."""
    ship_package(df.sparkSession)
    hdrs = {**DEFAULT_HEADERS, **(headers or {})}

    def run(batches):
        for pdf in batches:
            out = []
            for dest, name, url in zip(pdf["dest"], pdf["name"], pdf["url"]):
                folder = landing_root.rstrip("/") + "/" + dest.lstrip("/")
                path = files.safe_join(folder, name)
                if path is None:
                    out.append((dest, name, url, None, None, "refused", "name leaves folder"))
                    continue
                status, body, error = _get(url, hdrs, timeout)
                if body is None or not (200 <= (status or 0) < 300):
                    out.append((dest, name, url, status, None, "failed", error))
                    continue
                try:
                    effect = files.write_if_changed(path, body)
                    out.append((dest, name, url, status, len(body), effect, None))
                except Exception as exc:
                    out.append((dest, name, url, status, None, "failed",
                                f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["dest", "name", "url", "http_status", "n_bytes",
                                             "effect", "error"])

    src = df.select("dest", "name", "url")
    return spread_by_host(src, "url", max_per_host).mapInPandas(run, DOWNLOAD_SCHEMA)


def list_landed(dests: DataFrame, landing_root: str) -> DataFrame:
    """(dest, name, size_bytes) for every regular file directly inside each
    landing folder, hidden and empty files included; a missing folder is empty."""
    ship_package(dests.sparkSession)

    def run(batches):
        for pdf in batches:
            out = []
            for dest in pdf["dest"]:
                folder = landing_root.rstrip("/") + "/" + dest.lstrip("/")
                out.extend((dest, name, size) for name, size in files.list_folder(folder))
            yield pd.DataFrame(out, columns=["dest", "name", "size_bytes"])

    return dests.select("dest").distinct().mapInPandas(
        run, "dest string, name string, size_bytes bigint")
