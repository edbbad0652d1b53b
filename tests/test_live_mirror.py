"""Mirroring from a live source, using file:// URLs in a private folder."""

import os

import pytest

from almanac.plans import mirror
from almanac.sources import fetch


def make_source(root, names):
    src = os.path.join(root, "src")
    os.makedirs(src, exist_ok=True)
    for n in names:
        with open(os.path.join(src, n), "w") as fh:
            fh.write(f"content of {n}\n")
    links = "".join(f'<a href="{n}">{n}</a>\n' for n in names)
    with open(os.path.join(src, "index.html"), "w") as fh:
        fh.write(f'<html><a href="../">../</a><a href="?C=N;O=D">Name</a>{links}</html>')
    return "file://" + src + "/"


def listings(spark, base, dest="/mirror/x"):
    return spark.createDataFrame([(base, dest, base + "index.html")],
                                 "base_url string, dest string, listing_url string")


def test_fetch_reports_each_url(spark, tmp_dir):
    base = make_source(tmp_dir, ["a.txt"])
    df = spark.createDataFrame([(base + "a.txt",), (base + "missing.txt",)], "url string")
    got = {r.url.rsplit("/", 1)[1]: (r.http_status, r.content, r.error is None)
           for r in fetch.fetch_urls(df).collect()}
    assert got["a.txt"] == (200, b"content of a.txt\n", True)
    assert got["missing.txt"][1] is None and got["missing.txt"][2] is False


def test_mirror_adds_deletes_and_is_idempotent(spark, tmp_dir):
    base = make_source(tmp_dir, ["a.txt", "b.data.0.Current"])
    landing = os.path.join(tmp_dir, "landing")
    folder = landing + "/mirror/x"
    os.makedirs(folder + "/keepdir")
    for n, text in [("stale.txt", "old"), ("_hidden.txt", "h"), ("a.txt", "content of a.txt\n")]:
        with open(os.path.join(folder, n), "w") as fh:
            fh.write(text)
    status = mirror.mirror_from_source(spark, listings(spark, base), landing,
                                       os.path.join(tmp_dir, "run1")).collect()
    got = {(r.name, r.action, r.status) for r in status}
    assert got == {("a.txt", "keep", "unchanged"), ("b.data.0.Current", "add", "ok"),
                   ("stale.txt", "delete", "deleted"), ("_hidden.txt", "delete", "deleted")}
    # Stale files stay on disk and are listed in the run's deletion manifest.
    assert sorted(os.listdir(folder)) == ["_hidden.txt", "a.txt", "b.data.0.Current", "keepdir",
                                          "stale.txt"]
    manifest = spark.read.parquet(os.path.join(tmp_dir, "run1", "deletions")).collect()
    assert {(r.name, r.effect) for r in manifest} == {("stale.txt", "listed"),
                                                      ("_hidden.txt", "listed")}
    again = mirror.mirror_from_source(spark, listings(spark, base), landing,
                                      os.path.join(tmp_dir, "run2")).collect()
    assert {(r.name, r.action, r.status) for r in again} == {
        ("a.txt", "keep", "unchanged"), ("b.data.0.Current", "keep", "unchanged"),
        ("stale.txt", "delete", "deleted"), ("_hidden.txt", "delete", "deleted")}


def test_failed_file_and_empty_listing(spark, tmp_dir):
    base = make_source(tmp_dir, ["a.txt"])
    with open(os.path.join(tmp_dir, "src", "index.html"), "a") as fh:
        fh.write('<a href="ghost.txt">ghost</a>')
    landing = os.path.join(tmp_dir, "landing")
    status = {(r.name, r.status) for r in mirror.mirror_from_source(
        spark, listings(spark, base), landing, os.path.join(tmp_dir, "r1")).collect()}
    assert status == {("a.txt", "ok"), ("ghost.txt", "failed")}
    with open(os.path.join(tmp_dir, "src", "index.html"), "w") as fh:
        fh.write("<html>nothing listed</html>")
    status = {(r.name, r.action, r.status) for r in mirror.mirror_from_source(
        spark, listings(spark, base), landing, os.path.join(tmp_dir, "r2")).collect()}
    assert status == {("a.txt", "delete", "refused")}
    assert os.listdir(landing + "/mirror/x") == ["a.txt"]
    bad = spark.createDataFrame([(base, "/mirror/y", base + "nope.html")],
                                "base_url string, dest string, listing_url string")
    rows = mirror.mirror_from_source(spark, bad, landing, os.path.join(tmp_dir, "r3")).collect()
    assert [(r.dest, r.action, r.status) for r in rows] == [("/mirror/y", "error", "failed")]


def test_a_strict_fetch_stops_at_a_failure(spark, tmp_dir):
    with open(f"{tmp_dir}/there", "w") as file:
        file.write("x")
    urls = spark.createDataFrame([(f"file://{tmp_dir}/there",), (f"file://{tmp_dir}/missing",)], "url string")
    assert sorted(r.content is None for r in fetch.fetch_urls(urls).collect()) == [False, True]
    with pytest.raises(Exception, match="missing"):
        fetch.fetch_urls(urls, on_error="raise").collect()
