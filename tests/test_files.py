"""Files on shared folders: what counts as one, and what is refused."""

import os

import pytest

from almanac.sources import files


def test_a_remote_address_never_becomes_a_local_folder(tmp_dir, monkeypatch):
    monkeypatch.chdir(tmp_dir)
    with pytest.raises(ValueError):
        files.write_if_changed("s3a://bucket/landing/x.txt", b"x")
    with pytest.raises(ValueError):
        files.list_folder("hdfs://host/landing")
    assert os.listdir(tmp_dir) == []


def test_a_file_address_is_a_plain_path(tmp_dir):
    assert files.write_if_changed(f"file://{tmp_dir}/x.txt", b"x") == "written"
    assert files.write_if_changed(f"{tmp_dir}/x.txt", b"x") == "unchanged"
    assert files.list_folder(f"file:{tmp_dir}") == [("x.txt", 1)]


def test_no_path_leads_out_of_the_landing_folder():
    assert files.safe_join("/landing/a", "x.txt") == "/landing/a/x.txt"
    assert files.safe_join("/landing/../etc", "x.txt") is None
    assert files.safe_join("/landing/a", "../x.txt") is None
