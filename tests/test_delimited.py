"""The padded delimited loader, including malformed lines and bad headers."""

import os

import pytest

from almanac.sources.delimited import load_series_files

# Made-up series file; the SHORT and LONG lines are corrupted on purpose.
HEADER = "series_id   \tyear\tperiod\t   value\tnote\n"
LINES = [
    "PRS30006032 \t2012\tQ01\t   1.5\t\n",
    "NEG\t2015\tQ01\t\t\n",
    "SP\t2014\tQ01\t   \t   \n",
    "BADNUM\t2014\tQ01\t-\t\n",
    "SHORT\t2014\n",
    "LONG\t2014\tQ01\t1.0\t\textra\n",
]


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_rows_malformed_and_profile(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    write(src, "a.tsv", HEADER + "".join(LINES))
    write(src, "b.tsv", HEADER)
    rows, bad, profile = load_series_files(spark, src, os.path.join(tmp_dir, "out"))
    got = sorted((tuple(r) for r in rows.collect()), key=str)
    assert got == sorted([("PRS30006032", "2012", "Q01", 1.5, None), ("NEG", "2015", "Q01", None, None),
                          ("SP", "2014", "Q01", None, ""), ("BADNUM", "2014", "Q01", None, None)], key=str)
    assert sorted(r.line for r in bad.collect()) == ["LONG\t2014\tQ01\t1.0\t\textra", "SHORT\t2014"]
    prof = {os.path.basename(r.file_path): (r.n_rows, r.n_corrupt) for r in profile.collect()}
    assert prof == {"a.tsv": (6, 2), "b.tsv": (0, 0)}


def test_missing_value_column_and_file(spark, tmp_dir):
    src = os.path.join(tmp_dir, "novalue")
    write(src, "a.tsv", "series_id\tyear\n" + "S\t2014\n")
    with pytest.raises(ValueError):
        load_series_files(spark, src, os.path.join(tmp_dir, "out"))
    with pytest.raises(Exception):
        load_series_files(spark, os.path.join(tmp_dir, "absent"), os.path.join(tmp_dir, "out2"))


def test_dotted_and_colliding_names(spark, tmp_dir):
    src = os.path.join(tmp_dir, "dotted")
    write(src, "a.tsv", "series.id\tvalue\n" + "S\t1\n")
    rows, _, _ = load_series_files(spark, src, os.path.join(tmp_dir, "o1"))
    assert rows.columns == ["series.id", "value"] and rows.first()[1] == 1.0
    src2 = os.path.join(tmp_dir, "collide")
    write(src2, "a.tsv", "value\t value \n" + "1\t2\n")
    with pytest.raises(ValueError):
        load_series_files(spark, src2, os.path.join(tmp_dir, "o2"))


def test_each_file_is_read_by_its_own_header(spark, tmp_dir):
    src = os.path.join(tmp_dir, "mixed")
    write(src, "a.tsv", "series_id\tvalue \tyear\n" + "A\t 1.5\t2014\n" + "\t\t\n")
    write(src, "b.tsv", "  value\tseries_id\n" + "2\tB\n" + "\n")
    write(src, "c.tsv", "")
    rows, bad, profile = load_series_files(spark, src, os.path.join(tmp_dir, "o"))
    got = sorted((tuple(r) for r in rows.select("series_id", "value", "year").collect()), key=str)
    assert got == sorted([("A", 1.5, "2014"), (None, None, None), ("B", 2.0, None)], key=str)
    assert [r.line for r in bad.collect()] == [""]
    assert {os.path.basename(r.file_path): (r.n_rows, r.n_corrupt) for r in profile.collect()} == {
        "a.tsv": (2, 0), "b.tsv": (2, 1)}


def test_a_bad_value_is_an_error_on_request(spark, tmp_dir):
    src = os.path.join(tmp_dir, "bad")
    write(src, "a.tsv", "series_id\tvalue\nA\t-\n")
    rows, _, _ = load_series_files(spark, src, os.path.join(tmp_dir, "o"), on_bad_value="raise")
    with pytest.raises(Exception, match="not a number"):
        rows.collect()
