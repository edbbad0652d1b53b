"""JSON validation, envelope records and snapshots on hand-built responses."""

import datetime as dt
import os

SCHEMA = ("response_id bigint, endpoint string, requested_at timestamp_ntz, http_status int, "
          "content_type string, body string")
T0 = dt.datetime(2020, 1, 1)


def responses(spark, rows):
    return spark.createDataFrame(
        [(i + 1, ep, T0 + dt.timedelta(days=d), st, "application/json", body)
         for i, (ep, d, st, body) in enumerate(rows)], SCHEMA)


def test_envelope_files(spark, tmp_dir):
    from almanac.sources.envelope import load_envelope_files, read_envelope_files

    folder = os.path.join(tmp_dir, "env")
    os.makedirs(folder)
    # Made-up envelope files: one line, indented, empty data, broken.
    docs = {"a.json": '{"meta": {"rows": 2}, "data": [{"Year": 2012, "Population": 90.0}, '
                      '{"Year": "2013", "Population": 100}]}',
            "b.json": '{\n  "data": [\n    {"Year": 2014, "Population": 110, "Nation": "N"}\n  ]\n}\n',
            "c.json": '{"data": []}', "d.json": '{"data": [{"Year": 2015'}
    for name, text in docs.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    valid = {os.path.basename(r.file_path): r.is_json for r in read_envelope_files(spark, folder).collect()}
    assert valid == {"a.json": True, "b.json": True, "c.json": True, "d.json": False}
    got = sorted((os.path.basename(r.file_path), r.year, r.population, r.nation)
                 for r in load_envelope_files(spark, folder).collect())
    assert got == [("a.json", 2012, 90, None), ("a.json", 2013, 100, None), ("b.json", 2014, 110, "N")]
