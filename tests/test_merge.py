"""The keyed merge after a stop in the middle of a partition swap."""

import os

from almanac.operators.merge import SWAPPED, merge_batch


def test_a_swap_cut_short_loses_no_key(spark, tmp_dir):
    table, staging = f"{tmp_dir}/table", f"{tmp_dir}/staging"

    def merge(rows):
        batch = spark.createDataFrame(rows, "key string, at long, value long, part string")
        merge_batch(spark, table, staging, batch, ["key"], ["at"], ["value", "part"], "part")

    merge([("a", 1, 10, "x"), ("b", 1, 20, "x"), ("c", 1, 30, "y")])
    merge([("a", 2, 11, "x")])
    # The state that a stop leaves: partition x is gone and its new files are not in place.
    os.rename(f"{table}/part=x", f"{tmp_dir}/gone")
    os.unlink(f"{staging}/{SWAPPED}")
    merge([("a", 3, 12, "x")])
    got = {(r.key, r.value) for r in spark.read.parquet(table).collect()}
    assert got == {("a", 12), ("b", 20), ("c", 30)}
