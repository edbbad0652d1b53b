"""Padded delimited series files, each read by its own header line.

Files of one load may differ in the order and number of their columns.  The
lines are stored once with the file they came from; headers, rows, malformed
lines and counts are all derived from that table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions import text as T

# The column that every series file must have.
VALUE = "value"


def _split(line: str, sep: str) -> Column:
    return F.split(line, f"\\Q{sep}\\E", -1)


def read_headers(lines: DataFrame, sep: str) -> DataFrame:
    """Each file's column names, stripped of white space, and where its header is.

    Raises when two names of a file are equal or its value column is missing.
    """
    first = F.min(F.struct("at", "line")).alias("first")
    stripped = F.transform(_split("first.line", sep), lambda n: F.regexp_replace(n, r"\A\s+|\s+\z", ""))
    headers = (lines.where("first_block").groupBy("file_path").agg(first)
               .select("file_path", F.col("first.at").alias("header_at"), stripped.alias("names")))
    unfit = headers.where((F.size(F.array_distinct("names")) < F.size("names"))
                          | ~F.array_contains("names", VALUE)).first()
    if unfit:
        raise ValueError(f"{unfit.file_path} needs one column {VALUE!r} and no name twice; found {unfit.names}")
    return headers


def _cleaned(field: Column, name: str, on_bad_value: str) -> Column:
    """An empty field is null; others lose their padding, and a value becomes a number."""
    text = T.strip_spaces(T.empty_to_null(field))
    if name != VALUE:
        return text
    if on_bad_value == "raise":
        text = F.when(T.is_unparseable(text), F.raise_error(F.concat(F.lit("not a number: "), text)).cast("string")
                      ).otherwise(text)
    return T.double_value(text)


def load_series_files(spark: SparkSession, paths: Sequence[str] | str, out_dir: str, sep: str = "\t",
                      file_col: str | None = None, on_bad_value: str = "null"
                      ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store the files' lines under `out_dir` and return (rows, malformed, profile).

    * rows: one typed row per line with as many fields as its file's header,
      repeats kept, with the columns of all files; a column that a file lacks is
      null.  `file_col` names an extra column for the file's path.
    * malformed: (file_path, line) for lines with another number of fields.
    * profile: (file_path, n_rows, n_corrupt) per file with a header.  Spark
      passes over files of zero bytes, so they do not appear.

    A value that is not a number is null, or an error if `on_bad_value` is "raise".
    """
    (spark.read.text(paths)
     .select(F.col("_metadata.file_path").alias("file_path"),
             (F.col("_metadata.file_block_start") == 0).alias("first_block"),
             F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
     .write.mode("overwrite").parquet(f"{out_dir}/lines"))
    lines = spark.read.parquet(f"{out_dir}/lines")
    headers = read_headers(lines, sep)
    # One row per distinct column name: as many as the result has columns.
    names = [r.name for r in headers.select(F.posexplode("names").alias("place", "name"))
             .groupBy("name").agg(F.min("place").alias("place")).orderBy("place", "name").collect()]
    parsed = (lines.join(headers, "file_path").where("at <> header_at")
              .select("file_path", "line", "names", _split("line", sep).alias("fields"))
              .withColumn("whole", F.size("fields") == F.size("names")))
    columns = [_cleaned(F.get("fields", F.array_position("names", F.lit(n)).cast("int") - 1), n, on_bad_value).alias(n)
               for n in names]
    rows = parsed.where("whole").select(*columns, *([F.col("file_path").alias(file_col)] if file_col else []))
    malformed = parsed.where("not whole").select("file_path", "line")
    counts = parsed.groupBy("file_path").agg(F.count("*").alias("n_rows"), F.count_if(~F.col("whole")).alias("n_corrupt"))
    profile = headers.select("file_path").join(counts, "file_path", "left").na.fill(0, ["n_rows", "n_corrupt"])
    return rows, malformed, profile
