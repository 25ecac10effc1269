"""Raw text files as an ordered feed of lines.

``spark.read.text`` splits large files across tasks and does not number the
lines. Each line gets its number from its index inside its split (read
sequentially by one task) plus the number of lines in all earlier splits, ordering
files by path and splits by byte offset. The split table has one row per split, so
the offset step never touches line data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``seq, arrival_time, file, line_no, line`` for text file(s) at ``path``.

    ``seq`` numbers all lines from 1 by file path, ``line_no`` those of a file. A
    file arrives as a whole, at its modification time. Lines end in LF or CRLF;
    another CR belongs to its line. A last line without an ending counts.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"), F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_modification_time").alias("arrival_time"), F.monotonically_increasing_id().alias("_row"))
    splits = raw.groupBy("file", "_block", "_size").agg(
        F.count("*").alias("_n"), F.min("_row").alias("_first"), F.sum(F.octet_length("line") + 1).alias("_bytes"))
    earlier, own = Window.orderBy("file", "_block"), Window.partitionBy("file")
    before = lambda w: F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = splits.select("file", "_block", "_first", before(earlier).alias("_earlier"), before(own.orderBy("_block")).alias("_above"),
                           F.sum("_n").over(own).alias("_lines"), (F.sum("_bytes").over(own) > F.col("_size")).alias("_open"))
    index = F.col("_row") - F.col("_first") + 1
    # Only the last line of a file can lack its line feed; a CR before the end of the file is text.
    ended = ~F.col("_open") | (F.col("_above") + index < F.col("_lines"))
    line = F.when(ended, F.regexp_replace("line", r"\r\z", "")).otherwise(F.col("line"))
    return raw.join(places, ["file", "_block"]).select(
        (F.col("_earlier") + index).alias("seq"), "arrival_time", "file", (F.col("_above") + index).alias("line_no"), line.alias("line"))


def read_lines(spark: SparkSession, path: str, seq_col: str = "seq", arrival_col: str | None = None) -> DataFrame:
    """Read text file(s) at ``path`` as ``(seq BIGINT, line STRING)``, seq from 1 in file order.

    With ``arrival_col``, each line also gets its file's modification time as
    its arrival time (a file landed as a whole).
    """
    return read_numbered_lines(spark, path).select(
        F.col("seq").alias(seq_col), *([F.col("arrival_time").alias(arrival_col)] if arrival_col else []), "line")
