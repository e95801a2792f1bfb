"""Headered CSV text whose columns are found by name, file by file.

Files of one feed may have any number of columns in any order, and blanks around their names. They
are read line by line, so a large file is split among tasks; the files' headers are a small table
that is joined to the lines by file. A cell can't hold a line break.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming.readwriter import DataStreamReader

from ..tables import reused

# Most headers sent to every task (some hundred bytes each); more are joined by a shuffle.
BROADCAST_HEADERS_MAX = 100_000

# Some programs write this before the first name.
BYTE_ORDER_MARK = "\ufeff"

# The parser gets its buffer, and room for the most cells that it may find, anew for each line. A line
# that has fewer characters than SHORT_LINE can't have more cells than that.
SHORT_LINE = 512
_QUOTED = {"escape": '"', "inputBufferSize": "4096"}
_NAMES = {**_QUOTED, "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}


def text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """The lines of all files under `path`: `value`, `file` and `modified`, when the file landed (UTC).

    `reader` is a session's `read`, or its `readStream` for files as they land."""
    landed = F.expr("timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time), "
                    "TIMESTAMP_NTZ '1970-01-01 00:00:00')")
    return reader.option("recursiveFileLookup", True).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), landed.alias("modified"))


def _split(lines: DataFrame, width: int, options: dict[str, str], name: str) -> DataFrame:
    """`lines` with the column `name`, the cells of `value`. Only lines with a quote are parsed."""
    columns = [f"c{i}" for i in range(width)]
    layout, quoted = ", ".join(f"{c} string" for c in columns), F.contains("value", F.lit('"'))
    short = F.length("value") < SHORT_LINE
    parsed = lines.withColumn("_parsed", F.coalesce(
        F.from_csv(F.when(quoted & short, F.col("value")), layout, {**options, "maxColumns": str(max(SHORT_LINE, width))}),
        F.from_csv(F.when(quoted & ~short, F.col("value")), layout, options)))
    cells = F.when(F.col("_parsed").isNull(), F.split("value", ",", -1)).otherwise(
        F.array(*(F.col(f"_parsed.{c}") for c in columns)))
    # Filters on the cells stay above an explode. Below it, each would parse the line again for every use of a cell.
    return parsed.withColumn(name, F.explode(F.array(cells))).drop("_parsed")


def named_cells(
    lines: DataFrame, needed: Sequence[str], about_files: Callable[[DataFrame], DataFrame] = lambda files: files,
) -> DataFrame:
    """`file`, `modified`, `names` and `cells` of every line under a header.

    A header is a line that names all `needed` columns. Blank lines and repeated headers are left
    out. A file with lines but without such a header stops the read with an error. `about_files` may
    add columns to the table of files (`file` and `names`); each line then has those of its file.
    """
    hints = reduce(Column.__and__, (F.contains("value", F.lit(n)) for n in needed))
    possible = reused(lines.where(hints).select("file", "modified", F.ltrim("value", F.lit(BYTE_ORDER_MARK)).alias("value")))
    commas = possible.agg(F.max(F.length(F.regexp_replace("value", "[^,]", "")))).first()[0]
    width = (commas or 0) + 1
    names = _split(possible, width, _NAMES, "names").withColumn(
        "names", F.transform("names", lambda n: F.trim(n)))
    is_header = reduce(Column.__and__, (F.array_contains("names", n) for n in needed))
    headers = reused(about_files(names.where(F.coalesce(is_header, F.lit(False))).groupBy("file").agg(
        F.max("modified").alias("modified"), F.min("names").alias("names"), F.collect_set("value").alias("_headers"))))
    few = headers.count() <= BROADCAST_HEADERS_MAX

    under = lines.drop("modified").where(F.trim("value") != "").join(F.broadcast(headers) if few else headers, "file", "left")
    lacking = F.raise_error(F.concat(F.col("file"), F.lit(f" has no header with the columns {', '.join(needed)}")))
    repeated = F.array_contains("_headers", F.ltrim("value", F.lit(BYTE_ORDER_MARK)))
    rows = under.where(~F.coalesce(repeated, lacking.cast("boolean")))
    return _split(rows, width, _QUOTED, "cells").drop("value", "_headers")


def position(name: str | Column) -> Column:
    """Where `cells` has the column `name`, from 0; null where a file has no such column."""
    return F.nullif(F.array_position("names", name), F.lit(0)).cast("int") - 1
