"""The long index feed: one row per series, model, run, lead and member.

The feed is read by column name, never by position, because landed files may pad their
headers with blanks, put columns in any order and have further ones. Values are typed after the
names are trimmed, and NaN values are turned into nulls so the summaries skip them.

A feed in text needs the columns `time`, `valid_time` and `lead`, and one for the value: `index_value`,
or a name that ends in `_index` after the series (`ao_index`). Series and model may be columns too, or
be known from outside the text. Where the text has no `loaded_at`, the time at which its file
landed takes its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.stats import nan_to_null
from ..schemas import INDEX_FEED_SCHEMA
from .headered_text import named_cells, position, text_lines

# Texts that mean "no value" in the number and date columns of a landed CSV feed.
CSV_NULL_MARKERS = ("", "NA", "NaN", "nan", "null", "NULL")

# Columns that every feed in text has, and the names of the one with the values.
NEEDED_COLUMNS = ("time", "valid_time", "lead")
VALUE_COLUMN, VALUE_SUFFIX = "index_value", "_index"


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip blanks around column names; values are left as they are."""
    return df.toDF(*[c.strip() for c in df.columns])


def typed_index_feed(df: DataFrame) -> DataFrame:
    """Select the feed's columns by name and cast them to the feed schema."""
    df = trim_column_names(df)
    missing = [f.name for f in INDEX_FEED_SCHEMA.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"index feed lacks columns {missing}")
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in INDEX_FEED_SCHEMA.fields]
    )


def _typed(text: Column, name: str) -> Column:
    """`text` as the feed column `name`."""
    return text.cast(INDEX_FEED_SCHEMA[name].dataType).alias(name)


def feed_of_lines(lines: DataFrame, streams: DataFrame | None = None, series_code: str | None = None,
                  model: str | None = None) -> DataFrame:
    """Feed rows of headered CSV text, with the `file` of each and when it landed (`modified`).

    `lines` comes from `text_lines`. Series and model are columns of the text; or `series_code` and
    `model` give them; or files lie in folders `stream=<number>` and `streams` names the
    `series_code` and `model` of each `stream` number. A file that lacks a needed column, or whose
    number isn't listed, stops the read.
    """
    given = {"series_code": series_code, "model": model}
    in_text = [n for n, v in given.items() if v is None and streams is None]

    def about_files(files: DataFrame) -> DataFrame:
        """Where a file has each column, and the series and model that it belongs to."""
        suffixed = F.get(F.filter("names", lambda n: n.endswith(VALUE_SUFFIX)), F.lit(0))
        at = {f.name: position(f.name) for f in INDEX_FEED_SCHEMA.fields}
        at["index_value"] = F.coalesce(position(VALUE_COLUMN), position(suffixed))
        files = files.withColumn("_at", F.struct(*(c.alias(n) for n, c in at.items())))
        if streams is None:
            return files
        number = F.regexp_extract("file", r"stream=(-?\d+)/", 1).try_cast("long")
        return files.withColumn("_stream", number).join(streams.select(
            F.col("stream").alias("_stream"), F.struct("series_code", "model").alias("_of")), "_stream", "left")

    rows = named_cells(lines, [*in_text, *NEEDED_COLUMNS], about_files)
    # Numbers and dates without blanks and null markers; texts are kept as they are. As with the cells, an
    # explode keeps filters from repeating this. All of it can be compiled, unlike a function over all cells.
    texts, plain = {}, []
    for f in INDEX_FEED_SCHEMA.fields:
        found = F.get("cells", F.col(f"_at.{f.name}"))
        if f.dataType.simpleString() == "string":
            texts[f.name] = F.nullif(found, F.lit(""))
        else:
            plain.append(F.when(~F.trim(found).isin(*CSV_NULL_MARKERS), F.trim(found)).alias(f.name))
            texts[f.name] = F.col(f"_plain.{f.name}")
    rows = rows.withColumn("_plain", F.explode(F.array(F.struct(*plain))))
    texts |= {n: F.lit(v) for n, v in given.items() if v is not None}
    texts["index_value"] = F.when(F.col("_at.index_value").isNotNull(), texts["index_value"]).otherwise(
        F.raise_error(F.concat("file", F.lit(" has no column with the index values"))).cast("string"))
    columns = {n: _typed(text, n) for n, text in texts.items()}
    columns["loaded_at"] = F.when(F.col("_at.loaded_at").isNotNull(), columns["loaded_at"]).otherwise(F.col("modified"))
    if streams is not None:
        unlisted = F.raise_error(F.concat("file", F.lit(" belongs to no listed stream"))).cast("string")
        for name in given:
            columns[name] = F.when(F.col("_of").isNull(), unlisted).otherwise(F.col(f"_of.{name}"))
    return rows.select(*(c.alias(n) for n, c in columns.items()), "file", "modified")


def read_index_feed(spark: SparkSession, path: str, fmt: str = "parquet", series_code: str | None = None,
                    model: str | None = None) -> DataFrame:
    """Read a landed index feed and type it by column name: Parquet, or headered CSV (see
    `feed_of_lines`), whose series and model may be given where the text doesn't have them."""
    if fmt == "csv":
        return typed_index_feed(feed_of_lines(text_lines(spark.read, path), None, series_code, model))
    return typed_index_feed(spark.read.format(fmt).load(path))


def index_value(col: str = "index_value") -> Column:
    return nan_to_null(F.col(col))


def clean_index_feed(feed: DataFrame) -> DataFrame:
    """Feed rows the summaries can use, renamed to archive vocabulary.

    Rows lacking a series, model, run, valid day or lead are dropped; repeats stay.
    """
    feed = typed_index_feed(feed)
    return feed.where(
        F.col("series_code").isNotNull()
        & F.col("model").isNotNull()
        & F.col("time").isNotNull()
        & F.col("valid_time").isNotNull()
        & F.col("lead").isNotNull()
    ).select(
        "series_code",
        "model",
        F.col("time").alias("init_date"),
        F.col("valid_time").alias("forecast_date"),
        F.col("lead").alias("lead_time_days"),
        "member",
        index_value().alias("index_value"),
        "loaded_at",
    )


def index_feed_quarantine(feed: DataFrame) -> DataFrame:
    """Feed rows that fail a check, each with its first failing reason.

    Reasons, in order: null_key (run, valid day or lead missing), lead_mismatch (valid day
    minus run day differs from lead), lead_range (negative lead), missing_value (null or
    NaN value). Repeated failing rows are listed repeatedly.
    """
    feed = typed_index_feed(feed)
    reason = (
        F.when(
            F.col("time").isNull() | F.col("valid_time").isNull() | F.col("lead").isNull(),
            "null_key",
        )
        .when(F.datediff("valid_time", "time") != F.col("lead"), "lead_mismatch")
        .when(F.col("lead") < 0, "lead_range")
        .when(index_value().isNull(), "missing_value")
    )
    return (
        feed.withColumn("index_value", index_value())
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
    )


# Reference SQL (DuckDB) of the quarantine, compared with `index_feed_quarantine` in tests.
INDEX_FEED_QUARANTINE_SQL = """
SELECT series_code, model, "time", valid_time, lead, member,
       CASE WHEN isnan(index_value) THEN NULL ELSE index_value END AS index_value,
       loaded_at, reason
FROM (
  SELECT *, CASE
      WHEN "time" IS NULL OR valid_time IS NULL OR lead IS NULL THEN 'null_key'
      WHEN valid_time - "time" <> lead THEN 'lead_mismatch'
      WHEN lead < 0 THEN 'lead_range'
      WHEN index_value IS NULL OR isnan(index_value) THEN 'missing_value'
    END AS reason
  FROM index_feed) q
WHERE reason IS NOT NULL
"""
