"""The movie list as comma-delimited text lines ``movieId,title,genres``.

Two readings are offered:

* raw: split at every comma by position, with no quote handling, the way a
  plain delimited table reads its files. A header becomes a row.
* csv: real CSV. Double quotes wrap fields holding commas, a doubled quote
  stands for one quote, and header, blank and all-comma lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.text import int_or_null, split_distinct_nonempty

HEADER = "movieId,title,genres"

# One CSV field: a quoted field with doubled inner quotes, or plain text up to
# the next comma. Each match starts at a comma, so one is put before the line.
_CSV_FIELD = ',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def _null_if_marker(c: Column) -> Column:
    # A field written as \N is the delimited-text NULL marker.
    return F.when(c != "\\N", c)


def parse_raw(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Positional split at every comma; quotes mean nothing.

    movieId is NULL unless it is a sign and digits within INT range; a field
    past the line's end is NULL and fields after the third are ignored."""
    parts = F.split(F.col(line_col), ",", -1)
    return lines.select(
        *[c for c in lines.columns if c != line_col],
        int_or_null(_null_if_marker(F.get(parts, 0))).alias("movieId"),
        _null_if_marker(F.get(parts, 1)).alias("title"),
        _null_if_marker(F.get(parts, 2)).alias("genres"),
    )


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def parse_csv(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Read each line as one CSV record after removing one trailing carriage
    return. Empty lines, lines of commas only and the header give no row."""
    line = F.regexp_replace(F.col(line_col), "\r\\z", "")
    keep = (line != "") & ~line.rlike("^,+\\z") & (line != HEADER)
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    others = [c for c in lines.columns if c != line_col]
    return (lines.where(keep)
            .select(*others, fields.alias("_f"))
            .select(*others,
                    int_or_null(_unquote(F.get("_f", 0))).alias("movieId"),
                    _unquote(F.get("_f", 1)).alias("title"),
                    _unquote(F.get("_f", 2)).alias("genres")))


def latest_movies(lines: DataFrame, line_col: str = "line", order_col: str = "line_id") -> DataFrame:
    """One movie per movieId from its CSV line with the largest ``order_col``,
    with ``genre_set``: the genres split at ``|``, empty tokens and repeats
    dropped. Groups are per movie id, so partial aggregation keeps them small."""
    parsed = parse_csv(lines.select(order_col, line_col), line_col).where(F.col("movieId").isNotNull())
    best = F.max_by(F.struct("title", "genres"), F.col(order_col))
    return (parsed.groupBy("movieId")
            .agg(best.alias("_m"), F.max(order_col).alias(order_col))
            .select("movieId", F.col("_m.title").alias("title"), F.col("_m.genres").alias("genres"),
                    split_distinct_nonempty(F.coalesce(F.col("_m.genres"), F.lit(""))).alias("genre_set"),
                    order_col))


def create_delimited_table(spark: SparkSession, name: str, schema: str, sep: str = ",",
                           location: str | None = None) -> None:
    """Declare a table over delimited text if it is absent. Whitespace is kept
    and ``\\N`` marks NULL, so values survive a write and a read unchanged; a
    column may be called ``timestamp``."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING csv "
              f"OPTIONS (sep '{sep}', ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false', "
              f"nullValue '\\\\N', header 'false', lineSep '\\n'){loc}")


def read_delimited(spark: SparkSession, path, mode: str = "raw") -> DataFrame:
    """Read movie text files as (line_no, movieId, title, genres): ``raw`` splits
    at every comma by position, ``csv`` honours quotes and skips header, blank
    and all-comma lines. Lines end at a newline only."""
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")))
    return parse_raw(lines) if mode == "raw" else parse_csv(lines)
