"""Cleaning and encoding operators: ``DataFrame -> DataFrame``, lazily planned.

The order of the cleaning steps matters and follows the survey's processing rules:
exact duplicates are removed on the raw values first, the mode used to fill missing
``self_employed`` answers is taken over the deduplicated rows, and only then are times
parsed and answers encoded.  Rows that become equal after these steps all stay.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.calendar import day_name_of, parse_submitted_at, season_of
from canvass.functions.codes import encode_column, recode_column
from canvass.operators.rows import packed, unpacked
from canvass.schema import BINARY_CODEBOOK, CODED_COLUMNS, ENCODED_COLUMNS, ORDINAL_COLUMNS, SUBMITTED_AT_FORMAT


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One row per set of identical rows over all columns (null equals null).

    The texts of a row are packed into one, and rows are dealt out by them before copies are
    removed.  Removing copies before the shuffle too would make each task hold nearly all rows it
    reads, and spill most of them, as few survey rows have copies.
    """
    rows = packed(df)
    return unpacked(rows.repartition(*rows.columns).distinct(), df)


def column_mode(df: DataFrame, col: str) -> DataFrame:
    """One row, column ``mode``: most frequent non-null value, the smallest on a tie; null if none.

    Counted per value with a partial aggregate, then reduced with ``min`` over
    ``(-count, value)``, which needs no sort and no single-task gather.  Nulls are skipped
    inside the ``min`` rather than by a filter, so the plan below stays identical to other
    uses of ``df`` and Spark can reuse its shuffle (for example a deduplication).
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.when(F.col(col).isNotNull(), F.struct((-F.col("_n")).alias("neg_n"), F.col(col).alias("value"))))
    return counts.agg(best.getField("value").alias("mode"))


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls of each column in ``cols`` with that column's mode over ``df``.

    The mode enters as a scalar subquery, which Spark evaluates once and inlines as a
    constant, so no join is planned.  An all-null column stays null.
    """
    fills = {c: F.coalesce(F.col(c), column_mode(df, c).scalar()) for c in cols}
    return df.withColumns(fills)


def parse_timestamp(df: DataFrame, col: str = "submitted_at", fmt: str = SUBMITTED_AT_FORMAT) -> DataFrame:
    """Replace the text column ``col`` by a ``timestamp_ntz``; unparseable text fails the job."""
    if dict(df.dtypes).get(col) != "string":
        return df
    return df.withColumn(col, parse_submitted_at(F.col(col), fmt))


def add_day_name(df: DataFrame, ts_col: str = "submitted_at", out: str = "day_name") -> DataFrame:
    """Add the English weekday name of ``ts_col``."""
    return df.withColumn(out, day_name_of(ts_col))


def add_season(df: DataFrame, ts_col: str = "submitted_at", out: str = "season", default: str = "Winter") -> DataFrame:
    """Add the season of ``ts_col`` by month; a null time takes ``default``."""
    return df.withColumn(out, season_of(ts_col, default))


def encode_binary(df: DataFrame, codebook: Mapping[str, Mapping[str, int]] = BINARY_CODEBOOK) -> DataFrame:
    """Encode two-answer columns with their fixed codes; any other value becomes null."""
    return df.withColumns({c: encode_column(c, m) for c, m in codebook.items() if c in df.columns})


def look_up(df: DataFrame, codebook: DataFrame, columns: Sequence[str], key: str, value: str) -> DataFrame:
    """Replace each of ``columns`` by the codebook's ``value`` for its ``key``; what the codebook lacks becomes null.

    One left join per column, on distinct keys: Spark broadcasts a codebook of ordinary size and
    shuffles a very large one.  A key listed twice for a column takes the smallest value.
    """
    for c in columns:
        entries = codebook.filter(F.col("column_name") == c).groupBy(F.col(key).alias("_key")).agg(F.min(value).alias("_value"))
        df = df.join(entries, F.col(f"`{c}`") == F.col("_key"), "left").withColumn(c, F.col("_value")).drop("_key", "_value")
    return df


def encode_ordinal(df: DataFrame, codebook: DataFrame, columns: Sequence[str] = ORDINAL_COLUMNS) -> DataFrame:
    """Encode ordered-answer columns by the codebook's label -> code; unknown labels become null."""
    return look_up(df, codebook, [c for c in columns if c in df.columns], "label", "code")


def decode_labels(df: DataFrame, codebook: DataFrame, columns: Sequence[str] = CODED_COLUMNS) -> DataFrame:
    """Replace the codes of ``columns`` by their labels in the codebook; unknown codes become null."""
    return look_up(df, codebook, [c for c in columns if c in df.columns], "code", "label")


def recode_values(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace listed values of ``col`` and keep every other value unchanged."""
    return df.withColumn(col, recode_column(col, mapping))


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project ``cols`` in order; raises before any data is read when a column is missing."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)} (available: {', '.join(df.columns)})")
    return df.select(*[F.col(f"`{c}`") for c in cols])


def encode_responses(rows: DataFrame, codebook: DataFrame, fmt: str = SUBMITTED_AT_FORMAT) -> DataFrame:
    """Parse ``submitted_at``, add ``day_name`` and ``season`` and encode all answers; other columns stay."""
    timed = parse_timestamp(rows, "submitted_at", fmt)
    derived = timed.withColumns({"day_name": day_name_of("submitted_at"), "season": season_of("submitted_at")})
    return encode_ordinal(encode_binary(derived), codebook)


def preprocess(raw: DataFrame, codebook: DataFrame, fmt: str = SUBMITTED_AT_FORMAT) -> DataFrame:
    """Raw survey (17 text columns, missing tokens already null) -> the 19-column encoded table.

    Steps in order: deduplicate on raw values; fill ``self_employed`` with its mode over the
    deduplicated rows; parse ``submitted_at``; add ``day_name`` and ``season``; encode the
    two-answer columns with fixed codes and the ordered answers by the codebook.
    """
    deduped = drop_duplicates(raw)
    filled = impute_mode(deduped, ["self_employed"])
    return encode_responses(filled, codebook, fmt).select(*ENCODED_COLUMNS)


def null_key_filter(*cols: str) -> Column:
    """Predicate keeping rows where every column in ``cols`` is non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
