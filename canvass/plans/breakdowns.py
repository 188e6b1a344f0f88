"""Breakdown jobs over the encoded survey: counts, shares, ranks, grouped statistics and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.numeric import round_half_even, round_half_up, safe_pct
from canvass.operators import reports, stats, tables
from canvass.schema import WEEKDAYS
from canvass.plans.workspace import new_output_dir
from canvass.sources.tables import read_codebook, read_coded


def crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide matrix of treatment answers per country (empty cells 0)."""
    return tables.crosstab(read_coded(spark, base_dir), "country", "treatment", [(0, "no_count"), (1, "yes_count")])


def _days_indoors_levels(codebook: DataFrame) -> DataFrame:
    return codebook.filter(F.col("column_name") == "days_indoors").select("code", "display_label", "display_order").dropDuplicates(["code"])


def complete_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per country for every days-indoors code of the codebook, absent codes as 0.

    The codebook scale is small and bounded (one answer scale), so its codes are read once
    and become literal count columns.
    """
    levels = [r["code"] for r in _days_indoors_levels(read_codebook(spark, base_dir)).select("code").collect()]
    return tables.complete_levels(read_coded(spark, base_dir), "country", "days_indoors", sorted(levels))


def row_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Female and male counts per occupation with totals under both null rules."""
    wide = tables.crosstab(read_coded(spark, base_dir), "occupation", "gender", [(0, "female"), (1, "male")], empty_as_zero=False)
    return wide.select(
        "occupation",
        "female",
        "male",
        tables.row_total(["female", "male"], skip_nulls=True).alias("total_skip_nulls"),
        tables.row_total(["female", "male"], skip_nulls=False).alias("total_propagate"),
    )


def row_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each mood-swing level within each country, long form."""
    return tables.long_row_percent(read_coded(spark, base_dir), "country", "mood_swings")


def round_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treatment share per country with half-even and half-up rounding to 2 decimals."""
    coded = read_coded(spark, base_dir).filter(F.col("country").isNotNull() & F.col("treatment").isNotNull())
    agg = coded.groupBy("country").agg(F.count_if(F.col("treatment") == 1).alias("_yes"), F.count(F.lit(1)).alias("_n"))
    pct = safe_pct(F.col("_yes"), F.col("_n"))
    return agg.select(
        "country",
        pct.alias("yes_pct"),
        round_half_even(pct).alias("yes_pct_half_even"),
        round_half_up(pct).alias("yes_pct_half_up"),
    )


def unpivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season x days-indoors share table in long form (20 rows, report spelling)."""
    return reports.days_indoors_share_long(read_coded(spark, base_dir), read_codebook(spark, base_dir))


def sort_by_metric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries ranked by treatment rate, highest first (nulls last, ties by country)."""
    coded = read_coded(spark, base_dir)
    rates = coded.filter(F.col("country").isNotNull()).groupBy("country").agg(F.avg("treatment").alias("treatment_rate"))
    return tables.rank_rows(rates, [F.desc_nulls_last("treatment_rate"), F.asc("country")], new_output_dir(spark, "sort_by_metric"))


def order_by_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days-indoors counts for every codebook level in report order ('Go out Everyday' first)."""
    coded = read_coded(spark, base_dir)
    counts = coded.filter(F.col("days_indoors").isNotNull()).groupBy("days_indoors").agg(F.count(F.lit(1)).alias("n"))
    levels = _days_indoors_levels(read_codebook(spark, base_dir))
    return (
        levels.join(counts, levels["code"] == counts["days_indoors"], "left")
        .select(
            F.col("display_label").alias("days_indoors"),
            F.col("display_order").cast("int").alias("display_order"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
        .orderBy("display_order")
    )


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five encoded rows under a total order over all columns (ascending, nulls last)."""
    coded = read_coded(spark, base_dir)
    return tables.preview(coded, [F.asc_nulls_last(c) for c in coded.columns], 5)


def monthly_treatment_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses, treated responses and treatment rate per calendar month of submission."""
    coded = read_coded(spark, base_dir).filter(F.col("submitted_at").isNotNull())
    month = F.trunc(F.to_date("submitted_at"), "month").alias("month")
    return coded.groupBy(month).agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        F.count_if(F.col("treatment") == 1).cast("bigint").alias("treated"),
        F.avg("treatment").alias("treatment_rate"),
    )


def responses_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses and their share for each weekday, Monday to Sunday (0 when none)."""
    coded = read_coded(spark, base_dir).filter(F.col("day_name").isNotNull())
    counts = coded.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(F.col("day_name") == d).alias(d) for d in WEEKDAYS],
    )
    cells = F.array(*[F.struct(F.lit(d).alias("day_name"), F.col(d).cast("bigint").alias("n")) for d in WEEKDAYS])
    long = counts.select("_all", F.inline(cells))
    return long.select("day_name", "n", safe_pct(F.col("n"), F.col("_all")).alias("share"))


def group_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses per country and mental-health-history answer."""
    return stats.group_count(read_coded(spark, base_dir), ["country", "mental_health_history"]).withColumn(
        "n", F.col("n").cast("bigint")
    )


def group_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country: average treatment rate and average stress, mood and coping scores."""
    return stats.group_means(
        read_coded(spark, base_dir), ["country"], ["treatment", "growing_stress", "mood_swings", "coping_struggles"]
    )


def group_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, count and sample deviation of treatment and stress per season, long form."""
    out = stats.group_stats(read_coded(spark, base_dir), ["season"], ["treatment", "growing_stress"])
    return out.select("season", "measure", F.col("n").cast("bigint").alias("n"), "mean", "std")


def group_sem(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treatment rate per occupation with its standard error and the groups-based variant."""
    out = stats.group_sem(read_coded(spark, base_dir), ["occupation"], "treatment")
    return out.select("occupation", F.col("n").cast("bigint").alias("n"), "mean", "sem", "sem_by_groups")


def confidence_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treatment rate per country with 95% and one-standard-error margins."""
    out = stats.confidence_margin(read_coded(spark, base_dir), ["country"], "treatment", (1.96, 1.0))
    return out.select("country", "mean", "sem", F.col("margin_0").alias("margin_95"), F.col("margin_1").alias("margin_1"))
