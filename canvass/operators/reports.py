"""Report tables over the encoded survey: each takes the encoded table and returns the table behind a chart.

Every report groups on the integer codes and decodes labels only on the aggregated rows.
Reports with known answer levels build their count columns with ``count_if`` in a single
aggregate, so each is one scan plus one shuffle of pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions.codes import decode_column
from canvass.functions.labels import conditional_label, interaction_label
from canvass.functions.numeric import chi2_upper_tail, round_half_even, round_half_up, safe_pct
from canvass.operators.clean import select_columns
from canvass.operators.stats import group_stats
from canvass.operators.tables import crosstab, order_key, rank_few, row_percent, row_total
from canvass.schema import SEASONS

OUTCOMES_BY_DAYS_INDOORS = ["growing_stress", "treatment", "mental_health_history", "mood_swings", "coping_struggles"]


def _season_rows(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(s,) for s in SEASONS], "season string")


def treatment_by_interest_history(coded: DataFrame) -> DataFrame:
    """Treatment rate per work-interest x family-history label, highest first, with a 95% margin.

    Columns: interaction, mean, sem, margin (1.96 * sem), rank (1 = highest mean, nulls
    last, ties by label).
    """
    label = interaction_label("work_interest", "family_history")
    agg = coded.groupBy(label.alias("interaction")).agg(
        F.avg("treatment").alias("mean"),
        F.try_divide(F.stddev_samp("treatment"), F.sqrt(F.count("treatment").cast("double"))).alias("sem"),
    )
    out = agg.withColumn("margin", F.lit(1.96) * F.col("sem"))
    return rank_few(out, [F.desc_nulls_last("mean"), F.asc("interaction")])


def outcomes_by_family_history(coded: DataFrame) -> DataFrame:
    """Mean coping struggles, mood-swing score (1-3) and treatment rate by family history."""
    agg = coded.filter(F.col("family_history").isNotNull()).groupBy("family_history").agg(
        F.avg("coping_struggles").alias("mean_coping_struggles"),
        F.avg("mood_swings").alias("mean_mood_swings"),
        F.avg("treatment").alias("mean_treatment"),
    )
    label = decode_column("family_history", {0: "No Family History", 1: "Family History"})
    return agg.select(label.alias("family_history"), "mean_coping_struggles", "mean_mood_swings", "mean_treatment")


def treatment_by_gender(coded: DataFrame) -> DataFrame:
    """Treatment rate by gender (n, mean, std, sem) with the gender x treatment chi-square test on every row.

    The table is read once: the test (with Yates' correction) comes from the two rows of the result.  All four cells of a 2 x 2
    table are equally far from what is expected, so each row can tell that distance from its own numbers.
    """
    agg = coded.filter(F.col("gender").isNotNull()).groupBy("gender").agg(
        F.avg("treatment").alias("mean"),
        F.count("treatment").alias("n"),
        F.stddev_samp("treatment").alias("std"),
        F.coalesce(F.sum("treatment"), F.lit(0)).cast("double").alias("_yes"),
    )
    n, yes, both = F.col("n").cast("double"), F.col("_yes"), Window.partitionBy()  # one row for each gender
    total, all_yes = F.sum(n).over(both), F.sum(yes).over(both)
    genders = (total * total - F.sum(n * n).over(both)) / 2  # the two numbers of rows multiplied; 0 if one is missing
    far = F.max(F.abs(yes - F.try_divide(n * all_yes, total))).over(both)
    margins = genders * all_yes * (total - all_yes)
    chi2 = F.when(margins > 0, total**3 * F.greatest(far - 0.5, F.lit(0.0)) ** 2 / margins).otherwise(0.0)
    tested = agg.withColumns({"chi2": chi2, "_dof": F.when(margins > 0, 1).otherwise(0)})
    return tested.select(
        decode_column("gender", {0: "Female", 1: "Male"}).alias("gender"),
        "mean",
        F.col("n").cast("bigint").alias("n"),
        "std",
        F.try_divide(F.col("std"), F.sqrt(F.col("n").cast("double"))).alias("sem"),
        "chi2",
        chi2_upper_tail(F.col("chi2"), F.col("_dof")).alias("p_value"),
    )


def outcomes_by_days_indoors(coded: DataFrame, codebook: DataFrame) -> DataFrame:
    """Mean, std, sem and the groups-based variant of five outcomes per days-indoors level, long form.

    ``sem`` = std / sqrt(values in the group); ``sem_by_groups`` = std / sqrt(number of
    days-indoors levels present), a variant some charts use for their error bars.
    """
    stats = group_stats(coded, ["days_indoors"], OUTCOMES_BY_DAYS_INDOORS, "outcome")
    levels = F.count(F.lit(1)).over(Window.partitionBy()) / len(OUTCOMES_BY_DAYS_INDOORS)  # a few rows for each level
    labels = codebook.filter(F.col("column_name") == "days_indoors").select(
        F.col("code").alias("days_indoors"), F.col("label").alias("_label")
    ).dropDuplicates(["days_indoors"])
    return stats.withColumn("_levels", levels).join(labels, "days_indoors", "left").select(
        F.col("_label").alias("days_indoors"),
        "outcome",
        "mean",
        "std",
        F.try_divide(F.col("std"), F.sqrt(F.col("n").cast("double"))).alias("sem"),
        F.try_divide(F.col("std"), F.sqrt("_levels")).alias("sem_by_groups"),
    )


def history_by_country(coded: DataFrame) -> DataFrame:
    """Mental-health-history counts and shares (rounded half-even to 2 decimals) per country."""
    wide = crosstab(coded, "country", "mental_health_history", [(1, "no_count"), (2, "maybe_count"), (3, "yes_count")])
    total = row_total(["no_count", "maybe_count", "yes_count"])
    return wide.withColumn("total", total).select(
        "country",
        "no_count",
        "maybe_count",
        "yes_count",
        "total",
        *[round_half_even(safe_pct(F.col(f"{k}_count"), F.col("total"))).alias(f"{k}_pct") for k in ("no", "maybe", "yes")],
    )


def _by_season(coded: DataFrame, col: str, levels: list[tuple[object, str]]) -> DataFrame:
    shares = row_percent(coded.filter(F.col("season").isNotNull()), "season", col, levels)
    seasons = _season_rows(coded)
    return seasons.join(shares, "season", "left").orderBy(order_key("season", SEASONS)).select(
        "season", *[name for _, name in levels]
    )


def treatment_by_season(coded: DataFrame) -> DataFrame:
    """Share of respondents out of and in treatment per season, Spring to Winter; an empty season is a null row."""
    return _by_season(coded, "treatment", [(0, "no_pct"), (1, "yes_pct")])


DAYS_INDOORS_SHARE_COLUMNS = [
    (5, "go_out_pct"),
    (1, "days_1_14_pct"),
    (2, "days_15_30_pct"),
    (3, "days_31_60_pct"),
    (4, "over_2_months_pct"),
]


def days_indoors_by_season(coded: DataFrame) -> DataFrame:
    """Share of each days-indoors answer per season, in report order ("go out" first)."""
    return _by_season(coded, "days_indoors", DAYS_INDOORS_SHARE_COLUMNS)


def gender_by_occupation(coded: DataFrame) -> DataFrame:
    """Female and male share per occupation; a gender with no rows gives null."""
    return row_percent(coded, "occupation", "gender", [(0, "female_pct"), (1, "male_pct")], empty_as_zero=False)


def work_interest_by_occupation(coded: DataFrame) -> DataFrame:
    """Share of No, Maybe and Yes work-interest answers per occupation; an absent answer gives null."""
    return row_percent(
        coded, "occupation", "work_interest", [(2, "maybe_pct"), (1, "no_pct"), (3, "yes_pct")], empty_as_zero=False
    )


def treatment_by_country(coded: DataFrame) -> DataFrame:
    """Share of respondents out of and in treatment per country; an absent answer gives 0."""
    return row_percent(coded, "country", "treatment", [(0, "no_pct"), (1, "yes_pct")])


def stress_by_self_employment(coded: DataFrame) -> DataFrame:
    """Growing-stress answer shares for employed ('No') and self-employed ('Yes') respondents."""
    shares = row_percent(
        coded, "self_employed", "growing_stress", [(2, "maybe_pct"), (1, "no_pct"), (3, "yes_pct")], empty_as_zero=False
    )
    return shares.select(
        decode_column("self_employed", {0: "No", 1: "Yes"}).alias("self_employed"), "maybe_pct", "no_pct", "yes_pct"
    )


def social_weakness_by_mood(coded: DataFrame) -> DataFrame:
    """Social-weakness answer shares within each mood-swing level, long form (every answer per mood)."""
    levels = [(1, "No"), (2, "Maybe"), (3, "Yes")]
    wide = row_percent(coded, "mood_swings", "social_weakness", levels)
    long = wide.unpivot(["mood_swings"], [name for _, name in levels], "social_weakness", "pct")
    return long.select(
        decode_column("mood_swings", {1: "Low", 2: "Medium", 3: "High"}).alias("mood_swings"), "social_weakness", "pct"
    )


def treatment_by_coping(coded: DataFrame) -> DataFrame:
    """Share of respondents out of and in treatment by coping struggles ('No' / 'Yes')."""
    shares = row_percent(coded, "coping_struggles", "treatment", [(0, "no_pct"), (1, "yes_pct")])
    return shares.select(decode_column("coping_struggles", {0: "No", 1: "Yes"}).alias("coping_struggles"), "no_pct", "yes_pct")


def gender_counts_by_occupation(coded: DataFrame) -> DataFrame:
    """Female and male counts, totals and half-up rounded shares per occupation.

    Labelling rules of this report: gender 0 is female and anything else (null
    included) male; a null occupation is its own group; an empty count is null and makes
    the total and both shares null.  Fails before reading data if ``occupation`` or
    ``gender`` is missing.
    """
    df = select_columns(coded, ["occupation", "gender"])
    label = conditional_label("gender", [(0, "female")], "male")
    wide = df.groupBy("occupation").agg(
        F.nullif(F.count_if(label == "female"), F.lit(0)).cast("bigint").alias("female"),
        F.nullif(F.count_if(label == "male"), F.lit(0)).cast("bigint").alias("male"),
    )
    total = row_total(["female", "male"], skip_nulls=False)
    return wide.withColumn("total", total).select(
        "occupation",
        "female",
        "male",
        "total",
        round_half_up(safe_pct(F.col("female"), F.col("total"))).alias("female_pct"),
        round_half_up(safe_pct(F.col("male"), F.col("total"))).alias("male_pct"),
    )


def days_indoors_share_long(coded: DataFrame, codebook: DataFrame) -> DataFrame:
    """Season x days-indoors share table in long form (20 rows), labelled with the report spelling."""
    wide = days_indoors_by_season(coded)
    names = [name for _, name in DAYS_INDOORS_SHARE_COLUMNS]
    long = wide.unpivot(["season"], names, "_cell", "pct")
    cells = coded.sparkSession.createDataFrame(
        [(name, code) for code, name in DAYS_INDOORS_SHARE_COLUMNS], "_cell string, _code int"
    )
    display = codebook.filter(F.col("column_name") == "days_indoors").select(
        F.col("code").alias("_code"), F.col("display_label").alias("days_indoors")
    ).dropDuplicates(["_code"])
    return long.join(cells, "_cell").join(display, "_code", "left").select("season", "days_indoors", "pct")

