"""Column names, types and answer scales of the mental-health survey.

The survey has 17 answer columns.  Raw exports hold every answer as text; the
encoded table replaces the categorical answers by integer codes and adds two
calendar columns derived from the submission time.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw survey columns, in table order.
RAW_COLUMNS = [
    "submitted_at",
    "gender",
    "country",
    "occupation",
    "self_employed",
    "family_history",
    "treatment",
    "days_indoors",
    "growing_stress",
    "changes_habits",
    "mental_health_history",
    "mood_swings",
    "coping_struggles",
    "work_interest",
    "social_weakness",
    "mental_health_interview",
    "care_options",
]

# Column names used by survey exports (CSV headers), in the same order as RAW_COLUMNS.
EXPORT_NAMES = [
    "Timestamp",
    "Gender",
    "Country",
    "Occupation",
    "self_employed",
    "family_history",
    "treatment",
    "Days_Indoors",
    "Growing_Stress",
    "Changes_Habits",
    "Mental_Health_History",
    "Mood_Swings",
    "Coping_Struggles",
    "Work_Interest",
    "Social_Weakness",
    "mental_health_interview",
    "care_options",
]

# Timestamp text layout of survey exports: month, day and hour unpadded, minutes two digits.
SUBMITTED_AT_FORMAT = "M/d/yyyy H:mm"

# Text values that pandas' CSV reader treats as missing; the survey tooling follows the same rule.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Two-answer columns and their codes: No 0 / Yes 1, and gender Female 0 / Male 1.
YES_NO_CODES = {"No": 0, "Yes": 1}
GENDER_CODES = {"Female": 0, "Male": 1}
BINARY_CODEBOOK = {
    "gender": GENDER_CODES,
    "self_employed": YES_NO_CODES,
    "family_history": YES_NO_CODES,
    "treatment": YES_NO_CODES,
    "coping_struggles": YES_NO_CODES,
}

# Ordered-answer columns and their codes.
NO_MAYBE_YES_CODES = {"No": 1, "Maybe": 2, "Yes": 3}
ORDINAL_CODEBOOK = {
    "days_indoors": {
        "1-14 days": 1,
        "15-30 days": 2,
        "31-60 days": 3,
        "More than 2 months": 4,
        "Go out Every day": 5,
    },
    "growing_stress": NO_MAYBE_YES_CODES,
    "changes_habits": NO_MAYBE_YES_CODES,
    "mental_health_history": NO_MAYBE_YES_CODES,
    "mood_swings": {"Low": 1, "Medium": 2, "High": 3},
    "work_interest": NO_MAYBE_YES_CODES,
    "social_weakness": NO_MAYBE_YES_CODES,
    "mental_health_interview": NO_MAYBE_YES_CODES,
    "care_options": {"No": 1, "Not sure": 2, "Yes": 3},
}

BINARY_COLUMNS = list(BINARY_CODEBOOK)
ORDINAL_COLUMNS = list(ORDINAL_CODEBOOK)

# Coded answer columns in table order (the 14 categorical answers).
CODED_COLUMNS = [c for c in RAW_COLUMNS if c in BINARY_CODEBOOK or c in ORDINAL_CODEBOOK]

# Report spelling and order of the days-indoors answers; "Go out Everyday" is shown first.
DAYS_INDOORS_DISPLAY = [
    (5, "Go out Everyday"),
    (1, "1-14 Days"),
    (2, "15-30 Days"),
    (3, "31-60 Days"),
    (4, "More than 2 Months"),
]

SEASONS = ["Spring", "Summer", "Autumn", "Winter"]
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

ENCODED_SCHEMA = T.StructType(
    [T.StructField("submitted_at", T.TimestampNTZType(), True)]
    + [
        T.StructField(c, T.StringType() if c in ("country", "occupation") else T.IntegerType(), True)
        for c in RAW_COLUMNS[1:]
    ]
    + [T.StructField("day_name", T.StringType(), True), T.StructField("season", T.StringType(), True)]
)

ENCODED_COLUMNS = ENCODED_SCHEMA.fieldNames()

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

CODEBOOK_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), True),
        T.StructField("label", T.StringType(), True),
        T.StructField("code", T.IntegerType(), True),
        T.StructField("display_label", T.StringType(), True),
        T.StructField("display_order", T.IntegerType(), True),
    ]
)


def default_codebook_rows() -> list[tuple[str, str, int, str, int]]:
    """Codebook rows (column, label, code, display label, display order) built from the scales above."""
    display = {code: (label, order) for order, (code, label) in enumerate(DAYS_INDOORS_DISPLAY, start=1)}
    rows = []
    for column in CODED_COLUMNS:
        scale = BINARY_CODEBOOK.get(column) or ORDINAL_CODEBOOK[column]
        for order, (label, code) in enumerate(sorted(scale.items(), key=lambda kv: kv[1]), start=1):
            if column == "days_indoors":
                shown, position = display[code]
            else:
                shown, position = label, order
            rows.append((column, label, code, shown, position))
    return rows
