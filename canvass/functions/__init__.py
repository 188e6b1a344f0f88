"""Column expressions: every function returns a native Spark ``Column`` (no Python UDFs)."""

from canvass.functions.calendar import day_name_of, parse_submitted_at, season_of, try_parse_submitted_at
from canvass.functions.codes import decode_column, encode_column, recode_column
from canvass.functions.labels import conditional_label, interaction_label
from canvass.functions.missing import null_if_missing
from canvass.functions.numeric import chi2_upper_tail, round_half_even, round_half_up, safe_pct

__all__ = [
    "chi2_upper_tail",
    "conditional_label",
    "day_name_of",
    "decode_column",
    "encode_column",
    "interaction_label",
    "null_if_missing",
    "parse_submitted_at",
    "recode_column",
    "round_half_even",
    "round_half_up",
    "safe_pct",
    "season_of",
    "try_parse_submitted_at",
]
