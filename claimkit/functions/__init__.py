"""Column functions: pure ``Column -> Column`` rules, evaluated JVM-side."""

from .calendar import admission_columns, month_columns, month_index, padded_month, valid_month
from .cleaning import cast_measures, parse_money, parse_quantity, rtrim_white_space, trim_all
from .codes import code_label, municipality_code, procedure_segments, state_code, state_of_file
from .enums import (
    complexity,
    decode,
    diagnosis_or_default,
    record_instrument,
    subfunding,
    unknown_residence,
    value_type,
)

__all__ = [
    "admission_columns",
    "cast_measures",
    "code_label",
    "complexity",
    "decode",
    "diagnosis_or_default",
    "month_columns",
    "month_index",
    "municipality_code",
    "padded_month",
    "parse_money",
    "parse_quantity",
    "procedure_segments",
    "record_instrument",
    "rtrim_white_space",
    "state_code",
    "state_of_file",
    "subfunding",
    "trim_all",
    "unknown_residence",
    "valid_month",
    "value_type",
]
