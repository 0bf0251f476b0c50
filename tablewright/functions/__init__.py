"""Column expressions shared by the operators."""

from tablewright.functions.expressions import (
    double_text,
    is_float,
    is_missing,
    number_pattern,
    present,
    value_text,
)
