"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they run inside the
JVM and join whole-stage code generation; none is a Python UDF.
"""

from moodscope.functions.dates import epoch_range, local_date, local_hour, within
from moodscope.functions.identity import pseudonym
from moodscope.functions.mathx import clip, cube_of, cubes_near, haversine_km, round_half_even
from moodscope.functions.numbers import decimal_or_int, number_or_zero, parse_number, whole_or_zero
from moodscope.functions.text import lookup, pad_code, title_case

__all__ = [
    "clip",
    "cube_of",
    "cubes_near",
    "decimal_or_int",
    "epoch_range",
    "haversine_km",
    "local_date",
    "local_hour",
    "lookup",
    "number_or_zero",
    "pad_code",
    "parse_number",
    "pseudonym",
    "round_half_even",
    "title_case",
    "whole_or_zero",
    "within",
]
