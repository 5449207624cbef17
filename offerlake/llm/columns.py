"""Column expressions on plain text that treat only ASCII letters and white space specially."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """Lower-case the letters A-Z and nothing else."""
    # Only ASCII texts have as many bytes as characters, and for them ``lower`` does the same, faster.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def stripped(text: Column) -> Column:
    """Drop ASCII white space at both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))
