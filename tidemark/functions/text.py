"""Text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 .. U+0020: what a Java-style trim removes from both ends
# (space, tabs, line breaks and the other control characters).
_CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def java_trim(c: Column) -> Column:
    """Remove leading and trailing characters <= U+0020 (``trim`` alone keeps tabs)."""
    return F.btrim(c, F.lit(_CONTROL_AND_SPACE))


# White space removed around activity types before they are compared.
_WHITE_SPACE = " \t\n\r\x0b\x0c"


def clean_type(c: Column) -> Column:
    """An activity type compared without surrounding white space or case."""
    return F.lower(F.btrim(c, F.lit(_WHITE_SPACE)))
