"""Column expressions shared by the operators that run on Spark functions alone."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """The text with A-Z as a-z and every other character unchanged."""
    # The fast function changes nothing else where all characters are ASCII.
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def unused_names(table: DataFrame, *names: str) -> Sequence[str]:
    """The names, with underscores in front where the table has such a column."""
    taken = {c.lower() for c in table.columns}
    out = []
    for name in names:
        while name in taken:
            name = "_" + name
        taken.add(name)
        out.append(name)
    return out
