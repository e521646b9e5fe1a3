"""Parsing CSV records held as text lines.

``from_csv`` runs the same JVM CSV parser the file reader uses, one record
per line, so a table of raw lines is parsed in place without a Python hop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_csv_line(col: Column | str, fields: list[str]) -> Column:
    """Parse one CSV record into a struct of text ``fields`` (in order).

    Fields are comma-separated; a field opening with a double quote runs to
    its closing quote and a doubled quote inside stands for one quote.  Text
    is kept byte for byte (no trimming); an empty field is null.
    """
    c = F.col(col) if isinstance(col, str) else col
    schema = ", ".join(f"`{name}` STRING" for name in fields)
    return F.from_csv(c, schema, {
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
    })
