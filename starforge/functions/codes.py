"""Decoding small fixed code sets into labels.

A fixed code set becomes a literal map looked up by ``try_element_at``; a
missing, NaN or unknown code falls back to a default label.  Code lists read
from data (ports, countries) are joins instead; see ``operators.joins``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Travel mode codes of the arrival records and their labels.
TRAVEL_MODES = {1: "Air", 2: "Sea", 3: "Land"}
#: Label for a travel mode that is missing or not listed (9 means not reported).
TRAVEL_MODE_DEFAULT = "Not reported"

#: Visit purpose codes of the arrival records and their labels.
VISIT_PURPOSES = {1: "Business", 2: "Pleasure", 3: "Student"}
#: Label for a visit purpose that is missing or not listed.
VISIT_PURPOSE_DEFAULT = "Unknown"


def decode_code(col: Column | str, mapping: dict[int, str], default: str) -> Column:
    """Map a numeric code (a double as decoded, possibly NaN) through ``mapping``.

    Only whole numbers that are keys of ``mapping`` decode; anything else,
    including null and NaN, gives ``default``.
    """
    c = F.col(col) if isinstance(col, str) else col
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(float(k)), F.lit(v))])
    usable = c.isNotNull() & ~F.isnan(c.cast("double"))
    return F.coalesce(F.when(usable, F.try_element_at(lookup, c.cast("double"))), F.lit(default))


def decode_travel_mode(col: Column | str) -> Column:
    """1 Air, 2 Sea, 3 Land; 9, null, NaN and anything else 'Not reported'."""
    return decode_code(col, TRAVEL_MODES, TRAVEL_MODE_DEFAULT)


def decode_visit_purpose(col: Column | str) -> Column:
    """1 Business, 2 Pleasure, 3 Student; null, NaN and anything else 'Unknown'."""
    return decode_code(col, VISIT_PURPOSES, VISIT_PURPOSE_DEFAULT)
