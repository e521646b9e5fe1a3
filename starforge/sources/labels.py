"""Code-label catalogues from SAS ``proc format`` text.

A label file holds blocks ``value NAME`` followed by entries
``CODE = 'LABEL'`` and ended by ``;`` (outside quotes), with ``/* */``
comments anywhere between.  The job reads every label file as rows of
``(file_name, line_no, line)``, rebuilds each file's text in line order,
drops comments, tokenises it with one regular expression and assigns each
entry its block and position with window functions over the token stream.
A label file is a bounded code list (about a thousand lines), so each file's
text is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Label prefixes that mark a retired or invalid code.
INVALID_LABEL_PREFIXES = ("INVALID:", "Collapsed", "No Country Code", "No PORT Code")
#: Port block name, and port codes that stand for an unknown port.
PORT_FORMAT = "$i94prtl"
UNKNOWN_PORT_CODES = ("XXX", "888", "UNK")
#: Country block name.
COUNTRY_FORMAT = "i94cntyl"

_COMMENT = r"(?s)/\*.*?\*/"
# One token per match: a block header, an entry, or a block terminator.
_QUOTED = r"'(?:[^']|'')*'"
_TOKEN = (r"(?i)\b(value)\s+(\$?[A-Za-z_][A-Za-z0-9_]*)"
          r"|(" + _QUOTED + r"|[-+]?\d+(?:\.\d+)?)[ \t]*=[ \t]*'((?:[^']|'')*)'"
          r"|(;)")


def file_texts(lines: DataFrame) -> DataFrame:
    """One row per file: its lines joined in ``line_no`` order."""
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return lines.groupBy("file_name").agg(
        F.array_join(F.transform(ordered, lambda x: x["line"]), "\n").alias("text"))


def _unquote(code: Column) -> Column:
    quoted = code.startswith("'")
    inner = F.regexp_replace(F.regexp_extract(code, r"^'(.*)'$", 1), "''", "'")
    return F.when(quoted, inner).otherwise(code)


def label_catalog(lines: DataFrame) -> DataFrame:
    """Every entry of every value block: ``file_name, format, position, code, label, is_valid``.

    ``format`` is the block name as written; ``position`` counts entries
    within the block from 0; ``code`` loses its quotes; ``label`` has ``''``
    turned into ``'`` and surrounding spaces removed.  Comment text never
    yields entries.
    """
    texts = file_texts(lines).select(
        "file_name", F.regexp_replace("text", _COMMENT, " ").alias("text"))
    tokens = texts.select(
        "file_name",
        F.arrays_zip(
            F.regexp_extract_all("text", F.lit(_TOKEN), 1).alias("kw"),
            F.regexp_extract_all("text", F.lit(_TOKEN), 2).alias("name"),
            F.regexp_extract_all("text", F.lit(_TOKEN), 3).alias("code"),
            F.regexp_extract_all("text", F.lit(_TOKEN), 4).alias("label"),
            F.regexp_extract_all("text", F.lit(_TOKEN), 5).alias("semi"),
        ).alias("tokens"))
    flat = tokens.select("file_name", F.posexplode("tokens").alias("pos", "t")).select(
        "file_name", "pos",
        (F.col("t.kw") != "").alias("is_block"),
        F.when(F.col("t.kw") != "", F.col("t.name")).alias("block_name"),
        (F.col("t.code") != "").alias("is_entry"),
        F.col("t.code").alias("raw_code"), F.col("t.label").alias("raw_label"),
        (F.col("t.semi") != "").alias("is_end"))
    upto = Window.partitionBy("file_name").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    scoped = flat.select(
        "*",
        F.sum(F.col("is_block").cast("int")).over(upto).alias("block_no"),
        F.last("block_name", ignorenulls=True).over(upto).alias("format"),
        F.max(F.when(F.col("is_block"), F.col("pos"))).over(upto).alias("_opened"),
        F.max(F.when(F.col("is_end"), F.col("pos"))).over(upto).alias("_closed"))
    entries = scoped.where(F.col("is_entry") & F.col("_opened").isNotNull()
                           & (F.col("_opened") > F.coalesce(F.col("_closed"), F.lit(-1))))
    in_block = Window.partitionBy("file_name", "block_no").orderBy("pos")
    label = F.trim(F.regexp_replace("raw_label", "''", "'"))
    code = _unquote(F.col("raw_code"))
    invalid_prefix = None
    for prefix in INVALID_LABEL_PREFIXES:
        c = label.startswith(prefix)
        invalid_prefix = c if invalid_prefix is None else invalid_prefix | c
    unknown_port = (F.col("format") == PORT_FORMAT) & code.isin(*UNKNOWN_PORT_CODES)
    return entries.select(
        "file_name", "format",
        (F.row_number().over(in_block) - 1).cast("int").alias("position"),
        code.alias("code"), label.alias("label"),
        (~(invalid_prefix | unknown_port)).alias("is_valid"))


#: Fewest characters one entry can take (``1=''``), bounding entries by text length.
MIN_ENTRY_CHARS = 4


def catalog_is_small(lines: DataFrame, max_entries: int) -> bool:
    """Whether the label files can hold at most ``max_entries`` entries.

    Decided from the total text length alone (one cheap aggregate over the
    raw lines, no parsing): every entry takes at least ``MIN_ENTRY_CHARS``
    characters.
    """
    chars = lines.agg(F.sum(F.length("line"))).first()[0] or 0
    return chars // MIN_ENTRY_CHARS <= max_entries


def valid_codes(catalog: DataFrame, fmt: str) -> DataFrame:
    """Valid entries of one block: ``position, code, label``."""
    return catalog.where((F.col("format") == fmt) & F.col("is_valid")).select(
        "position", "code", "label")
