"""JSON documents whose top-level keys are arbitrary record ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Key of the status entry the engagement service adds next to the records.
MESSAGE_KEY = "message"


def explode_keyed_json(df: DataFrame, col: str, skip_keys=(MESSAGE_KEY,),
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per entry of a JSON object column, in document order.

    The object is parsed as ``map<string,string>`` first: nested records stay
    raw text (parsed later with their own schema) and a string-valued sentinel
    entry cannot null the whole document.  Emits ``pos``, ``key``, ``value``.
    """
    entries = F.posexplode(F.from_json(F.col(col), "map<string,string>"))
    out = df.select(*keep, entries.alias("pos", "key", "value"))
    if skip_keys:
        out = out.where(~F.col("key").isin(list(skip_keys)))
    return out


def is_json_object(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, "map<string,string>").isNotNull()
