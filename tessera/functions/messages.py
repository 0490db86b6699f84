"""Parsing of JSON messages with strict field types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def json_object(value: Column | str) -> Column:
    """The message parsed as a VARIANT, or null when it is not one JSON object."""
    text = F.col(value) if isinstance(value, str) else value
    v = F.try_parse_json(text)
    # The parser stops after the first value; inside brackets, text after it is an error.
    alone = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull())
    return F.when(F.schema_of_variant(v).startswith("OBJECT") & alone, v)


def string_field(obj: Column, name: str) -> Column:
    """Field ``name`` when it is a JSON string, else null (missing or another type)."""
    field = F.variant_get(obj, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == F.lit("STRING"), F.variant_get(obj, f"$.{name}", "string"))


def integer_field(obj: Column, name: str) -> Column:
    """Field ``name`` as BIGINT when it is a JSON integer, else null."""
    field = F.variant_get(obj, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field).isin(*_INTEGER_TYPES),
                  F.try_variant_get(obj, f"$.{name}", "bigint"))


def format_epoch_millis(millis: Column, pattern: str) -> Column:
    """Format epoch milliseconds with a datetime ``pattern``, rendered in UTC."""
    ts = F.timestamp_millis(millis)
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)
