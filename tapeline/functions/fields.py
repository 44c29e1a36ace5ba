"""Field extraction from raw feed lines: comma-separated text and JSON objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeline.functions.numbers import parse_integer_text, parse_price_text
from tapeline.schema import PRICE

# Bare NaN and Infinity tokens are not JSON, but feeds send them as numbers.
# They are rewritten to strings first so the line still parses and the field
# itself is then rejected as non-numeric. Only whole strings may follow a token up
# to the end of the line; otherwise it stands inside a string and is left alone.
_REST = r'(?:[^"\\]++|"(?:[^"\\]++|\\.)*+")*+\z'
_NON_NUMERIC_TOKEN = r"(?<=[:\[,\s])([+-]?(?:NaN|Infinity))(?=\s*+[,}\]]" + _REST + ")"
# White space JSON allows around a document.
_JSON_SPACE = " \t\n\r"


def split_fields(line: Column) -> Column:
    """Split on every comma, keeping empty fields; no quoting, trimming or header."""
    return F.split(line, ",", -1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (from 0) of a split line, or null when the line is shorter."""
    return F.get(fields, F.lit(i))


def parse_json_object(line: Column, keys: list[str]) -> Column:
    """The line as a VARIANT when it is exactly one JSON object, else null.

    The line is parsed as the first of two elements, so that a second document
    behind it is noticed. The parser refuses objects that name a key twice: those
    are read once more, for ``keys`` alone, and the last value of a key counts.
    """
    # Few lines hold such a token; the pattern is slow on the others.
    suspect = line.contains("NaN") | line.contains("Infinity")
    cleaned = F.when(suspect, F.regexp_replace(line, _NON_NUMERIC_TOKEN, '"$1"')).otherwise(line)
    document = F.btrim(line, F.lit(_JSON_SPACE))
    one_object = document.startswith("{") & document.endswith("}")
    pair = F.try_parse_json(F.concat(F.lit("["), cleaned, F.lit(",0]")))
    alone = F.try_variant_get(pair, "$[1]", "string") == "0"
    fields = ", ".join(f"`{k}` VARIANT" for k in keys)
    # Null for all other lines: Spark may evaluate this for every line, whatever the condition below.
    refused = F.when(pair.isNull(), F.concat(F.lit('{"doc":'), cleaned, F.lit(',"end":0}')))
    repeated = F.from_json(
        refused,
        f"doc STRUCT<{fields}>, end INT, bad STRING",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "bad"},
    )
    last_values = F.when((repeated["end"] == 0) & repeated["bad"].isNull(), F.to_variant_object(repeated["doc"]))
    return F.when(
        one_object,
        F.when(pair.isNull(), last_values).when(alone, F.try_variant_get(pair, "$[0]", "variant")),
    )


def json_key(doc: Column, key: str) -> Column:
    """A top-level key's value as a VARIANT; null when the key is absent."""
    return F.try_variant_get(doc, f"$.{key}", "variant")


def extract_json_fields(line: Column, keys: list[str]) -> Column:
    """A struct of the given top-level keys (as VARIANT values) of a one-object JSON line;
    null for a line that is not exactly one JSON object. Keys match case-sensitively."""
    doc = parse_json_object(line, keys)
    return F.when(doc.isNotNull(), F.struct(*[json_key(doc, k).alias(k) for k in keys]))


def json_type(value: Column) -> Column:
    """Variant type name of a value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID (JSON null)..."""
    return F.schema_of_variant(value)


def json_string(value: Column) -> Column:
    """The value when it is a JSON string; null otherwise."""
    return F.when(json_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _is_text(value: Column) -> Column:
    return F.to_json(value).startswith('"')


def json_integer(value: Column, type_name: str) -> Column:
    """An integer value: a JSON number truncated toward zero, or integer text.

    Numbers are read from their JSON text, which is cheaper than casting a VARIANT.
    """
    number = F.to_json(value).try_cast("decimal(38,18)").try_cast(type_name)
    text = F.try_variant_get(value, "$", "string")
    return F.when(_is_text(value), parse_integer_text(text, type_name)).otherwise(number)


def json_price(value: Column) -> Column:
    """A price value: a JSON number or numeric text, rounded half up to six places."""
    text = F.try_variant_get(value, "$", "string")
    return F.when(_is_text(value), parse_price_text(text)).otherwise(F.to_json(value).try_cast(PRICE))
