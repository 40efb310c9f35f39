"""Encoding and decoding of topic record payloads: flat JSON objects with string values."""

import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    is_valid_utf8,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sluicebox.functions.arrays import let, prefix_scan

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Also matches unterminated strings, which keeps the scan linear on any input.
_LENIENT_JSON_STRING_PATTERN = f"{_JSON_STRING_PATTERN}?"
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"


def encode_json_object(columns: Mapping[str, str]) -> Column:
    """Encode a row as UTF-8 JSON, keeping nulls. ``columns`` maps JSON keys to column names."""
    fields = struct(*[col(name).alias(key) for key, name in columns.items()])
    return to_json(fields, {"ignoreNullFields": "false"}).cast("binary")


def decode_json_object(payload: Column, keys: Sequence[str]) -> Column:
    """Parse ``keys`` into a struct of strings. Return null unless the payload is exactly one JSON object.

    Numbers, arrays and objects keep their original JSON text, minus whitespace between tokens. They are quoted before
    parsing because ``from_json`` would round and reformat the numbers. Quoting would hide syntax errors inside
    nested values, so payloads that contain any are also parsed unmodified.

    ``from_json`` ignores trailing content after the first value. To detect it, the payload is parsed as an array
    element between sentinel objects. The sentinels hold the payload's own hash, so it cannot forge them.
    """
    text = payload.cast("string")
    payload_hash = xxhash64(payload).cast("string")
    sentinel = concat(lit('{"_seal":"'), payload_hash, lit('"}'))
    fields = ", ".join(f"`{key}`: string" for key in (*keys, "_seal"))
    schema = f"items array<struct<{fields}>>, corrupt string"

    def parse(variants: Column) -> Column:
        def validate_and_unwrap(parsed: Column) -> Column:
            items = parsed["items"]
            sentinels = F.filter(
                items,
                lambda item, index: (index % 2 == 0) & (item["_seal"] == payload_hash),
            )
            is_valid = (size(items) == 2 * size(variants) + 1) & (
                size(sentinels) == size(variants) + 1
            )
            return when(parsed["corrupt"].isNull() & is_valid, get(items, 1))

        wrapped = concat_ws(
            ",",
            sentinel,
            transform(variants, lambda variant: concat_ws(",", variant, sentinel)),
        )
        return let(
            from_json(
                concat(lit('{"items":['), wrapped, lit("]}")),
                schema,
                _STRICT_JSON_OPTIONS,
            ),
            validate_and_unwrap,
        )

    variants = (
        when(~text.rlike(r":\s*+[-0-9\[{]"), array(text))
        .when(~text.rlike(r":\s*+[\[{]"), array(_quote_numbers(text)))
        .otherwise(array(_quote_numbers(_quote_nested(text)), text))
    )
    return when(is_valid_utf8(text), let(variants, parse))


def decode_error_reason(payload: Column, decoded: Column) -> Column:
    """Return the reason ``decode_json_object`` rejected a payload, or null if decoding succeeded."""
    return (
        when(decoded.isNotNull(), None)
        .when(payload.isNull() | (length(payload) == 0), "no_payload")
        .when(~is_valid_utf8(payload.cast("string")), "bad_encoding")
        .otherwise("not_json_object")
    )


def _quote_numbers(flat_json: Column) -> Column:
    """Quote the numeric values of a flat JSON object, skipping over string literals."""
    value_prefix_pattern = rf'(?:{_JSON_STRING_PATTERN}|[^":]++|:(?!\s*+[-0-9]))*+:\s*+'
    return regexp_replace(
        flat_json, rf"\G({value_prefix_pattern})({_JSON_NUMBER_PATTERN})", '$1"$2"'
    )


def _quote_nested(text: Column) -> Column:
    """Quote nested arrays and objects as JSON strings, tracking bracket depth to find their boundaries."""

    def depth_delta(token: Column) -> Column:
        return when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)

    def rewrite(token: Column, depth_after: Column) -> Column:
        minified = regexp_replace(
            token, rf"({_LENIENT_JSON_STRING_PATTERN})|\s++", "$1"
        )
        return (
            when((depth_delta(token) > 0) & (depth_after == 2), concat(lit('"'), token))
            .when(
                (depth_delta(token) < 0) & (depth_after == 1), concat(token, lit('"'))
            )
            .when(depth_after > 1, regexp_replace(minified, r'["\\]', r"\\$0"))
            .otherwise(token)
        )

    def rewrite_all(tokens: Column) -> Column:
        return array_join(
            zip_with(
                tokens,
                prefix_scan(transform(tokens, depth_delta), operator.add),
                rewrite,
            ),
            "",
        )

    return let(
        regexp_extract_all(
            text, lit(rf'(?s)(?:{_LENIENT_JSON_STRING_PATTERN}|[^"\[\]{{}}]++)++|.'), 0
        ),
        rewrite_all,
    )
