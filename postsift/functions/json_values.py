"""Strict JSON parsing and pretty-printing.

By default, ``from_json`` ignores trailing content after the first value and coerces numbers to
strings when the schema asks for them. Both cases must be detected to identify malformed input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from postsift.functions.binding import let

INDENT = "    "

# Matches a string, an empty object or array, a structural character, or any other literal.
_TOKEN = r""""(?:[^"\\]++|\\.)*+"|[{\[]\s*+[}\]]|[{}\[\],:]|[^\s{}\[\],:]++"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Variant types accepted for each target scalar type.
_VARIANT_TYPE_PATTERNS = {
    LongType(): "^BIGINT",
    DoubleType(): "^(BIGINT|DECIMAL|DOUBLE)",
    StringType(): "^STRING",
}


def parse_json_strict(text: Column) -> Column:
    """Parse exactly one JSON value as a variant, ignoring whitespace; otherwise return null."""
    elements = parse_json_array_strict(F.concat(F.lit("["), text, F.lit("]")))
    return let(elements, lambda values: F.when(F.size(values) == 1, F.get(values, 0)))


def parse_json_array_strict(text: Column) -> Column:
    """Parse exactly one JSON array of any length into variants; otherwise return null.

    The text is parsed as the first of two nested arrays. The second is a sentinel containing a hash
    of the text, which ends up in second position only if the input has no trailing content.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(",["), sentinel.cast("string"), F.lit("]]")
    )

    def unwrap_if_valid(arrays: Column) -> Column:
        return F.when(
            F.get(F.get(arrays, 1), 0).try_cast("bigint") == sentinel, F.get(arrays, 0)
        )

    return let(
        F.from_json(wrapped, "array<array<variant>>", _STRICT_JSON_OPTIONS),
        unwrap_if_valid,
    )


def cast_variant_strict(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type`` without type coercion.

    Returns null for a value of a different JSON type, or for an array containing one. Keys are
    case-sensitive, and keys that are not in the schema are ignored.
    """
    if isinstance(data_type, VariantType):
        return value
    if isinstance(data_type, StructType):
        return let(
            F.try_variant_get(value, "$", "map<string, variant>"),
            lambda field_map: F.when(
                field_map.isNotNull(),
                F.struct(
                    *(
                        cast_variant_strict(field_map[f.name], f.dataType).alias(f.name)
                        for f in data_type
                    )
                ),
            ),
        )
    if isinstance(data_type, ArrayType):
        elements = F.try_variant_get(value, "$", "array<variant>")
        return let(
            F.transform(
                elements, lambda item: cast_variant_strict(item, data_type.elementType)
            ),
            lambda items: F.when(F.forall(items, F.isnotnull), items),
        )
    return F.when(
        F.schema_of_variant(value).rlike(_VARIANT_TYPE_PATTERNS[data_type]),
        value.try_cast(data_type),
    )


def to_json_text(value: Column) -> Column:
    """Serialize any value, including null, to JSON without escaping non-ASCII characters."""
    return let(
        F.to_json(F.array(value)),
        lambda text: text.substr(F.lit(2), F.length(text) - 2),
    )


def new_line(depth: Column | int) -> Column:
    return F.concat(F.lit("\n"), F.repeat(F.lit(INDENT), depth))


def pretty_print_json(text: Column, depth: int) -> Column:
    """Format valid JSON with one member per line, indented from ``depth``, preserving literals."""

    def append_token(acc: Column, token: Column) -> Column:
        is_open = token.isin("{", "[")
        is_close = token.isin("}", "]")
        level = acc.level + is_open.cast("int") - is_close.cast("int")
        prefix = F.when(is_close, new_line(level))
        suffix = F.when(is_open | (token == ","), new_line(level)).when(
            token == ":", " "
        )
        output = F.concat_ws("", acc.text, prefix, token, suffix)
        return F.struct(output.alias("text"), level.alias("level"))

    initial = F.struct(F.lit("").alias("text"), F.lit(depth).alias("level"))
    return F.aggregate(
        F.regexp_extract_all(text, F.lit(_TOKEN), 0), initial, append_token
    ).text
