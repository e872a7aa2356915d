"""Strict reading of JSON objects of any size, in which a value of the wrong kind spoils nothing but itself."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tillwise.functions.lists import let

LENGTH = "length of the text"
FLAWED = "flawed text"
PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": FLAWED,
    **dict.fromkeys(("maxStringLen", "maxNestingDepth", "maxNumLen"), str(2**31 - 1)),
}

# The parser's key length limit is not configurable. The pattern matches every string but truncates only long keys.
_PLAIN = r'[^"\\\x00-\x1f]'
_ESCAPED = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_STRING_TAIL_PATTERN = f"(?:{_PLAIN}++|{_ESCAPED})*+"
STRING_PATTERN = rf'("(?:{_PLAIN}|{_ESCAPED}){{0,99}}+)(?:{_STRING_TAIL_PATTERN}(?="\s*+:))?({_STRING_TAIL_PATTERN}"?)'


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct with ``schema``, returning null unless it is exactly one complete JSON object.

    Unknown fields are ignored regardless of content, and the last value of a duplicate key is used. Nearly all records
    are parsed in a single pass. Only those that fail are reparsed, to distinguish malformed JSON from a type mismatch.
    """
    string_schema = _with_string_leaves(schema)

    def reparse(first_pass: Column) -> Column:
        def parse_if_valid(truncated_text: Column) -> Column:
            is_valid = let(
                _parse_wrapped(truncated_text, StructType()),
                lambda parsed: _is_valid_object(parsed, truncated_text),
            )
            return when(
                is_valid, _parse_by_level(truncated_text, string_schema, first_pass)
            )

        return let(regexp_replace(text, STRING_PATTERN, "$1$2"), parse_if_valid)

    def unwrap_or_reparse(parsed: Column) -> Column:
        value = get(parsed["items"], 0).dropFields(f"`{LENGTH}`")
        return when(_is_valid_object(parsed, text), value).otherwise(reparse(value))

    return let(_parse_wrapped(text, string_schema), unwrap_or_reparse).try_cast(schema)


def _parse_wrapped(text: Column, schema: StructType) -> Column:
    """Parse ``text`` wrapped in an array, followed by a sentinel object holding its length in bytes.

    Spark's parser stops after the first value and ignores the rest. Inside the array, trailing content either causes
    a syntax error or displaces the sentinel.
    """
    wrapped = concat(
        lit('{"items":['), text, lit(f',{{"{LENGTH}":'), octet_length(text), lit("}]}")
    )
    items_type = ArrayType(StructType(list(schema)).add(LENGTH, "long"))
    return from_json(
        wrapped,
        StructType().add("items", items_type).add(FLAWED, "string"),
        PARSER_OPTIONS,
    )


def _is_valid_object(parsed: Column, text: Column) -> Column:
    items = parsed["items"]
    is_single_value = (size(items) == 2) & (get(items, 1)[LENGTH] == octet_length(text))
    return parsed[FLAWED].isNull() & get(items, 0).isNotNull() & is_single_value


def _parse_by_level(text: Column, schema: StructType, fallback: Column) -> Column:
    """Parse each element of an array of objects separately, since a non-object element breaks the parser."""

    def parse_nested(value: Column, data_type: DataType, fallback: Column) -> Column:
        if data_type == _with_string_elements(data_type):
            return coalesce(value, fallback)
        if isinstance(data_type, StructType):
            return struct(
                *(
                    parse_nested(value[f.name], f.dataType, fallback[f.name]).alias(
                        f.name
                    )
                    for f in data_type
                )
            )
        null_element = lit(None).cast(data_type.elementType)
        return coalesce(
            transform(
                value,
                lambda item: _parse_by_level(item, data_type.elementType, null_element),
            ),
            fallback,
        )

    return let(
        from_json(text, _with_string_elements(schema), PARSER_OPTIONS),
        lambda parsed: parse_nested(parsed, schema, fallback),
    )


def _with_string_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_string_leaves(field.dataType))
                for field in data_type
            ]
        )
    return (
        ArrayType(_with_string_leaves(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else StringType()
    )


def _with_string_elements(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_string_elements(field.dataType))
                for field in data_type
            ]
        )
    return ArrayType(StringType()) if isinstance(data_type, ArrayType) else data_type
