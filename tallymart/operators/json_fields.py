"""Extract fields from JSON objects that may be malformed."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, from_json, lit, regexp_replace

from tallymart.operators.frames import with_column_no_pushdown

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Random, so that no input contains it by accident or by design.
_SENTINEL = uuid.uuid4().hex

# Match everything up to the next number outside a string literal, then the number itself.
_NUMBER_PREFIX_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
_NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,}\]])"


def with_json_fields(
    df: DataFrame, json_column: str, fields: Sequence[str]
) -> DataFrame:
    """Extract the top-level ``fields`` of the JSON in ``json_column`` as string columns.

    Field names are case-sensitive. Non-string values are returned as JSON text, with numbers kept
    verbatim. A field is null if it is missing, is JSON null, or the input is not exactly one
    well-formed object.
    """
    # Spark would round numbers through a double, so parse them as sentinel-delimited strings.
    quoted_json = regexp_replace(
        json_column,
        _NUMBER_PREFIX_PATTERN + _NUMBER_PATTERN,
        f'$1"{_SENTINEL}<$2>{_SENTINEL}"',
    )
    # Spark stops parsing after the first value and would ignore trailing content. Wrap the input in
    # an array ending in a sentinel, and accept it only if the sentinel is the second element.
    wrapped_json = concat(lit("["), quoted_json, lit(f',{{"{_SENTINEL}":true}}]'))
    fields_ddl = ", ".join(f"`{name}`: string" for name in (*fields, _SENTINEL))
    parsed = from_json(
        wrapped_json, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS
    )

    def build_field_expr(name: str) -> str:
        unquoted_expr = f"""replace(replace(get(_parsed, 0).`{name}`, '"{_SENTINEL}<'), '>{_SENTINEL}"')"""
        stripped_expr = (
            f"replace(replace({unquoted_expr}, '{_SENTINEL}<'), '>{_SENTINEL}')"
        )
        return f"if(get(_parsed, 1).`{_SENTINEL}` IS NULL, NULL, {stripped_expr})"

    field_columns = {name: expr(build_field_expr(name)) for name in fields}
    return (
        with_column_no_pushdown(df, "_parsed", parsed)
        .withColumns(field_columns)
        .drop("_parsed")
    )
