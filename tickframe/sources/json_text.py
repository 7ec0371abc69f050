"""Strict parsing of JSON objects stored in a string column."""

from pyspark.sql import DataFrame

from tickframe.frames import derive, evaluate_once

_JSON_OPTIONS = """map('columnNameOfCorruptRecord', '_unparsed',
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"""


def parse_object(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Parse ``column`` with ``schema`` into a ``doc`` struct, which is null if the value is not a JSON object.

    Duplicate keys resolve to the last value. A field with a type mismatch becomes null without affecting the others.
    Spark flags both type mismatches and truncated JSON as corrupt records. The leading fields of truncated JSON
    cannot be trusted, so only the flagged rows are parsed again to distinguish the two cases.
    """
    parsed_df = evaluate_once(
        df, "doc", f"from_json({column}, '{schema}, _unparsed STRING', {_JSON_OPTIONS})"
    )
    # An all-string schema cannot produce type mismatches.
    is_object = f"from_json({column}, '_any STRING, _unparsed STRING', {_JSON_OPTIONS})._unparsed IS NULL"
    return derive(
        parsed_df,
        doc=f"IF({may_be_complete_object(column)} AND (doc._unparsed IS NULL OR {is_object}), doc, NULL)",
    )


def parse_nested(json_expr: str, data_type: str) -> str:
    """Build an expression that parses nested raw JSON as ``data_type``, or null on an object/array mismatch."""
    opening_bracket = "[" if data_type.startswith("ARRAY") else "{"
    return f"IF(startswith({json_expr}, '{opening_bracket}'), from_json({json_expr}, '{data_type}', map('allowSingleQuotes', 'false')), NULL)"


def may_be_complete_object(column: str) -> str:
    """Build a cheap predicate that accepts all complete JSON objects and rejects nulls and most truncated JSON."""
    return rf"ifnull(endswith({column}, '}}') OR {column} RLIKE r'\}}\s*\z', false)"


def may_contain_string(column: str, value: str) -> str:
    """Build a cheap predicate that accepts any JSON containing the string ``value``, even if Unicode-escaped."""
    return rf"""(contains({column}, '"{value}"') OR contains({column}, r'\u'))"""
