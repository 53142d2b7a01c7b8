"""Field extraction from JSON string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeromart.functions.columns import ColumnOrName

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_fields(json_col: ColumnOrName, *keys: str) -> Column:
    """Extract the top-level `keys` as a struct of strings, or null if the JSON is invalid.

    Spark's parsers ignore trailing content after the first value. To reject it, the input is
    wrapped in both an object and an array, each with a sentinel entry appended. Only a single
    JSON value parses correctly in both.
    """
    fields_ddl = ", ".join(f"`{key}`: string" for key in keys)
    wrapper = F.from_json(
        F.concat(F.lit('{"text":'), json_col, F.lit(',"complete":true}')),
        f"text struct<{fields_ddl}>, complete boolean",
        _STRICT_JSON,
    )
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), json_col, F.lit(",0]"))) == 2
    )
    return F.when(wrapper["complete"] & is_single_value, wrapper["text"])


def english(translations: ColumnOrName) -> Column:
    """Extract the English value of `{"en": ..., "ru": ...}` verbatim, or null if unparseable."""
    return json_fields(translations, "en")["en"]
