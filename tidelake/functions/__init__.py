"""Column rules and value rendering."""

from tidelake.functions.rules import (
    DECIMAL_RULES,
    DEFAULT_RULES,
    LITERAL_RULES,
    ENTITY_COLUMNS,
    NUMBER_PATTERN,
    bad_measure,
    cast_measures,
    document_identity,
    lower_categories,
    strip_id_hyphens,
    upper_document_type,
    is_number,
    lower_text,
    parse_decimal,
    parse_float,
    stamp_load_date,
    standardize,
    strip_hyphens,
    upper_text,
    validate_load_date,
)
from tidelake.functions.text import results_as_text

__all__ = [
    "DECIMAL_RULES",
    "DEFAULT_RULES",
    "LITERAL_RULES",
    "ENTITY_COLUMNS",
    "NUMBER_PATTERN",
    "bad_measure",
    "cast_measures",
    "document_identity",
    "lower_categories",
    "strip_id_hyphens",
    "upper_document_type",
    "is_number",
    "lower_text",
    "parse_decimal",
    "parse_float",
    "results_as_text",
    "stamp_load_date",
    "standardize",
    "strip_hyphens",
    "upper_text",
    "validate_load_date",
]
