"""Landing sources: declared schemas, typed reads, conformance and sinks."""

from shopworks.sources.conform import conform_columns, conform_source, normalize_product_type
from shopworks.sources.read import Sources, read_source, read_table, source_path
from shopworks.sources.schemas import FEED_SCHEMA, PROFILE_SCHEMA, SOURCE_SCHEMAS, required_fields

__all__ = [
    "FEED_SCHEMA",
    "PROFILE_SCHEMA",
    "SOURCE_SCHEMAS",
    "Sources",
    "conform_columns",
    "conform_source",
    "normalize_product_type",
    "read_source",
    "read_table",
    "required_fields",
    "source_path",
]
