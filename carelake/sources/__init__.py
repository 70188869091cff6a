"""Sources, sinks and the catalog: raw zones, CSV, JSON and Parquet."""

from carelake.sources.io import (
    cast_by_name,
    external_table,
    land_raw,
    output_dir,
    raw_table_path,
    read_raw,
    scan_csv,
    scan_json,
    scan_parquet,
    sink_parquet,
    workspace_dir,
)
from carelake.sources.schemas import (
    CLEANSED_TABLES,
    CLEANSING_INPUTS,
    NATURAL_KEYS,
    RAW_TABLES,
    RAW_TYPES,
)

__all__ = [
    "CLEANSED_TABLES", "CLEANSING_INPUTS", "NATURAL_KEYS", "RAW_TABLES",
    "RAW_TYPES", "cast_by_name", "external_table", "land_raw", "output_dir",
    "raw_table_path", "read_raw", "scan_csv", "scan_json", "scan_parquet",
    "sink_parquet", "workspace_dir",
]
