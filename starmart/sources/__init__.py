"""Readers for Parquet and delimited text, batch discovery, and Parquet sinks."""

from starmart.sources.readers import (
    list_batch_folders,
    read_code_list,
    read_csv_header,
    read_csv_semicolon,
    read_parquet,
    read_tsv,
    typed_empty_table,
)
from starmart.sources.sinks import overwrite_partitions, write_clustered, write_overwrite, write_single_file

__all__ = [
    "list_batch_folders",
    "overwrite_partitions",
    "read_code_list",
    "read_csv_header",
    "read_csv_semicolon",
    "read_parquet",
    "read_tsv",
    "typed_empty_table",
    "write_clustered",
    "write_overwrite",
    "write_single_file",
]
