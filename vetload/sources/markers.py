"""Distinguish columns that are missing from a Parquet file from columns that are null.

Spark fills a missing column with its schema default. This module sets that default to a sentinel: a value of the
column's type that never occurs in the billing data.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vetload.functions.columns import any_of
from vetload.sources.schemas import (
    KEY_TYPE,
    TEXT_TYPE,
    MissingColumnError,
    Schema,
    to_ddl,
)


def with_sentinel_defaults(schema: Schema) -> StructType:
    """Build a read schema with a sentinel default for each column."""
    read_schema = StructType()
    for field in StructType.fromDDL(to_ddl(schema)):
        read_schema.add(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _sentinel_literal(schema[field.name])},
        )
    return read_schema


def require_columns_in_all_files(
    df: DataFrame, columns: Schema, table_name: str
) -> None:
    """Eagerly validate all files, raising ``MissingColumnError`` if any is missing a required column.

    For numeric and string columns, Parquet statistics rule out the sentinels, so executors read only the footers.
    """
    invalid_df = df.where(any_of(_build_sentinel_checks(columns).values()))
    for file_path, missing_cols in invalid_df.select(
        "_metadata.file_path", _missing_column_names(columns)
    ).take(1):
        raise MissingColumnError(
            f"{table_name} lacks the column(s) {missing_cols} in {file_path}"
        )


def validate_columns_on_read(
    df: DataFrame, columns: Schema, table_name: str
) -> DataFrame:
    """Add a lazy check that fails the job when it reads a file that is missing a required column."""
    error_message = F.concat(
        F.lit(f"A file of {table_name} lacks the column(s) "),
        _missing_column_names(columns),
    )
    validated_df = df.where(
        F.when(
            any_of(_build_sentinel_checks(columns).values()),
            F.raise_error(error_message),
        ).otherwise(True)
    )
    # Overwrite the column metadata so that the sentinel defaults do not propagate to downstream tables.
    return validated_df.select(
        *(F.col(name).alias(name, metadata={"checked": True}) for name in df.columns)
    )


def _build_sentinel_checks(columns: Schema) -> dict[str, Column]:
    return {
        name: F.expr(f"{name} = {_sentinel_literal(data_type)}")
        for name, data_type in columns.items()
    }


def _missing_column_names(columns: Schema) -> Column:
    return F.concat_ws(
        ", ",
        *(
            F.when(is_missing, name)
            for name, is_missing in _build_sentinel_checks(columns).items()
        ),
    )


def _sentinel_literal(data_type: str) -> str:
    if data_type.startswith("decimal"):
        precision, scale = map(int, re.findall(r"\d+", data_type))
        # Spark does not support default values with more than 18 digits.
        digits = ("987654321" * 2)[:precision]
        return f"-{digits[:-scale]}.{digits[-scale:]}BD"
    literals = {KEY_TYPE: f"{123 - 2**63}L", TEXT_TYPE: "'\U0010fffd missing'"}
    return literals.get(data_type, f"{data_type.upper()} '9876-05-04 03:02:01.123456'")
