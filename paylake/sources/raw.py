"""Readers for the raw CDC tables.

Tables are read with their declared schema, never inferred, so a drifting file
fails loudly instead of changing the models' types. Column pruning and filters
still reach the Parquet scan because the read is an ordinary DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.sources.schemas import envelope_schema, raw_schema, table_name


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` (e.g. ``raw_customers``) under ``location``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, location: str, entity: str) -> DataFrame:
    """One raw CDC table (``entity`` such as ``"customers"``) with its declared schema."""
    return spark.read.schema(raw_schema(entity)).parquet(table_path(location, table_name(entity)))


def read_envelopes(spark: SparkSession, location: str) -> DataFrame:
    """The raw customer JSON envelopes with their declared schema."""
    return spark.read.schema(envelope_schema()).parquet(table_path(location, "raw_customer_envelopes"))
