"""Upkeep of the raw feeds themselves: removing repeated rows, and erasing personal data.

Both write new copies of the raw tables, under the same names, and leave the
delivered ones as they are.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.functions.columns import MICROS_PER_DAY
from paylake.operators.cleaning import DELETE_MARKER
from paylake.operators.joins import left_lookup
from paylake.sources import sinks
from paylake.sources.envelope import TEXT_FIELDS, readable_text
from paylake.sources.raw import read_envelopes, read_raw, table_path
from paylake.sources.schemas import NATURAL_KEYS, RAW_DDL, table_name

RAW_ID, CAPTURED_AT = "_airbyte_raw_id", "_airbyte_extracted_at"
#: Tables compacted or erased at the same time.
_PARALLEL = 4


def changes_only(raw: DataFrame, key: str) -> DataFrame:
    """The rows of a raw feed that say something new about their ``key``, just as delivered.

    In order of capture, a row goes if it repeats the delivery before it or equals
    the row before it in everything but delivery id and capture time. This is done
    day by day first: a key delivered very often is spread over its days, and
    little is left of it when the days are compared.
    """
    told = F.struct(*(c for c in raw.columns if c not in (RAW_ID, CAPTURED_AT)))
    rows = raw.withColumn("_day", F.floor(F.unix_micros(CAPTURED_AT) / F.lit(MICROS_PER_DAY)))
    for group in ([key, "_day"], [key]):
        in_time = Window.partitionBy(*group).orderBy(CAPTURED_AT, RAW_ID)
        # Copies of one delivery are equal in everything, so comparing what they tell removes them as well.
        rows = rows.withColumn("_before", F.lag(told).over(in_time)).where(
            F.col("_before").isNull() | ~F.col("_before").eqNullSafe(told)).drop("_before")
    return rows.drop("_day")


def compact_raw_feeds(spark: SparkSession, location: str, target: str) -> DataFrame:
    """Write every raw CDC table of ``location`` without its repeated and unchanged rows to ``target``, and count both."""

    def compact(entity: str) -> tuple:
        raw = read_raw(spark, location, entity)
        delivered, deliveries = raw.count(), raw.select(RAW_ID).distinct().count()
        left = sinks.write_counted(changes_only(raw, NATURAL_KEYS[entity]), table_path(target, table_name(entity)))
        return table_name(entity), delivered, delivered - deliveries, deliveries - left, left

    with ThreadPoolExecutor(_PARALLEL) as pool:
        counts = list(pool.map(compact, RAW_DDL))
    return spark.createDataFrame(
        counts, "table_name string, row_count bigint, repeated_rows bigint, unchanged_rows bigint, compacted_rows bigint")


def deleted_customers(raw_customers: DataFrame) -> DataFrame:
    """Ids of customers whose latest raw row carries a delete marker."""
    latest = F.max_by(F.col(DELETE_MARKER).isNotNull(), F.struct(CAPTURED_AT, RAW_ID))
    return raw_customers.where("customer_id IS NOT NULL").groupBy("customer_id").agg(latest.alias("_gone")).where("_gone").select("customer_id")


def erase_columns(rows: DataFrame, customers: DataFrame, columns: Iterable[str]) -> DataFrame:
    """``rows`` with ``columns`` emptied where ``customer_id`` is one of ``customers``, and ``_erased`` telling where."""
    known = customers.select("customer_id", F.lit(True).alias("_found")).withColumnRenamed("customer_id", "_gone_id")
    marked = left_lookup(rows, known, "customer_id", "_gone_id", ["_found"], row_key=RAW_ID)
    marked = marked.withColumn("_erased", F.coalesce("_found", F.lit(False))).drop("_found")
    return marked.withColumns({c: F.when(~F.col("_erased"), F.col(c)) for c in columns})


def erase_deleted_customers(spark: SparkSession, location: str, target: str) -> DataFrame:
    """Write the tables that hold personal data to ``target``, without that of customers deleted at the source.

    Rows that name no customer can't be judged: they stay as they are, and
    ``target``/unresolved_rows lists their delivery ids for a person to look at.
    """
    raw_customers = read_raw(spark, location, "customers")
    gone = sinks.write_and_reload(spark, deleted_customers(raw_customers), sinks.scratch_folder(spark, "deleted_customers"))
    methods, envelopes = read_raw(spark, location, "payment_methods"), read_envelopes(spark, location)
    tables = {
        "raw_customers": (raw_customers, raw_customers, ["email", "phone_number", "address", "risk_profile"]),
        "raw_payment_methods": (methods, methods, ["details"]),
        "raw_customer_envelopes": (envelopes, envelopes.withColumn("customer_id", readable_text(TEXT_FIELDS["customer_id"])), ["_airbyte_data"]),
    }
    counts = []
    for name, (raw, rows, columns) in tables.items():
        # Judged once and stored: the erased table, its counts and the list of unresolved rows all come from here.
        judged = sinks.write_and_reload(spark, erase_columns(rows, gone, columns), sinks.scratch_folder(spark, "erased"))
        sinks.write_table(judged.select(*raw.columns), table_path(target, name))
        unresolved = judged.where("customer_id IS NULL").select(F.lit(name).alias("table_name"), RAW_ID)
        unresolved.write.mode("append" if counts else "overwrite").parquet(f"{target.rstrip('/')}/unresolved_rows")
        counts.append((name, *judged.agg(F.count("*"), F.count_if("_erased"), F.count_if(F.col("customer_id").isNull())).first()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint, erased_rows bigint, unresolved_rows bigint")


# Reference statements in DuckDB's dialect over the raw tables, used by the tests.
def _compacted(entity: str) -> str:
    told = ", ".join([*(field.split()[0] for field in RAW_DDL[entity].split(", ")), DELETE_MARKER])
    return f"""
SELECT '{table_name(entity)}' AS table_name, (SELECT count(*) FROM {table_name(entity)}) AS row_count,
       (SELECT count(*) FROM {table_name(entity)}) - count(*) AS repeated_rows, count(*) FILTER (same) AS unchanged_rows,
       count(*) FILTER (NOT same) AS compacted_rows
FROM (SELECT row_number() OVER w > 1 AND lag(row({told})) OVER w IS NOT DISTINCT FROM row({told}) AS same
      FROM (SELECT DISTINCT ON ({RAW_ID}) * FROM {table_name(entity)})
      WINDOW w AS (PARTITION BY {NATURAL_KEYS[entity]} ORDER BY {CAPTURED_AT}, {RAW_ID}))"""


RAW_FEED_COMPACTION_SQL = "\nUNION ALL".join(_compacted(entity) for entity in RAW_DDL)

CUSTOMER_ERASURE_SQL = """
SELECT * FROM (
WITH gone AS (
  SELECT customer_id FROM (
    SELECT customer_id, _ab_cdc_deleted_at FROM raw_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC) = 1)
  WHERE _ab_cdc_deleted_at IS NOT NULL
), held AS (
  SELECT 'raw_customers' AS table_name, customer_id FROM raw_customers
  UNION ALL SELECT 'raw_payment_methods', customer_id FROM raw_payment_methods
  UNION ALL SELECT 'raw_customer_envelopes', CASE WHEN json_valid(_airbyte_data) THEN CASE WHEN json_type(_airbyte_data, '$.customer_id') = 'VARCHAR'
                   THEN json_extract_string(_airbyte_data, '$.customer_id') END END FROM raw_customer_envelopes
)
SELECT table_name, count(*) AS row_count, count(*) FILTER (customer_id IN (FROM gone)) AS erased_rows,
       count(*) FILTER (customer_id IS NULL) AS unresolved_rows
FROM held GROUP BY table_name)
"""
