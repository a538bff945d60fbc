"""Compliance and fraud screening: what was known about the parties when a payment was made, and linked accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.columns import MICROS_PER_DAY, MONEY_TOTAL, utc_date
from paylake.operators.groups import connected_groups
from paylake.sources import sinks

#: Payments of one customer are counted week by week, so that very active customers are spread over tasks.
_PART_MICROS = 7 * MICROS_PER_DAY
#: Name -> days that a payment counts for.
_PERIODS = {"24h": 1, "30d": 30}


def kyc_at_payment(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Each payment with both parties' KYC status as recorded when it was made.

    ``history`` holds customer versions that don't overlap. Payments meet only the
    versions of their party that were valid in the same month, so a merchant
    with many payments and many versions doesn't compare each with each.
    """
    spark = transactions.sparkSession

    def month(time: str) -> Column:
        return F.trunc(utc_date(time), "month")

    paid = transactions.withColumn("_month", month("created_at"))
    roles = ("debtor", "creditor")
    months = paid.select(F.explode(F.array(*(f"{role}_customer_id" for role in roles))).alias("_customer"), "_month").distinct()
    valid = (F.col("_month") >= month("valid_from")) & (F.col("valid_to").isNull() | (F.col("_month") <= month("valid_to")))
    recorded = months.join(history, F.col("_customer") == F.col("customer_id")).where(valid).select(
        "_customer", F.col("_month").alias("_valid_in"), F.col("kyc_status").alias("_kyc"), "valid_from", "valid_to")
    recorded = sinks.write_and_reload(spark, recorded, sinks.scratch_folder(spark, "kyc_by_month"))
    for role in roles:
        at_payment = ((F.col(f"{role}_customer_id") == F.col("_customer")) & (F.col("_month") == F.col("_valid_in"))
                      & (F.col("created_at") >= F.col("valid_from"))
                      & (F.col("valid_to").isNull() | (F.col("created_at") < F.col("valid_to"))))
        paid = paid.join(recorded, at_payment, "left").withColumn(f"{role}_kyc_status", F.col("_kyc")).drop(*recorded.columns)
    verified = F.array(*(F.coalesce(F.col(f"{role}_kyc_status") == "VERIFIED", F.lit(False)) for role in roles))
    return paid.select("transaction_id", "created_at", "debtor_customer_id", "creditor_customer_id", "amount", "currency", "status",
                       "debtor_kyc_status", "creditor_kyc_status", F.forall(verified, lambda v: v).alias("both_verified"))


def payment_risk_features(transactions: DataFrame, disputes: DataFrame) -> DataFrame:
    """What the payer had done before each payment, and whether the payment was disputed later.

    Every payment enters a running total when it is made and leaves it when it
    is too old, so each total is a plain sum over what happened strictly before,
    however many payments lie in the period. The totals run week by week; what
    earlier weeks left is added up per week first.
    """
    at, customer = F.unix_micros("created_at"), F.col("debtor_customer_id").alias("customer")
    dated = transactions.where("created_at IS NOT NULL")
    amount = F.coalesce("amount", F.lit(0)).cast(MONEY_TOTAL)

    def event(time: Column, sign: int, periods: list[str], payment: Column | None = None, disputed: int = 0) -> Column:
        counts = [F.lit(sign if p in periods else 0).cast("long").alias(f"payments_{p}") for p in _PERIODS]
        nothing = F.lit(0).cast(MONEY_TOTAL)
        amounts = [((amount if sign > 0 else -amount) if p in periods else nothing).cast(MONEY_TOTAL).alias(f"amount_{p}") for p in _PERIODS]
        return F.struct(time.alias("at"), *counts, *amounts, (F.lit(None) if payment is None else time).cast("long").alias("previous"),
                        F.lit(disputed).cast("long").alias("disputes_before"),
                        (F.lit(None) if payment is None else payment).cast(
                            "struct<transaction_id:string,creditor_customer_id:string,payment_method_id:string>").alias("payment"))

    made = event(at, 1, list(_PERIODS), F.struct("transaction_id", "creditor_customer_id", "payment_method_id"))
    too_old = [event(at + F.lit(days * MICROS_PER_DAY), -1, [p]) for p, days in _PERIODS.items()]
    events = dated.select(customer, F.explode(F.array(made, *too_old)).alias("e"))
    disputed = disputes.where("created_at IS NOT NULL").select("transaction_id", "created_at", F.lit(0).alias("amount")).join(
        transactions.select("transaction_id", "debtor_customer_id"), "transaction_id")
    events = events.union(disputed.select(customer, event(at, 0, [], disputed=1).alias("e")))
    events = events.select("customer", F.floor(F.col("e.at") / F.lit(_PART_MICROS)).alias("part"), "e.*")

    summed = [f"{kind}_{p}" for kind in ("payments", "amount") for p in _PERIODS] + ["disputes_before"]
    totals = {**{c: F.sum(c) for c in summed}, "previous": F.max("previous")}
    by_part = events.groupBy("customer", "part").agg(*(total.alias(c) for c, total in totals.items()))
    earlier = Window.partitionBy("customer").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    left = by_part.select("customer", "part", (F.col("part") * F.lit(_PART_MICROS) - F.lit(1)).alias("at"),
                          *(total.over(earlier).alias(c) for c, total in totals.items()))
    before = Window.partitionBy("customer", "part").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    known = events.unionByName(left, allowMissingColumns=True).select(
        "customer", "at", "payment", *(total.over(before).alias(c) for c, total in totals.items())).where("payment IS NOT NULL")
    known = known.select(F.col("customer").alias("debtor_customer_id"), "at", "payment.*", F.timestamp_micros("previous").alias("previous_payment_at"),
                         *(F.coalesce(c, F.lit(0)).cast(MONEY_TOTAL if c.startswith("amount") else "long").alias(c) for c in summed))

    for name, column in (("is_new_creditor", "creditor_customer_id"), ("is_new_method", "payment_method_id")):
        key = ["debtor_customer_id", column]
        first = dated.where(F.col(column).isNotNull()).groupBy(*key).agg(F.min(at).alias("_first"))
        known = known.join(first, key, "left").withColumn(name, F.col("at") == F.col("_first")).drop("_first")
    undated = transactions.where("created_at IS NULL").select("transaction_id")
    later = disputes.select("transaction_id").distinct().withColumn("_disputed", F.lit(True))
    return known.unionByName(undated, allowMissingColumns=True).join(later, "transaction_id", "left").select(
        "transaction_id", "payments_24h", "amount_24h", "payments_30d", "amount_30d", "previous_payment_at", "is_new_creditor",
        "is_new_method", "disputes_before", F.coalesce("_disputed", F.lit(False)).alias("is_disputed"))


def linked_customers(customers: DataFrame) -> DataFrame:
    """Customers that share an email address or phone number with others, directly or through others.

    Customers are linked to the smallest one with the same contact, never in
    pairs, so a number that very many share costs one link for each. All tables
    here grow with the customers, so none is broadcast.
    """
    spark = customers.sparkSession
    contacts = customers.select("customer_id", F.explode(F.create_map(
        F.lit("email"), F.lower(F.trim("email")),
        F.lit("phone"), F.regexp_replace("phone_number", "[^0-9]", ""))).alias("kind", "value")).where("value <> ''")
    shared = contacts.groupBy("kind", "value").agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last"))
    shared = sinks.write_and_reload(spark, shared.where("first < last"), sinks.scratch_folder(spark, "shared_contacts"))
    groups = connected_groups(contacts.join(shared.hint("merge"), ["kind", "value"]).select(F.col("customer_id").alias("a"), F.col("first").alias("b")))
    members = groups.join(customers.select(F.col("customer_id").alias("member"), "kyc_status").hint("merge"), "member")
    members = sinks.write_and_reload(spark, members, sinks.scratch_folder(spark, "linked_customers"))
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"), F.count_if(F.col("kyc_status") == "REJECTED").alias("rejected_count"))
    return members.join(sizes.hint("merge"), "group_id").select(F.col("member").alias("customer_id"), "group_id", "group_size", "rejected_count", "kyc_status")


# Reference statements in DuckDB's dialect over the staged tables, used by the tests.
_KYC_THEN = """(SELECT h.kyc_status FROM customer_history h WHERE h.customer_id = t.{role}_customer_id AND h.valid_from <= t.created_at
                AND (t.created_at < h.valid_to OR h.valid_to IS NULL))"""
KYC_AT_PAYMENT_SQL = f"""
SELECT *, coalesce(debtor_kyc_status = 'VERIFIED' AND creditor_kyc_status = 'VERIFIED', false) AS both_verified
FROM (SELECT transaction_id, created_at, debtor_customer_id, creditor_customer_id, amount, currency, status,
             {_KYC_THEN.format(role='debtor')} AS debtor_kyc_status, {_KYC_THEN.format(role='creditor')} AS creditor_kyc_status
      FROM stg_transactions t)
"""

PAYMENT_RISK_FEATURES_SQL = """
SELECT p.transaction_id,
       CASE WHEN p.created_at IS NOT NULL THEN count(e.transaction_id) FILTER (e.created_at >= p.created_at - INTERVAL 24 HOUR) END AS payments_24h,
       CASE WHEN p.created_at IS NOT NULL
            THEN coalesce(sum(e.amount) FILTER (e.created_at >= p.created_at - INTERVAL 24 HOUR), 0) END::DECIMAL(38,9) AS amount_24h,
       CASE WHEN p.created_at IS NOT NULL THEN count(e.transaction_id) FILTER (e.created_at >= p.created_at - INTERVAL 720 HOUR) END AS payments_30d,
       CASE WHEN p.created_at IS NOT NULL
            THEN coalesce(sum(e.amount) FILTER (e.created_at >= p.created_at - INTERVAL 720 HOUR), 0) END::DECIMAL(38,9) AS amount_30d,
       max(e.created_at) AS previous_payment_at,
       CASE WHEN p.created_at IS NOT NULL THEN count(*) FILTER (e.creditor_customer_id = p.creditor_customer_id) = 0 END AS is_new_creditor,
       CASE WHEN p.created_at IS NOT NULL AND p.payment_method_id IS NOT NULL
            THEN count(*) FILTER (e.payment_method_id = p.payment_method_id) = 0 END AS is_new_method,
       CASE WHEN p.created_at IS NOT NULL THEN (
            SELECT count(*) FROM stg_disputes d JOIN stg_transactions o ON o.transaction_id = d.transaction_id
            WHERE o.debtor_customer_id = p.debtor_customer_id AND d.created_at < p.created_at) END AS disputes_before,
       EXISTS (SELECT 1 FROM stg_disputes d WHERE d.transaction_id = p.transaction_id) AS is_disputed
FROM stg_transactions p
LEFT JOIN stg_transactions e ON e.debtor_customer_id = p.debtor_customer_id AND e.created_at < p.created_at
GROUP BY p.transaction_id, p.created_at, p.debtor_customer_id, p.payment_method_id
"""

LINKED_CUSTOMERS_SQL = """
SELECT * FROM (
WITH RECURSIVE contacts AS (
  SELECT customer_id, 'email' AS kind, lower(trim(email, ' ')) AS value FROM stg_customers
  UNION ALL SELECT customer_id, 'phone', regexp_replace(phone_number, '[^0-9]', '', 'g') FROM stg_customers
), links AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM contacts a JOIN contacts b USING (kind, value)
  WHERE value <> '' AND a.customer_id <> b.customer_id
), reached AS (
  SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
), grouped AS (SELECT a AS customer_id, min(b) AS group_id FROM reached GROUP BY a)
SELECT customer_id, group_id, count(*) OVER g AS group_size, count(*) FILTER (kyc_status = 'REJECTED') OVER g AS rejected_count, kyc_status
FROM grouped JOIN stg_customers USING (customer_id) WINDOW g AS (PARTITION BY group_id))
"""
