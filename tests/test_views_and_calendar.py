"""Models as SQL views, calendar listings and the row-count summary."""

from __future__ import annotations

from paylake.plans import quality, reports
from paylake.plans.warehouse import Warehouse
from paylake.sources.sinks import register_views

from .conftest import AS_OF, data_dir


def test_models_can_be_queried_with_sql(spark):
    wh = Warehouse.from_location(spark, data_dir("sf0.001"), as_of=AS_OF)
    register_views({"stg_transactions": wh.stg_transactions, "dim_customers": wh.dim_customers})
    n = spark.sql("SELECT count(*) FROM stg_transactions t JOIN dim_customers c "
                  "ON t.debtor_customer_id = c.customer_id").first()[0]
    assert n == wh.stg_transactions.count() > 0


def test_calendar_listings(spark):
    wh = Warehouse.from_location(spark, data_dir("sf0.001"), as_of=AS_OF)
    year = reports.calendar_year(wh.dim_date, 2025)
    assert year.count() == 365
    weekdays, weekends = reports.calendar_weekdays(wh.dim_date).count(), reports.calendar_weekends(wh.dim_date).count()
    assert weekdays + weekends == 731 and weekends == 208
    assert [r["day_name"] for r in reports.calendar_weekends(wh.dim_date).limit(2).collect()] == ["Saturday",
                                                                                                  "Sunday"]


def test_row_count_summary(spark):
    wh = Warehouse.from_location(spark, data_dir("sf0.001"), as_of=AS_OF)
    rows = {r["model"]: r for r in quality.row_count_summary(
        {"dim_date": wh.dim_date, "stg_customers": wh.stg_customers}, {"dim_date": 731}).collect()}
    assert rows["dim_date"]["row_count"] == rows["dim_date"]["expected_count"] == 731
    assert rows["stg_customers"]["expected_count"] is None and rows["stg_customers"]["row_count"] > 0


MONTHLY_REVENUE_IN_SPARK_SQL = """
SELECT d.year, d.month, d.month_name, count(*) AS transaction_count,
       CAST(sum(t.transaction_amount) AS DECIMAL(38,9)) AS gross_revenue,
       CAST(sum(t.refund_amount) AS DECIMAL(38,9)) AS refunds,
       CAST(sum(t.fee_amount) AS DECIMAL(38,9)) AS fees,
       CAST(sum(t.net_transaction_amount) AS DECIMAL(38,9)) AS net_revenue
FROM fact_transaction_details t
LEFT JOIN fact_transactions f ON t.transaction_key = f.transaction_key
LEFT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year, d.month, d.month_name
"""


def test_analytical_sql_over_registered_models(spark, capsys):
    from paylake import jobs
    from paylake.__main__ import main

    wh = jobs.warehouse(spark, data_dir("sf0.01"), as_of=AS_OF)
    assert len(wh.register_views()) == 21
    got = sorted(map(tuple, spark.sql(MONTHLY_REVENUE_IN_SPARK_SQL).collect()), key=str)
    want = sorted(map(tuple, jobs.monthly_revenue(spark, data_dir("sf0.01"), as_of=AS_OF).collect()), key=str)
    assert got == want and got
    assert main(["sql", "SELECT count(*) AS n FROM stg_customers", "--raw", data_dir("sf0.001")]) == 0
    assert "|n  |" in capsys.readouterr().out
