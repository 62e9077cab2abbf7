"""The balance report written as Spark SQL over temporary views.

Teams that keep their reports as SQL text can run this form; it gives the same
rows as ``cardledger.plans.report.bill_report`` (the tests compare the two).
The three tables are registered under unique temporary view names for the
time it takes Spark to analyse the statement, then unregistered; the returned
DataFrame keeps the analysed plan and does not depend on the views any more.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Both ledgers are summed in one pass over their successful rows, before any card is read.
BILL_REPORT_SQL = """
WITH movements AS (
  SELECT card_number, amount AS spent, CAST(NULL AS BIGINT) AS paid
  FROM {debits} WHERE upper(status) = 'SUCCESS'
  UNION ALL
  SELECT card_number, NULL, amount FROM {credits} WHERE upper(status) = 'SUCCESS'
), debts AS (
  SELECT card_number, sum(spent) - sum(paid) AS owed FROM movements GROUP BY card_number
)
SELECT card_number, card_type, full_name, contact_number AS mobile, email,
       concat(address, '_', city, '_', country) AS cust_address, billing_day, card_limit,
       card_limit - owed AS available_limit, owed AS outstanding_amount
FROM debts JOIN {cards} USING (card_number)
WHERE owed <> 0 AND active_flag = 'A' AND card_limit IS NOT NULL
"""


def bill_report_via_sql(spark: SparkSession, cards: DataFrame, debits: DataFrame,
                        credits: DataFrame) -> DataFrame:
    """Run the report's SQL text over the three final tables."""
    suffix = uuid.uuid4().hex[:12]
    names = {"cards": f"cards_{suffix}", "debits": f"debits_{suffix}",
             "credits": f"credits_{suffix}"}
    frames = {"cards": cards, "debits": debits, "credits": credits}
    for role, name in names.items():
        frames[role].createOrReplaceTempView(name)
    try:
        result = spark.sql(BILL_REPORT_SQL.format(**names))
        result.schema  # analyse now, while the views exist
        return result
    finally:
        for name in names.values():
            spark.catalog.dropTempView(name)
