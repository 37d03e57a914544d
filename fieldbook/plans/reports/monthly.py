"""State rates as they stood at the end of each month, while reports and corrections came in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.functions import sentinel_to_null
from fieldbook.operators.joins import attach_scalar
from fieldbook.plans.reports import report_lines
from fieldbook.plans.reports.history import file_arrivals
from fieldbook.plans.schools import CLEAN_COLUMNS
from fieldbook.sources.reports import accepted_records, classify_lines


def _month(time: str) -> Column:
    """First day of the UTC month, whatever the session's time zone."""
    return F.trunc(F.to_utc_timestamp(time, F.current_timezone()), "month")


def current_months(lines: DataFrame) -> DataFrame:
    """Arrivals current at some month's end: file_id, first_month and last_month.

    An arrival is current until another one of its file name comes.  Those replaced in their own month are
    left out.
    """
    arrivals = file_arrivals(lines).withColumn("first_month", _month("received_at"))
    arrivals = attach_scalar(arrivals, arrivals.agg(F.max("first_month").alias("latest")))
    replaced = F.add_months(_month("next_received_at"), -1)
    return arrivals.withColumn("last_month", F.coalesce(replaced, "latest")).filter("first_month <= last_month").select(
        "file_id", "first_month", "last_month"
    )


def monthly_rates(lines: DataFrame) -> DataFrame:
    """Schools and mean rates per state at the end of each month in which a file arrived.

    Lines are parsed once.  A row that several files hold at once counts once: of the periods of equal rows,
    each keeps only the months after those before it.  Rows meet their months just before they are added up,
    so the shuffle doesn't grow with the months.
    """
    records = accepted_records(classify_lines(lines)).join(current_months(lines), "file_id")
    rates = {c: sentinel_to_null(c) for c in ("mmr", "overall")}
    periods = records.withColumns(rates).select(*CLEAN_COLUMNS, "first_month", "last_month").distinct()
    earlier = Window.partitionBy(*CLEAN_COLUMNS).orderBy("first_month", "last_month").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.greatest("first_month", F.add_months(F.max("last_month").over(earlier), 1))
    apart = periods.withColumn("begins", begins).filter("begins <= last_month")
    months = F.explode(F.sequence("begins", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("month")
    rates_by_month = apart.select("state", "mmr", "overall", months).groupBy("month", "state").agg(
        F.count("*").alias("n_schools"), F.avg("mmr").alias("mean_mmr"), F.avg("overall").alias("mean_overall")
    )
    return rates_by_month.join(lines.select(_month("received_at").alias("month")).distinct(), "month", "left_semi")


def monthly_state_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's vaccination rates as they stood at every month's end."""
    return monthly_rates(report_lines(spark, folder))
