"""Month-end closing: the month's employee changes, then everyone's pay, on stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.functions.money import net_pay
from orgscope.operators import changes as C
from orgscope.plans.common import CLOSURE, closure_of, snapshot
from orgscope.plans.writes import MOST_PARTS, pay_rows, with_payroll_ids
from orgscope.session import cut_lineage, scratch_path
from orgscope.sources.store import DELETED, TableStore
from orgscope.sources.tables import table_path

# Example bands for a closing (our own figures).
CLOSING_BANDS = (
    ("Vice President", 3200000),
    ("Team Manager", 1900000),
    ("People Partner", 1200000),
    ("Data Analyst", 1000000),
    ("Account Manager", 950000),
)
POSTED_COLUMNS = ["pay_period", "employee_id", "department_id", "base_salary", "net_pay"]


def _month(ts: str = "ts"):
    return F.substring(F.col(ts).cast("string"), 1, 7)


def close_month(store: TableStore, folder: str, month: str, bands=CLOSING_BANDS, fallback: int = 1100000,
                bonus: str = "25000.00", deductions: str = "4500.00") -> bool:
    """Apply one month's employee changes to the stored tables and post everyone's pay for it, in one commit.

    A month that the store lists as closed is left alone (returns False), so it is never paid twice. Employees
    with a posted pay row can no longer be deleted. Only employees that changed are written.
    """
    if store.has("closed_months") and not store.read("closed_months").where(F.col("month") == month).isEmpty():
        return False
    t = snapshot(store.spark, folder, store.root)
    changes = cut_lineage(C.ordered_changes(t.hr_events).where(_month() == month))
    static = C.static_rejections(changes, t.employees, t.departments, t.locations, t.payroll, t.leave_requests)
    after, closure, outcomes = C.apply_changes(t.employees, closure_of(t), changes, static)
    ids = cut_lineage(outcomes.where("reason is null").select(F.col("k").alias("employee_id")).distinct())
    gone = t.employees.join(ids, "employee_id", "left_semi").join(after, "employee_id", "left_anti")
    changed = (after.join(ids, "employee_id", "left_semi").withColumn(DELETED, F.lit(False))
               .unionByName(gone.withColumn(DELETED, F.lit(True))))
    pay = with_payroll_ids(pay_rows(after, month, bands, fallback, bonus, deductions), t.payroll, ["employee_id"])
    posted = pay.withColumn("net_pay", net_pay()).join(after.select("employee_id", "department_id"), "employee_id")
    rejected = outcomes.where("reason is not null").select(
        F.lit(month).alias("month"), "event_id", F.col("o.ts").alias("ts"), "op", F.col("k").alias("employee_id"), "reason")
    store.commit({CLOSURE: closure}, changes={"employees": changed},
                 appends={"payroll": pay, "monthly_postings": posted.select(*POSTED_COLUMNS), "monthly_rejections": rejected,
                          "closed_months": store.spark.createDataFrame([(month,)], "month string")},
                 bases={name: table_path(folder, name) for name in ("employees", "payroll")})
    store.compact(MOST_PARTS)
    return True


def month_end_close(spark: SparkSession, folder: str, store_root: str | None = None, **pay) -> DataFrame:
    """Close every month in which the feed changes employees, oldest first, each on what the last one left.

    ``pay`` passes bands, fallback, bonus and deductions on to ``close_month``. Returns one row per posted pay
    row, with the department that the employee had at that moment.
    """
    store = TableStore(spark, store_root or scratch_path(spark, "store"))
    months = C.ordered_changes(snapshot(spark, folder, store.root).hr_events).select(_month().alias("month")).distinct()
    for month in sorted(row.month for row in months.collect()):
        close_month(store, folder, month, **pay)
    if not store.has("monthly_postings"):
        return spark.createDataFrame([], "pay_period string, employee_id bigint, department_id bigint, base_salary decimal(12,2), net_pay decimal(14,2)")
    return store.read("monthly_postings")
