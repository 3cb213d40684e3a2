"""Overlaps between leave requests of people with the same manager."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgscope.functions.text import norm_token


WEEK = range(7)


def _weeks(requests: DataFrame) -> DataFrame:
    """One row per request and ``week`` it touches, none if it ends before it starts.

    ``days`` has a bit for each day of the week that it covers, both ends included.
    """
    first, last = F.unix_date("start_date"), F.unix_date("end_date")
    weeks = (requests.where("start_date <= end_date").withColumns({"_first": first, "_last": last})
             .withColumn("week", F.explode(F.sequence(F.floor(F.col("_first") / 7), F.floor(F.col("_last") / 7)))))
    covered = F.expr("shiftleft(1, int(least(_last - 7 * week, 6)) + 1) - shiftleft(1, int(greatest(_first - 7 * week, 0)))")
    return weeks.withColumn("days", covered).drop("_first", "_last")


def _on(days: str, day: int) -> Column:
    """1 if the bit of ``day`` is set in ``days``, else 0."""
    return F.shiftright(days, day).bitwiseAND(F.lit(1))


def pending_leave_impact(leave: DataFrame, employees: DataFrame) -> DataFrame:
    """(leave_request_id, employee_id, peers, peak_away, peak_date) per pending request of an employee.

    ``peers`` counts the others with the same manager; ``peak_away`` how many of
    them have approved leave on the worst day of the request, ``peak_date`` the
    first such day (null if nobody is away). People away are counted once per
    manager and day, so no request is ever paired with another. A row holds the
    days of a week, so that long requests do not multiply the rows.
    """
    people = employees.select("employee_id", "manager_id")
    status = norm_token("status")
    pending = leave.where(status == "PENDING").select("leave_request_id", "employee_id", "start_date", "end_date").join(people, "employee_id")
    teams = people.where("manager_id is not null").groupBy("manager_id").agg(F.count(F.lit(1)).alias("team"))
    approved = leave.where(status == "APPROVED").select("employee_id", "start_date", "end_date")
    away = (_weeks(approved.join(people.where("manager_id is not null"), "employee_id"))
            .groupBy("employee_id", "manager_id", "week").agg(F.bit_or("days").alias("away")))
    per_week = away.groupBy("manager_id", "week").agg(*[F.sum(_on("away", i)).alias(f"n{i}") for i in WEEK])
    own = away.select("employee_id", "week", F.col("away").alias("self"))

    def on_day(i: int) -> Column:
        """The others away on day ``i``, most first, and its date; null if there are none or the request leaves it out."""
        others = F.col(f"n{i}") - F.coalesce(_on("self", i), F.lit(0))
        date = F.date_from_unix_date((7 * F.col("week") + i).cast("int"))
        return F.when((_on("days", i) == 1) & (others > 0), F.struct((-others).alias("away"), date.alias("day")))

    peaks = (_weeks(pending).select("leave_request_id", "employee_id", "manager_id", "week", "days")
             .join(per_week, ["manager_id", "week"]).join(own, ["employee_id", "week"], "left")
             .groupBy("leave_request_id").agg(F.min(F.least(*[on_day(i) for i in WEEK])).alias("worst")))
    return (pending.join(teams, "manager_id", "left").join(peaks, "leave_request_id", "left")
            .select("leave_request_id", "employee_id",
                    F.coalesce(F.col("team") - 1, F.lit(0)).cast("long").alias("peers"),
                    F.coalesce(-F.col("worst.away"), F.lit(0)).cast("long").alias("peak_away"),
                    F.col("worst.day").alias("peak_date")))
