"""People away at the same time, on made-up requests."""

from __future__ import annotations

import datetime as dt

from orgscope.operators import leave as L


def test_requests_of_any_length_are_held_by_week(spark):
    day = lambda n: dt.date(1969, 12, 20) + dt.timedelta(days=n)  # the days before 1970 have negative numbers
    people = spark.createDataFrame([(1, None), (2, 1), (3, 1), (4, 1), (5, 2)], "employee_id long, manager_id long")
    requests = [(1, 2, "PENDING", 0, 400), (2, 3, " approved ", 5, 20), (3, 3, "APPROVED", 15, 30), (4, 4, "APPROVED", 30, 30), (5, 2, "APPROVED", 30, 30),
                (6, 4, "PENDING", 21, 29), (7, 4, "PENDING", 31, 40), (8, 5, "PENDING", 0, 9), (9, 3, "PENDING", 9, 8), (10, 1, "pending", 0, 9)]
    rows = spark.createDataFrame([(i, e, day(a), day(b), s) for i, e, s, a, b in requests],
                                 "leave_request_id long, employee_id long, start_date date, end_date date, status string")
    got = {tuple(r) for r in L.pending_leave_impact(rows, people).collect()}
    assert got == {(1, 2, 2, 2, day(30)), (6, 4, 2, 1, day(21)), (7, 4, 2, 0, None), (8, 5, 0, 0, None), (9, 3, 2, 0, None), (10, 1, 0, 0, None)}
    weeks = L._weeks(rows.where("leave_request_id = 1")).collect()
    assert len(weeks) == 58 and sum(r.days.bit_count() for r in weeks) == 401
