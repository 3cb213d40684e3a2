"""The raw HR event feed: API calls, logins, leave commands and employee changes.

The feed arrives in arrival order with re-deliveries (a re-delivered event
repeats the whole row), so every view below keeps one row per event_id.
Filters on the route or the change operation come first, so they reach the
Parquet scan, and the de-duplication shuffle only moves the rows that matter.
Routes and operations are compared trimmed and ignoring case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgscope.functions.text import norm_route, norm_token

LOGIN_ROUTE = "POST /auth/login"
SUBMIT_ROUTE = "POST /leave"
APPROVE_ROUTE = "PATCH /leave/{id}/approve"

# The five gated routes and the permission code each needs.
ROUTE_CODES = {
    "GET /employees": "employee:read",
    "GET /payroll": "payroll:read",
    "GET /leave": "leave:read",
    "POST /leave": "leave:write",
    "PATCH /leave/{id}/approve": "leave:approve",
}

TOKEN_LIFETIME_MINUTES = 60


def _route_is(route: str):
    return norm_route("route") == F.lit(route.upper())


def once_per_event(df: DataFrame) -> DataFrame:
    """One row per event_id (re-deliveries repeat the whole row)."""
    return df.dropDuplicates(["event_id"])


def route_code() -> "F.Column":
    """The permission code a gated route needs, else null."""
    expr = F.lit(None).cast("string")
    for route, code in ROUTE_CODES.items():
        expr = F.when(_route_is(route), F.lit(code)).otherwise(expr)
    return expr


def gated_calls(events: DataFrame) -> DataFrame:
    """Calls on the five gated routes, one per event_id, with the needed ``code``."""
    gated = F.lit(False)
    for route in ROUTE_CODES:
        gated = gated | _route_is(route)
    return once_per_event(events.where(gated)).withColumn("code", route_code())


def logins(events: DataFrame) -> DataFrame:
    """Successful logins: one per session_id, the earliest by (ts, event_id).

    Returns (session_id, login_event_id, login_user_id, issued_at, granted).
    """
    rows = events.where(_route_is(LOGIN_ROUTE) & F.col("session_id").isNotNull()
                        & F.col("granted").isNotNull())
    first = F.min_by(F.struct("event_id", "user_id", "ts", "granted"),
                     F.struct("ts", "event_id"))
    return (rows.groupBy("session_id").agg(first.alias("l"))
            .select("session_id", F.col("l.event_id").alias("login_event_id"),
                    F.col("l.user_id").alias("login_user_id"),
                    F.col("l.ts").alias("issued_at"), F.col("l.granted").alias("granted")))


def with_login(calls: DataFrame, login_table: DataFrame) -> DataFrame:
    """Attach each call's login snapshot and decide whether its token is valid."""
    lifetime = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(TOKEN_LIFETIME_MINUTES))
    joined = calls.join(login_table, "session_id", "left")
    valid = (F.col("login_user_id").isNotNull()
             & (F.col("user_id") == F.col("login_user_id"))
             & (F.col("ts") >= F.col("issued_at"))
             & (F.col("ts") <= F.col("issued_at") + lifetime))
    return joined.withColumn("valid", F.coalesce(valid, F.lit(False)))


def claims_at_request(events: DataFrame) -> DataFrame:
    """Each call with a token, matched to its login snapshot and the 60-minute lifetime.

    A row of the login route without a snapshot issued no token, so it counts as a call.
    """
    login = _route_is(LOGIN_ROUTE) & F.col("granted").isNotNull()
    calls = once_per_event(events.where(
        ~login & F.col("session_id").isNotNull() & F.col("route").isNotNull()))
    return (with_login(calls.select("event_id", "session_id", "user_id", "ts"), logins(events))
            .select("event_id", "session_id", "login_user_id", "issued_at", "granted", "valid"))


def submissions(events: DataFrame) -> DataFrame:
    """Leave submissions ('POST /leave'), one per event_id."""
    return once_per_event(events.where(_route_is(SUBMIT_ROUTE)))


def approvals(events: DataFrame) -> DataFrame:
    """Leave approvals ('PATCH /leave/{id}/approve'), one per event_id."""
    return once_per_event(events.where(_route_is(APPROVE_ROUTE)))


def employee_changes(events: DataFrame) -> DataFrame:
    """HR-system changes: (event_id, ts, op, employee_id, employee), op normalised."""
    op = norm_token("op")
    return (once_per_event(events.where(op.isin("INSERT", "UPDATE", "DELETE")))
            .select("event_id", "ts", op.alias("op"), "employee_id", "employee"))
