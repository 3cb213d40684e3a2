"""Declared schemas of the HR tables and of the raw event feed.

Every id is a 64-bit integer, money is decimal(12,2) and timestamps are
wall-clock UTC values without a zone. Nullability is not part of a Parquet
contract Spark can enforce, so it is checked by the integrity jobs instead.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STR = T.StringType()
DATE = T.DateType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)
NET_MONEY = T.DecimalType(14, 2)
TOTAL_MONEY = T.DecimalType(24, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LOCATIONS = _struct(("location_id", LONG), ("location_name", STR), ("country", STR))
DEPARTMENTS = _struct(("department_id", LONG), ("department_name", STR), ("location_id", LONG))
EMPLOYEES = _struct(
    ("employee_id", LONG), ("full_name", STR), ("job_title", STR), ("department_id", LONG),
    ("location_id", LONG), ("manager_id", LONG), ("hire_date", DATE), ("email", STR),
    ("is_active", BOOL))
PAYROLL = _struct(
    ("payroll_id", LONG), ("employee_id", LONG), ("pay_period", STR), ("base_salary", MONEY),
    ("bonus", MONEY), ("deductions", MONEY))
LEAVE_REQUESTS = _struct(
    ("leave_request_id", LONG), ("employee_id", LONG), ("start_date", DATE), ("end_date", DATE),
    ("leave_type", STR), ("status", STR), ("requested_at", TS))
PERMISSIONS = _struct(("permission_id", LONG), ("code", STR), ("description", STR))
ROLES = _struct(("role_id", LONG), ("role_name", STR), ("scope_type", STR), ("description", STR))
ROLE_PERMISSIONS = _struct(("role_id", LONG), ("permission_id", LONG))
APP_USERS = _struct(("user_id", LONG), ("username", STR), ("employee_id", LONG), ("is_active", BOOL))
USER_ROLES = _struct(("user_id", LONG), ("role_id", LONG))
USER_SCOPE_DEPARTMENTS = _struct(("user_id", LONG), ("department_id", LONG))
HIERARCHY_CLOSURE = _struct(
    ("manager_employee_id", LONG), ("subordinate_employee_id", LONG), ("depth", T.IntegerType()))

EMPLOYEE_ROW = _struct(
    ("full_name", STR), ("job_title", STR), ("department_id", LONG), ("location_id", LONG),
    ("manager_id", LONG), ("hire_date", DATE), ("email", STR), ("is_active", BOOL))

HR_EVENTS = _struct(
    ("event_id", LONG), ("ts", TS), ("received_at", TS), ("session_id", STR), ("user_id", LONG),
    ("route", STR), ("op", STR), ("employee_id", LONG), ("leave_request_id", LONG),
    ("payload", STR), ("granted", T.ArrayType(STR, True)), ("employee", EMPLOYEE_ROW))

SCHEMAS: dict[str, T.StructType] = {
    "locations": LOCATIONS,
    "departments": DEPARTMENTS,
    "employees": EMPLOYEES,
    "payroll": PAYROLL,
    "leave_requests": LEAVE_REQUESTS,
    "permissions": PERMISSIONS,
    "roles": ROLES,
    "role_permissions": ROLE_PERMISSIONS,
    "app_users": APP_USERS,
    "user_roles": USER_ROLES,
    "user_scope_departments": USER_SCOPE_DEPARTMENTS,
    "hr_events": HR_EVENTS,
}

# The eleven tables of the HR schema, parents before children.
HR_TABLES = ("locations", "departments", "permissions", "roles", "role_permissions",
             "employees", "payroll", "leave_requests", "app_users", "user_roles",
             "user_scope_departments")

# Tables whose rows belong to an employee: the owner column is employee_id.
PROTECTED_TABLES = ("employees", "payroll", "leave_requests")
