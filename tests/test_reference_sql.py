"""Every query with reference SQL returns exactly the rows DuckDB computes.

The reference SQL is written independently of the Spark plans: scope as
EXISTS tests, the closure as a plain walk. Both sides run over the same
Parquet tables, the generated ones and the odd ones.
"""

from __future__ import annotations

import pytest

from reference import assert_same_bag, duck
from orgscope.operators.scope import PermissionDenied, resolve_principal
from orgscope.plans import reports, scope
from orgscope.plans.common import snapshot


@pytest.mark.parametrize("user_id", [2, 3, 7, 11, 40, 999999])
def test_scoped_tables_for_many_principals(spark, small, user_id):
    """Owner- and department-scoped tables agree with the SQL for principals of every kind."""
    con = duck(small)
    for job, template in ((scope.protect_new_table, scope.PROTECT_NEW_TABLE_SQL_TEMPLATE),
                          (scope.scope_function, scope.SCOPE_FUNCTION_SQL_TEMPLATE),
                          (scope.department_keyed_filter, scope.DEPARTMENT_KEYED_FILTER_SQL_TEMPLATE),
                          (scope.row_filter, scope.ROW_FILTER_SQL_TEMPLATE)):
        got = job(spark, small, user_id=user_id).collect()
        want = con.execute(template.format(user_id=user_id)).fetchall()
        assert_same_bag(got, want, f"{job.__name__} for user {user_id}")


@pytest.mark.parametrize("user_id", [1, 2, 3, 7, 11, 40, 999999])
def test_reports_for_many_principals(spark, small, user_id):
    """The three reports agree with the SQL for principals of every kind, and
    refuse, with an error, a principal that lacks the report's permission."""
    con = duck(small)
    p = resolve_principal(snapshot(spark, small), user_id)
    for job, template, code in (
            (reports.employee_directory, reports.EMPLOYEE_DIRECTORY_SQL_TEMPLATE, "employee:read"),
            (reports.payroll_register, reports.PAYROLL_REGISTER_SQL_TEMPLATE, "payroll:read"),
            (reports.leave_register, reports.LEAVE_REGISTER_SQL_TEMPLATE, "leave:read")):
        if not p.holds(code):
            with pytest.raises(PermissionDenied):
                job(spark, small, user_id=user_id)
            continue
        got = job(spark, small, user_id=user_id).collect()
        want = con.execute(template.format(user_id=user_id)).fetchall()
        assert_same_bag(got, want, f"{job.__name__} for user {user_id}")
