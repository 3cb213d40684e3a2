"""The closure is built without writing the pairs of earlier rounds again."""

from __future__ import annotations

import pytest

from orgscope.operators import hierarchy as H
from sequential import closure_rows


@pytest.mark.parametrize("few", [0, H.FEW])
def test_every_pair_is_written_once(spark, monkeypatch, few):
    """A chain of 20 employees, and one below a manager who is no employee, made up for the test."""
    written = []

    def cut(df):
        done = cut_lineage(df)
        if "depth" in done.columns:
            written.append(done.count())
        return done

    cut_lineage = H.cut_lineage
    monkeypatch.setattr(H, "cut_lineage", cut)
    monkeypatch.setattr(H, "FEW", few)
    managers = {k: k - 1 or None for k in range(1, 21)} | {30: 99, 31: 30}
    closure = H.hierarchy_closure(spark.createDataFrame(list(managers.items()), "employee_id bigint, manager_id bigint"))
    rows = [tuple(r) for r in closure.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == closure_rows(managers)
    assert sum(written) <= len(rows)
    assert closure.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
