"""Access-controlled analytics over an organisation's HR data on Spark.

The package computes reporting hierarchies, resolves role-based permissions and
limits owner-keyed tables and streams to the rows a user may see (everything,
assigned departments, their team, or their own). On top of that it provides
employee, payroll and leave reports, scope-checked writes, table integrity
checks and organisation-wide entitlement analysis.

Layout:
    sources/    declared schemas, typed scans, versioned table store, JDBC
    functions/  column expressions (text keys, money, JSON payloads, dates)
    operators/  DataFrame -> DataFrame building blocks (hierarchy, scope,
                access, integrity, writes)
    plans/      named jobs of (spark, folder) that read the tables and run a
                full query
    streaming/  Structured Streaming jobs over the change and API feeds
"""

from orgscope.session import checkpoint_dir, cut_lineage, get_session

__all__ = ["checkpoint_dir", "cut_lineage", "get_session"]
