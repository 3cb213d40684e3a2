"""Reporting hierarchy: closure, violations and shape reports.

The hierarchy is a forest stored as a nullable parent pointer. Its reflexive
transitive closure holds one row per (manager, subordinate) pair with the
number of steps between them; TEAM scope is a lookup of a manager's rows.

The closure is built by pointer doubling instead of one level per round:

    up[s]      (node, ancestor exactly s steps up), s = 1, 2, 4, ...
    closure<s  all pairs of depth below s

    closure<2s = closure<s  UNION  closure<s joined to up[s]   (depth + s)
    up[2s]     = up[s] joined to up[s]

Every node has one parent, so each pair is produced once at its only depth,
and seven rounds cover depth 100. Each round is a pair of equi-joins on the
ancestor column. Only the pairs that it adds are checkpointed: those of earlier
rounds stay where they are, and few employees are left in the late rounds.
A cycle or a chain deeper than the limit is found when the doubling has not
emptied ``up`` by the first power of two above the limit; the job then fails
before anything is published.

A manager id that names no employee still appears as a manager one step up:
it simply has no parent of its own, so walks stop there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgscope.session import cut_lineage, in_few_partitions

MAX_DEPTH = 100
#: As many steps up as are sent to every task instead of shuffling all pairs to meet them.
FEW = 100_000


class HierarchyError(ValueError):
    """The hierarchy has a cycle or a chain longer than the allowed depth."""


def parent_edges(employees: DataFrame, id_col: str = "employee_id",
                 parent_col: str = "manager_id") -> DataFrame:
    """(node, anc): one step up, for nodes that have a parent."""
    return (employees.where(F.col(parent_col).isNotNull())
            .select(F.col(id_col).alias("node"), F.col(parent_col).alias("anc")))


def hierarchy_closure(employees: DataFrame, id_col: str = "employee_id",
                      parent_col: str = "manager_id", max_depth: int = MAX_DEPTH) -> DataFrame:
    """Reflexive transitive closure with minimum depth.

    Returns (manager_employee_id, subordinate_employee_id, depth). Raises
    HierarchyError when some walk meets a cycle or needs more than
    ``max_depth`` steps.
    """
    nodes = cut_lineage(employees.select(F.col(id_col).alias("node")).where(F.col("node").isNotNull()))
    up = cut_lineage(parent_edges(employees, id_col, parent_col).where("node is not null"))
    itself = lambda ids: ids.select(F.col("node").alias("anc"), F.col("node").alias("desc"), F.lit(0).alias("depth"))
    # An id above that is no node has no pairs of its own; it only ends the walks that reach it.
    beyond = cut_lineage(itself(up.select(F.col("anc").alias("node")).distinct().join(nodes, "node", "left_anti")))
    pairs, left, step = itself(nodes), up.count(), 1
    while True:
        # Pairs are dealt by subordinate, of whom each has few; only the smaller table of steps
        # has many rows for the top.
        ups = F.broadcast(up) if left <= FEW else up
        jumped = (ups.alias("u").join(pairs.unionByName(beyond).alias("p"), F.col("u.anc") == F.col("p.desc"))
                  .select("p.anc", F.col("u.node").alias("desc"), (F.col("p.depth") + F.lit(step)).alias("depth")))
        jumped = cut_lineage(in_few_partitions(jumped))
        if 2 * step - 1 > max_depth and not jumped.where(F.col("depth") > max_depth).isEmpty():
            raise HierarchyError(f"a reporting chain is longer than {max_depth} steps or has a cycle")
        pairs = pairs.unionByName(jumped)
        up = cut_lineage(ups.alias("a").join(up.alias("b"), F.col("a.anc") == F.col("b.node"))
                         .select(F.col("a.node").alias("node"), F.col("b.anc").alias("anc")))
        step, left = 2 * step, up.count()
        if not left:
            break
        if step > max_depth:
            raise HierarchyError(f"a reporting chain is longer than {max_depth} steps or has a cycle")
    return in_few_partitions(pairs).select(F.col("anc").alias("manager_employee_id"),
                                           F.col("desc").alias("subordinate_employee_id"),
                                           F.col("depth").cast("int").alias("depth"))


def walk_ends(employees: DataFrame, id_col: str = "employee_id",
              parent_col: str = "manager_id", with_pointer: bool = False) -> DataFrame:
    """Where each node's walk up the hierarchy ends, by saturating pointer jumping.

    Returns (node, steps, ends), plus ``ptr`` (the walk's last id) with
    ``with_pointer``: ``ends`` is false for walks that never end (they enter
    a cycle), and ``steps`` counts the steps of walks that do. A walk ends at
    a null parent, or one step above the last node at a parent id that is not
    a node. A finite walk is never longer than the number of nodes, so
    doubling stops once 2^k exceeds that count or nothing is pending.
    """
    nodes = employees.select(F.col(id_col).alias("node"), F.col(parent_col).alias("parent"))
    known = nodes.select(F.col("node").alias("k"))
    state = (nodes.join(known, nodes.parent == known.k, "left")
             .select("node",
                     F.when(F.col("parent").isNull(), F.col("node")).otherwise(F.col("parent")).alias("ptr"),
                     F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("steps"),
                     (F.col("parent").isNull() | F.col("k").isNull()).alias("ends")))
    state = cut_lineage(state)
    n_nodes = state.count()
    span = 1
    while span <= n_nodes:
        if state.where(~F.col("ends")).isEmpty():
            break
        nxt = state.select(F.col("node").alias("t_node"), F.col("ptr").alias("t_ptr"),
                           F.col("steps").alias("t_steps"), F.col("ends").alias("t_ends"))
        # Finished walks stay out of the join: nearly all of them end at the same top.
        moved = (state.where(~F.col("ends")).join(nxt, F.col("ptr") == F.col("t_node"), "left")
                 .select("node", F.col("t_ptr").alias("ptr"), (F.col("steps") + F.col("t_steps")).alias("steps"),
                         F.col("t_ends").alias("ends")))
        state = cut_lineage(in_few_partitions(state.where("ends").unionByName(moved)))
        span *= 2
    if with_pointer:
        return state.select("node", "ptr", "steps", "ends")
    return state.select("node", "steps", "ends")


def hierarchy_violations(employees: DataFrame, id_col: str = "employee_id",
                         parent_col: str = "manager_id", max_depth: int = MAX_DEPTH) -> DataFrame:
    """Nodes whose walk does not end within ``max_depth`` steps.

    reason is 'cycle' when the walk revisits a node (this includes nodes below
    a cycle), else 'too_deep'.
    """
    ends = walk_ends(employees, id_col, parent_col)
    return (ends.where(~F.col("ends") | (F.col("steps") > max_depth))
            .select(F.col("node").alias(id_col),
                    F.when(F.col("ends"), F.lit("too_deep")).otherwise(F.lit("cycle")).alias("reason")))


def span_of_control(employees: DataFrame, closure: DataFrame) -> DataFrame:
    """Direct reports, all reports at any depth and the depth of the subtree below."""
    direct = (employees.where(F.col("manager_id").isNotNull())
              .groupBy(F.col("manager_id").alias("employee_id"))
              .agg(F.count(F.lit(1)).alias("direct_reports")))
    below = (closure.where(F.col("depth") >= 1)
             .groupBy(F.col("manager_employee_id").alias("employee_id"))
             .agg(F.count(F.lit(1)).alias("total_reports"), F.max("depth").alias("max_depth_below")))
    return (employees.select("employee_id")
            .join(direct, "employee_id", "left").join(below, "employee_id", "left")
            .select("employee_id",
                    F.coalesce("direct_reports", F.lit(0)).cast("long").alias("direct_reports"),
                    F.coalesce("total_reports", F.lit(0)).cast("long").alias("total_reports"),
                    F.coalesce("max_depth_below", F.lit(0)).cast("int").alias("max_depth_below")))


def reporting_chain(employees: DataFrame, closure: DataFrame) -> DataFrame:
    """Each employee's managers from the direct one to the top, nearest first.

    The chain of one employee has at most ``max_depth`` elements, so it is
    gathered per subordinate with a bounded ``collect_list`` of (depth, id)
    structs and sorted by depth.
    """
    ups = (closure.where(F.col("depth") >= 1)
           .groupBy(F.col("subordinate_employee_id").alias("employee_id"))
           .agg(F.sort_array(F.collect_list(F.struct("depth", "manager_employee_id"))).alias("c")))
    chain = F.coalesce(F.transform("c", lambda s: s["manager_employee_id"]),
                       F.array().cast("array<bigint>"))
    return (employees.select("employee_id").join(ups, "employee_id", "left")
            .select("employee_id", chain.alias("chain"))
            .withColumn("chain_length", F.size("chain").cast("int")))


def closure_depth_histogram(closure: DataFrame) -> DataFrame:
    """Number of closure pairs at each depth."""
    return (closure.groupBy("depth").agg(F.count(F.lit(1)).alias("pairs"))
            .select(F.col("depth").cast("int").alias("depth"), "pairs"))
