"""Helpers for inspecting a query's executed plan and its scan metrics."""

from collections import Counter


def _walk_plan(plan):
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    else:
        yield plan
        for i in range(plan.children().size()):
            yield from _walk_plan(plan.children().apply(i))


def collect_scan_metrics(df):
    """Run a query and return the total ``files`` and ``rows`` read by its Parquet scans."""
    df.collect()
    totals = Counter()
    for node in _walk_plan(df._jdf.queryExecution().executedPlan()):
        if node.nodeName().startswith("Scan parquet"):
            metric = node.metrics().apply
            totals.update(
                files=metric("numFiles").value(), rows=metric("numOutputRows").value()
            )
    return totals


def get_physical_plan(df):
    """Return the query's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
