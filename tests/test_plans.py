"""Physical plans: column pruning at the scan, bounded broadcasts, no Python
on line-level data, no single-partition windows over sales."""

from ledgerline import jobs
from tests.conftest import data_dir


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_question_plans_stay_in_the_jvm(spark):
    tables = data_dir("sf0.001")
    for job in (jobs.sales_by_year, jobs.sales_by_customer, jobs.customer_top_products, jobs.product_period_sales, jobs.star_wide_view_job):
        plan = plan_of(job(spark, tables))
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in plan, (job.__name__, node)


def test_sales_by_year_prunes_and_broadcasts(spark):
    plan = plan_of(jobs.sales_by_year(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<OrderDate:date,Quantity:int,UnitPrice:decimal(18,4),Tax:decimal(18,4)>" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_line_level_windows_are_partitioned(spark):
    tables = data_dir("sf0.001")
    for job in (jobs.silver_first_load_job, jobs.customer_top_products, jobs.product_period_sales):
        df = job(spark, tables)
        plan = df._jdf.queryExecution().executedPlan()
        windows = [n for n in _nodes(plan) if n.nodeName() == "Window"]
        for window in windows:
            assert window.partitionSpec().size() > 0, job.__name__


def _nodes(plan):
    out, stack = [], [plan]
    while stack:
        node = stack.pop()
        out.append(node)
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
    return out


def test_dedup_limits_each_key_before_the_shuffle(spark):
    from ledgerline.plans.silver import silver_first_load

    df = silver_first_load(jobs.typed_lines(spark, data_dir("sf0.001")))
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(SalesOrderNumber" in line)
    below = lines[exchange + 1]
    assert "WindowGroupLimit" in below and below.rstrip().endswith("Partial")
