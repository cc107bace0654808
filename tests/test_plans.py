"""Physical plans have the shape that keeps them fast at scale."""

from ontime.plans import partners, quality, reports, sketches, trends
from ontime.operators import sampling
from ontime.sources.tables import read_deliveries


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_five_is_take_ordered(spark, sf001):
    p = plan(reports.console_delay_report(spark, sf001))
    assert "TakeOrderedAndProject" in p
    assert "EvalPython" not in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(reports.average_delay_by_city(spark, sf001))
    scan = [line for line in p.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<city:string,expected_date:date,delivery_date:date>" in scan
    assert "partial_avg" in p


def test_summary_is_one_scan(spark, sf001):
    p = plan(reports.delivery_summary(spark, sf001))
    assert p.count("FileScan") == 1


def test_date_range_reaches_the_reader(spark, sf001):
    p = plan(trends.compare_periods(spark, sf001))
    scan = [line for line in p.splitlines() if "FileScan" in line][0]
    assert "PushedFilters" in scan and "expected_date" in scan.split("PushedFilters")[1]


def test_partner_lookup_is_broadcast(spark, sf001):
    p = plan(partners.orders_with_partner(spark, sf001))
    assert "Broadcast" in p and "SortMergeJoin" not in p


def test_sample_limits_before_shuffle(spark, sf001):
    df = sampling.stratified_sample(read_deliveries(spark, sf001), "region", 100)
    p = plan(df)
    assert "WindowGroupLimit" in p and "Partial" in p


def test_distinct_count_spreads_a_city_over_its_order_ids(spark, sf001):
    import re

    p = plan(sketches.approx_distinct_orders_by_city(spark, sf001))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", p)
    assert any("city" in e and "order_id" in e for e in exchanges)
    assert p.count("HashAggregate") == 4


def test_reason_lookup_is_broadcast_for_the_classifier(spark, sf001):
    from ontime.plans import models
    from ontime.sources.tables import read_reasons

    orders = read_deliveries(spark, sf001)
    labelled, unlabelled = models.labelled_late_orders(orders, read_reasons(spark, sf001))
    for df in (labelled, unlabelled):
        p = plan(df)
        assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_city_key_udf_runs_after_partial_aggregate(spark, sf001):
    p = plan(quality.average_delay_by_city_key(spark, sf001))
    lines = p.splitlines()
    udf = next(i for i, line in enumerate(lines) if "ArrowEvalPython" in line)
    assert any("Exchange" in line for line in lines[udf:])


def test_reports_have_no_python(spark, sf001):
    for job in (reports.city_delay_ranking, reports.delivery_summary, reports.order_details,
                reports.worst_carriers):
        assert "EvalPython" not in plan(job(spark, sf001))
