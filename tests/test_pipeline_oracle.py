"""Each pipeline and serving job equals its DuckDB statement at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from strata.plans import pipeline, refresh
from strata.plans import pipeline_sql as sql
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = [
    (pipeline.dim_customers, sql.DIM_CUSTOMERS_SQL),
    (pipeline.fct_orders, sql.FCT_ORDERS_SQL),
    (pipeline.fct_orders_extended, sql.FCT_ORDERS_EXTENDED_SQL),
    (pipeline.agg_customer_monthly_stats, sql.AGG_CUSTOMER_MONTHLY_STATS_SQL),
    (pipeline.sem_customer_transaction_summary, sql.SEM_CUSTOMER_TRANSACTION_SUMMARY_SQL),
    (pipeline.sem_regional_monthly_aov, sql.SEM_REGIONAL_MONTHLY_AOV_SQL),
    (pipeline.valid_amount_rule_metrics, sql.VALID_AMOUNT_RULE_METRICS_SQL),
    (pipeline.unparsed_order_dates, sql.UNPARSED_ORDER_DATES_SQL),
    (pipeline.orphan_orders, sql.ORPHAN_ORDERS_SQL),
    (pipeline.repeated_order_ids, sql.REPEATED_ORDER_IDS_SQL),
    (pipeline.repeated_customer_profiles, sql.REPEATED_CUSTOMER_PROFILES_SQL),
    (pipeline.country_spelling_map, sql.COUNTRY_SPELLING_MAP_SQL),
    (pipeline.data_quality_summary, sql.DATA_QUALITY_SUMMARY_SQL),
    (pipeline.late_order_arrivals, sql.LATE_ORDER_ARRIVALS_SQL),
    (pipeline.orders_enriched_as_of_arrival, sql.ORDERS_ENRICHED_AS_OF_ARRIVAL_SQL),
    (pipeline.customer_country_splits, sql.CUSTOMER_COUNTRY_SPLITS_SQL),
    (pipeline.regional_aov_refresh_waves, sql.REGIONAL_AOV_REFRESH_WAVES_SQL),
    (pipeline.customer_summary_by_month, sql.CUSTOMER_SUMMARY_BY_MONTH_SQL),
    (pipeline.customer_summary_all_time, sql.CUSTOMER_SUMMARY_ALL_TIME_SQL),
    (pipeline.customer_all_time_by_id, sql.CUSTOMER_ALL_TIME_BY_ID_SQL),
    (pipeline.customers_by_spend_in_month, sql.CUSTOMERS_BY_SPEND_IN_MONTH_SQL),
    (pipeline.named_customers_compared, sql.NAMED_CUSTOMERS_COMPARED_SQL),
    (pipeline.regional_aov, sql.REGIONAL_AOV_SQL),
    (pipeline.regional_aov_all_months, sql.REGIONAL_AOV_ALL_MONTHS_SQL),
    (pipeline.regional_aov_quarter_trend, sql.REGIONAL_AOV_QUARTER_TREND_SQL),
    (pipeline.country_with_highest_aov, sql.COUNTRY_WITH_HIGHEST_AOV_SQL),
    (pipeline.customers_over_threshold, sql.CUSTOMERS_OVER_THRESHOLD_SQL),
    (pipeline.semantic_metric_rollup, sql.SEMANTIC_METRIC_ROLLUP_SQL),
    (pipeline.declared_avg_aov_by_country, sql.DECLARED_AVG_AOV_BY_COUNTRY_SQL),
    (pipeline.regional_aov_month_over_month, sql.REGIONAL_AOV_MONTH_OVER_MONTH_SQL),
    (pipeline.order_status_mix_by_month, sql.ORDER_STATUS_MIX_BY_MONTH_SQL),
    (pipeline.customer_order_recency, sql.CUSTOMER_ORDER_RECENCY_SQL),
    (pipeline.customer_profile_history, sql.CUSTOMER_PROFILE_HISTORY_SQL),
    (pipeline.customer_retention_cohorts, sql.CUSTOMER_RETENTION_COHORTS_SQL),
    (refresh.current_orders_stream, sql.CURRENT_ORDERS_SQL),
    (refresh.revenue_restatement, sql.REVENUE_RESTATEMENT_SQL),
    (refresh.net_revenue_after_refunds, sql.NET_REVENUE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, statement):
    folder = data_dir(scale)
    got = job(spark, folder).collect()
    want = duck(folder).execute(statement).fetchall()
    assert_same_rows(got, want)
