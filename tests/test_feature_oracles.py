"""Per-customer and per-loan feature queries against plain SQL restatements."""

from __future__ import annotations

import pytest

from ledgerline.plans import customers as Q
from ledgerline.plans import loan_features as L
from ledgerline.plans import plain_sql as R
from tests.compare import assert_same

CUSTOMER = ["customer_ID"]
LOAN = ["loan_ID"]
LINE = ["source_file", "line_no"]

CASES = [
    (Q.customer_spread_stats, R.CUSTOMER_SPREAD_STATS, CUSTOMER),
    (Q.customer_median_amount, R.CUSTOMER_MEDIAN_AMOUNT, CUSTOMER),
    (Q.first_last_loan, R.FIRST_LAST_LOAN, CUSTOMER),
    (Q.month_end_rollups, R.MONTH_END_ROLLUPS, CUSTOMER),
    (Q.term_entropy, R.TERM_ENTROPY, CUSTOMER),
    (Q.top_loan_months, R.TOP_LOAN_MONTHS, CUSTOMER),
    (Q.avg_time_between_loans, R.AVG_TIME_BETWEEN_LOANS, CUSTOMER),
    (Q.time_since_first_last, R.TIME_SINCE_FIRST_LAST, CUSTOMER),
    (Q.amount_trend, R.AMOUNT_TREND, CUSTOMER),
    (Q.amount_band_counts, R.AMOUNT_BAND_COUNTS, CUSTOMER),
    (Q.amount_own_stat_counts, R.AMOUNT_OWN_STAT_COUNTS, CUSTOMER),
    (Q.top_customers_by_loans, R.TOP_CUSTOMERS_BY_LOANS, ["rank"]),
    (Q.monthly_default_rates, R.MONTHLY_DEFAULT_RATES, ["year", "month", "term"]),
    (Q.income_conflicts, R.INCOME_CONFLICTS, CUSTOMER),
    (Q.borrower_rollup, R.BORROWER_ROLLUP, CUSTOMER),
    (L.time_since_previous_global, R.TIME_SINCE_PREVIOUS_GLOBAL, LOAN),
    (L.time_since_previous_per_customer, R.TIME_SINCE_PREVIOUS_PER_CUSTOMER, LOAN),
    (L.orders_time_since_previous, R.ORDERS_TIME_SINCE_PREVIOUS, LOAN),
    (L.distance_to_new_year, R.DISTANCE_TO_NEW_YEAR, LINE),
    (L.distance_to_calendar_holiday, R.DISTANCE_TO_CALENDAR_HOLIDAY, LINE),
    (L.loan_calendar_parts, R.LOAN_CALENDAR_PARTS, LINE),
    (L.loan_age, R.LOAN_AGE, LOAN),
    (L.holiday_flags, R.HOLIDAY_FLAGS, LOAN),
    (L.amount_math_transforms, R.AMOUNT_MATH_TRANSFORMS, LOAN),
    (L.fee_amount_arithmetic, R.FEE_AMOUNT_ARITHMETIC, LOAN),
    (L.loan_comparisons, R.LOAN_COMPARISONS, LOAN),
    (L.cumulative_amount_per_customer, R.CUMULATIVE_AMOUNT_PER_CUSTOMER, LOAN),
    (L.cumulative_amount_global, R.CUMULATIVE_AMOUNT_GLOBAL, LOAN),
    (L.amount_change_per_customer, R.AMOUNT_CHANGE_PER_CUSTOMER, LOAN),
    (L.amount_percentile, R.AMOUNT_PERCENTILE, LOAN),
    (L.loan_date_percentile_per_customer, R.LOAN_AMOUNT_PERCENTILE_PER_CUSTOMER, LOAN),
    (L.rolling_amount_stats, R.ROLLING_AMOUNT_STATS, LOAN),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, query, sql, key):
    assert_same(query(spark, tables), tables, sql, key, rel=1e-9, abs_=1e-6)
