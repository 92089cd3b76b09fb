"""Plain SQL statements of what the queries return, for DuckDB.

These are independent, single-machine restatements used by the test suite
to check the Spark plans on small tables: each runs over views named after
the tables (``loan_lines``, ``loan_docs``, ``borrowers`` ...). They express
the same rules in the most direct way (global windows, plain joins), which
is exactly what the Spark plans avoid at scale.
"""

from __future__ import annotations

# Typed distinct loan lines with their arrival-order number, as a CTE list.
TYPED_LOANS_CTE = r"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at) AS rn
  FROM loan_lines
),
cells AS (
  SELECT source_file, line_no, received_at,
         nullif(trim(customer_ID), '') AS customer_ID,
         nullif(trim(loan_date), '') AS d,
         nullif(trim(amount), '') AS a,
         nullif(trim(fee), '') AS f,
         nullif(trim(loan_status), '') AS s,
         nullif(trim(term), '') AS term,
         nullif(trim(annual_income), '') AS i
  FROM ranked WHERE rn = 1
),
rounded AS (
  SELECT *,
    CASE WHEN regexp_full_match(a, '-?[0-9]+(\.[0-9]+)?') THEN round(TRY_CAST(a AS DECIMAL(38,12))) END AS ra,
    CASE WHEN regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?') THEN round(TRY_CAST(f AS DECIMAL(38,12))) END AS rf,
    CASE WHEN regexp_full_match(i, '-?[0-9]+(\.[0-9]+)?') THEN round(TRY_CAST(i AS DECIMAL(38,12))) END AS ri
  FROM cells
),
typed_loans AS (
  SELECT source_file, line_no, received_at, customer_ID,
    CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE) END AS loan_date,
    CASE WHEN abs(ra) < 10000000000 THEN CAST(ra AS DECIMAL(10,0)) END AS amount,
    CASE WHEN abs(rf) < 10000000000 THEN CAST(rf AS DECIMAL(10,0)) END AS fee,
    CASE WHEN regexp_full_match(s, '-?[0-9]+') THEN TRY_CAST(s AS SMALLINT) END AS loan_status,
    term,
    CASE WHEN abs(ri) < 10000000000 THEN CAST(ri AS DECIMAL(10,0)) END AS annual_income
  FROM rounded
),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY received_at, source_file, line_no) - 1 AS loan_ID
  FROM typed_loans
),
cust_loans AS (
  SELECT * FROM numbered WHERE customer_ID IS NOT NULL
)
"""


def with_loans(body: str) -> str:
    """Prefix ``body`` with the typed-loan CTEs (``typed_loans``, ``numbered``, ``cust_loans``)."""
    return "WITH " + TYPED_LOANS_CTE + body


LOAN_TYPING = with_loans(
    """
SELECT source_file, line_no, received_at, customer_ID, loan_date, amount, fee, loan_status, term, annual_income
FROM typed_loans
"""
)

LOAN_NUMBERING = with_loans("SELECT source_file, line_no, loan_ID FROM numbered")

CUSTOMER_SPLIT = with_loans(
    """
SELECT customer_ID, arg_min_null(annual_income, loan_ID) AS annual_income, min(loan_ID) AS first_loan_ID
FROM cust_loans GROUP BY customer_ID
"""
)

LOAN_VALIDATION = with_loans(
    """
, checks AS (
  SELECT c.source_file, c.line_no, list_filter([
     CASE WHEN c.customer_ID IS NULL THEN 'customer_ID' END,
     CASE WHEN t.loan_date IS NULL THEN 'loan_date' END,
     CASE WHEN NOT coalesce(regexp_full_match(c.a, '-?[0-9]+'), false) THEN 'amount' END,
     CASE WHEN NOT coalesce(regexp_full_match(c.f, '-?[0-9]+'), false) THEN 'fee' END,
     CASE WHEN NOT coalesce(regexp_full_match(c.i, '-?[0-9]+'), false) THEN 'annual_income' END,
     CASE WHEN t.loan_status IS NULL OR t.loan_status NOT IN (0, 1) THEN 'loan_status' END,
     CASE WHEN c.term IS NULL OR c.term NOT IN ('short', 'long') THEN 'term' END
  ], lambda x: x IS NOT NULL) AS violations
  FROM cells c JOIN typed_loans t USING (source_file, line_no)
)
SELECT source_file, line_no, violations FROM checks WHERE len(violations) > 0
"""
)

CUSTOMER_PROFILE = with_loans(
    """
SELECT customer_ID,
  arg_min_null(annual_income, loan_ID) AS annual_income,
  count(loan_date) AS count,
  min(loan_date) AS min_date, max(loan_date) AS max_date,
  avg(CAST(loan_status AS DOUBLE)) AS default_ratio,
  avg(CASE WHEN term = 'long' THEN 1.0 ELSE 0.0 END) AS long_ratio,
  min(fee) AS min_fee, max(fee) AS max_fee,
  CAST(round(sum(fee) / count(fee), 4) AS DECIMAL(14,4)) AS mean_fee,
  min(amount) AS min_amount, max(amount) AS max_amount,
  CAST(round(sum(amount) / count(amount), 4) AS DECIMAL(14,4)) AS mean_amount
FROM cust_loans GROUP BY customer_ID
"""
)

NESTED_LOAN_FLATTEN = """
WITH entries AS (
  SELECT doc_id, e.pos - 1 AS entry_pos, e.entry
  FROM loan_docs, LATERAL (SELECT unnest(generate_series(1, len(data))) AS pos, unnest(data) AS entry) e
),
loans AS (
  SELECT doc_id, entry_pos, entry.customer_ID AS wrapper_id, l.pos - 1 AS loan_pos, l.loan
  FROM entries, LATERAL (SELECT unnest(generate_series(1, len(entry.loans))) AS pos, unnest(entry.loans) AS loan) l
)
SELECT doc_id, CAST(entry_pos AS INTEGER) AS entry_pos, CAST(loan_pos AS INTEGER) AS loan_pos, wrapper_id,
       loan.customer_ID AS customer_ID, loan.loan_date AS loan_date, loan.amount AS amount, loan.fee AS fee,
       loan.loan_status AS loan_status, loan.term AS term, loan.annual_income AS annual_income
FROM loans
"""

NESTED_LOAN_TYPING = (
    "WITH flat AS ("
    + NESTED_LOAN_FLATTEN
    + r"""
), cells AS (
  SELECT doc_id, entry_pos, loan_pos,
    nullif(trim(customer_ID), '') AS customer_ID, nullif(trim(loan_date), '') AS d,
    nullif(trim(amount), '') AS a, nullif(trim(fee), '') AS f, nullif(trim(loan_status), '') AS s,
    nullif(trim(term), '') AS term, nullif(trim(annual_income), '') AS i
  FROM flat
), typed AS (
  SELECT doc_id, entry_pos, loan_pos, customer_ID,
    CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE) END AS loan_date,
    CASE WHEN regexp_full_match(a, '-?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS amount,
    CASE WHEN regexp_full_match(f, '-?[0-9]+') THEN TRY_CAST(f AS BIGINT) END AS fee,
    CASE WHEN regexp_full_match(s, '-?[0-9]+') THEN TRY_CAST(s AS SMALLINT) END AS loan_status,
    term,
    CASE WHEN regexp_full_match(i, '-?[0-9]+') THEN TRY_CAST(i AS BIGINT) END AS annual_income
  FROM cells
)
SELECT *, coalesce(customer_ID IS NOT NULL AND loan_date IS NOT NULL AND amount IS NOT NULL
   AND fee IS NOT NULL AND loan_status IN (0, 1) AND term IN ('short', 'long')
   AND annual_income IS NOT NULL, false) AS valid
FROM typed
"""
)

CUSTOMER_PROFILE_NESTED = (
    "WITH typed AS ("
    + NESTED_LOAN_TYPING
    + """
)
SELECT customer_ID,
  arg_min_null(annual_income, (doc_id, entry_pos, loan_pos)) AS annual_income,
  count(loan_date) AS count, min(loan_date) AS min_date, max(loan_date) AS max_date,
  avg(CAST(loan_status AS DOUBLE)) AS default_ratio,
  avg(CASE WHEN term = 'long' THEN 1.0 ELSE 0.0 END) AS long_ratio,
  min(fee) AS min_fee, max(fee) AS max_fee, avg(fee) AS mean_fee,
  min(amount) AS min_amount, max(amount) AS max_amount, avg(amount) AS mean_amount
FROM typed WHERE customer_ID IS NOT NULL GROUP BY customer_ID
"""
)

ORDERS_AS_LOANS_CTE = """
orders_loans AS (
  SELECT o_orderkey AS loan_ID, CAST(o_custkey AS VARCHAR) AS customer_ID,
         CAST(o_orderdate AS DATE) AS loan_date,
         CAST(floor(o_totalprice) AS BIGINT) AS amount,
         CAST(20 + o_orderkey % 181 AS BIGINT) AS fee,
         CAST(CASE WHEN o_orderstatus = 'F' THEN 1 ELSE 0 END AS SMALLINT) AS loan_status,
         CASE WHEN o_orderpriority IN ('1-URGENT', '2-HIGH') THEN 'short' ELSE 'long' END AS term,
         CAST(30000 + floor(abs(c_acctbal) * 5) AS BIGINT) AS annual_income
  FROM orders JOIN customer ON o_custkey = c_custkey
)
"""

ORDERS_LOAN_PROFILE = (
    "WITH "
    + ORDERS_AS_LOANS_CTE
    + """
SELECT customer_ID, arg_min_null(annual_income, loan_ID) AS annual_income,
  count(loan_date) AS count, min(loan_date) AS min_date, max(loan_date) AS max_date,
  avg(CAST(loan_status AS DOUBLE)) AS default_ratio,
  avg(CASE WHEN term = 'long' THEN 1.0 ELSE 0.0 END) AS long_ratio,
  min(fee) AS min_fee, max(fee) AS max_fee, avg(fee) AS mean_fee,
  min(amount) AS min_amount, max(amount) AS max_amount, avg(amount) AS mean_amount
FROM orders_loans GROUP BY customer_ID
"""
)

ORDERS_TIME_SINCE_PREVIOUS = (
    "WITH "
    + ORDERS_AS_LOANS_CTE
    + """
, ordered AS (
  SELECT loan_ID, customer_ID, loan_date,
         lag(loan_date) OVER (ORDER BY loan_date, loan_ID) AS prev
  FROM orders_loans WHERE loan_date IS NOT NULL
)
SELECT l.loan_ID, l.customer_ID, l.loan_date, CAST(date_diff('day', o.prev, o.loan_date) AS DOUBLE) * 86400 AS seconds
FROM orders_loans l LEFT JOIN ordered o USING (loan_ID)
"""
)

DOC_CUSTOMER_MISMATCH = (
    "WITH flat AS ("
    + NESTED_LOAN_FLATTEN
    + """
)
SELECT doc_id, entry_pos, loan_pos, wrapper_id, customer_ID FROM flat
WHERE trim(wrapper_id) IS DISTINCT FROM trim(customer_ID)
"""
)

REDELIVERY_REPORT = """
SELECT source_file, count(DISTINCT received_at) AS deliveries, min(received_at) AS first_received,
       max(received_at) AS last_received, count(DISTINCT line_no) AS lines
FROM loan_lines GROUP BY source_file HAVING count(DISTINCT received_at) >= 2
"""

DUPLICATE_LINE_REPORT = """
WITH per_line AS (
  SELECT source_file, received_at, line_no, count(*) AS n FROM loan_lines GROUP BY ALL
)
SELECT source_file, received_at, count(*) FILTER (WHERE n > 1) AS duplicated_lines,
       sum(n - 1) AS extra_rows
FROM per_line GROUP BY source_file, received_at HAVING count(*) FILTER (WHERE n > 1) > 0
"""

LATE_LOAN_REPORT = with_loans(
    """
SELECT source_file, line_no, customer_ID, loan_date, received_at,
       CAST(date_diff('day', loan_date, CAST(timezone('UTC', received_at) AS DATE)) AS INTEGER) AS days_late
FROM typed_loans
WHERE loan_date IS NOT NULL AND date_diff('day', loan_date, CAST(timezone('UTC', received_at) AS DATE)) > 30
"""
)

ENTITY_INTEGRITY_CHECK = with_loans(
    """
, kids AS (SELECT customer_ID, count(*) AS lines FROM typed_loans WHERE customer_ID IS NOT NULL GROUP BY 1),
parents AS (SELECT DISTINCT trim(customer_ID) AS customer_ID FROM borrowers)
SELECT k.customer_ID, 'orphan' AS problem, k.lines FROM kids k
WHERE k.customer_ID NOT IN (SELECT customer_ID FROM parents WHERE customer_ID IS NOT NULL)
UNION ALL
SELECT p.customer_ID, 'childless', 0 FROM parents p
WHERE p.customer_ID NOT IN (SELECT customer_ID FROM kids)
"""
)

COLUMN_PROFILE = with_loans(
    """
, t AS (SELECT * FROM numbered)
SELECT * FROM (VALUES
  ('source_file', 'string', 'other', (SELECT count(source_file) FROM t)),
  ('line_no', 'int', 'other', (SELECT count(line_no) FROM t)),
  ('received_at', 'timestamp', 'other', (SELECT count(received_at) FROM t)),
  ('customer_ID', 'string', 'key', (SELECT count(customer_ID) FROM t)),
  ('loan_date', 'date', 'datetime', (SELECT count(loan_date) FROM t)),
  ('amount', 'decimal(10,0)', 'numeric', (SELECT count(amount) FROM t)),
  ('fee', 'decimal(10,0)', 'numeric', (SELECT count(fee) FROM t)),
  ('loan_status', 'smallint', 'categorical', (SELECT count(loan_status) FROM t)),
  ('term', 'string', 'categorical', (SELECT count(term) FROM t)),
  ('annual_income', 'decimal(10,0)', 'numeric', (SELECT count(annual_income) FROM t)),
  ('loan_ID', 'bigint', 'key', (SELECT count(loan_ID) FROM t))
) v(column_name, spark_type, logical_type, non_null), (SELECT count(*) AS rows FROM t)
"""
)

CUSTOMER_SPREAD_STATS = with_loans(
    """
SELECT customer_ID,
  coalesce(sum(amount), 0) AS sum_amount, stddev_samp(amount) AS std_amount,
  CASE WHEN count(amount) < 3 THEN NULL WHEN max(amount) = min(amount) THEN 0.0
       ELSE skewness(CAST(amount AS DOUBLE)) END AS skew_amount,
  var_pop(amount) AS var_amount,
  coalesce(sum(fee), 0) AS sum_fee, stddev_samp(fee) AS std_fee,
  CASE WHEN count(fee) < 3 THEN NULL WHEN max(fee) = min(fee) THEN 0.0
       ELSE skewness(CAST(fee AS DOUBLE)) END AS skew_fee,
  var_pop(fee) AS var_fee
FROM cust_loans GROUP BY customer_ID
"""
)

CUSTOMER_MEDIAN_AMOUNT = with_loans(
    """
SELECT customer_ID, CAST(median(CAST(amount AS DOUBLE)) AS DOUBLE) AS median_amount,
       CAST(median(CAST(fee AS DOUBLE)) AS DOUBLE) AS median_fee
FROM cust_loans GROUP BY customer_ID
"""
)

FIRST_LAST_LOAN = with_loans(
    """
SELECT customer_ID,
  arg_min_null(amount, (loan_date, loan_ID)) FILTER (WHERE loan_date IS NOT NULL) AS first_amount,
  arg_min_null(term, (loan_date, loan_ID)) FILTER (WHERE loan_date IS NOT NULL) AS first_term,
  arg_max_null(amount, (loan_date, loan_ID)) FILTER (WHERE loan_date IS NOT NULL) AS last_amount,
  arg_max_null(term, (loan_date, loan_ID)) FILTER (WHERE loan_date IS NOT NULL) AS last_term
FROM cust_loans GROUP BY customer_ID
"""
)

MONTH_END_ROLLUPS = with_loans(
    """
, flagged AS (SELECT customer_ID, loan_date = last_day(loan_date) AS f FROM cust_loans)
SELECT customer_ID, count(*) FILTER (WHERE f) AS num_true, bool_or(f) AS any_true, bool_and(f) AS all_true
FROM flagged GROUP BY customer_ID
"""
)

TERM_ENTROPY = with_loans(
    """
, c AS (SELECT customer_ID, term, count(*) AS n FROM cust_loans GROUP BY ALL),
t AS (SELECT customer_ID, sum(n) FILTER (WHERE term IS NOT NULL) AS tot FROM c GROUP BY 1)
SELECT c.customer_ID,
  CASE WHEN max(t.tot) > 0 THEN -sum(CASE WHEN c.term IS NOT NULL THEN (c.n / t.tot) * ln(c.n / t.tot) END) END
    AS entropy
FROM c JOIN t USING (customer_ID) GROUP BY c.customer_ID
"""
)

TOP_LOAN_MONTHS = with_loans(
    """
, m AS (SELECT customer_ID, month(loan_date) AS mo, count(*) AS n FROM cust_loans
        WHERE loan_date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_ID ORDER BY n DESC, mo) AS rk FROM m),
ids AS (SELECT DISTINCT customer_ID FROM cust_loans)
SELECT ids.customer_ID,
  CAST(max(mo) FILTER (WHERE rk = 1) AS INTEGER) AS month_1,
  CAST(max(mo) FILTER (WHERE rk = 2) AS INTEGER) AS month_2,
  CAST(max(mo) FILTER (WHERE rk = 3) AS INTEGER) AS month_3
FROM ids LEFT JOIN r USING (customer_ID) GROUP BY ids.customer_ID
"""
)

AVG_TIME_BETWEEN_LOANS = with_loans(
    """
SELECT customer_ID,
  CASE WHEN count(loan_date) >= 2
       THEN CAST(date_diff('day', min(loan_date), max(loan_date)) AS DOUBLE) * 86400 / (count(loan_date) - 1)
  END AS avg_seconds
FROM cust_loans GROUP BY customer_ID
"""
)

TIME_SINCE_FIRST_LAST = with_loans(
    """
SELECT customer_ID,
  CAST(date_diff('day', min(loan_date), DATE '2026-01-01') AS DOUBLE) * 86400 AS since_first,
  CAST(date_diff('day', max(loan_date), DATE '2026-01-01') AS DOUBLE) * 86400 AS since_last
FROM cust_loans GROUP BY customer_ID
"""
)

AMOUNT_TREND = with_loans(
    """
SELECT customer_ID,
  CASE WHEN regr_count(CAST(amount AS DOUBLE), CAST(date_diff('day', DATE '1970-01-01', loan_date) AS DOUBLE)) >= 3
       THEN regr_slope(CAST(amount AS DOUBLE), CAST(date_diff('day', DATE '1970-01-01', loan_date) AS DOUBLE)) END
    AS slope
FROM cust_loans GROUP BY customer_ID
"""
)

AMOUNT_BAND_COUNTS = with_loans(
    """
SELECT customer_ID,
  count(*) FILTER (WHERE amount > 2000) AS above,
  count(*) FILTER (WHERE amount < 500) AS below,
  count(*) FILTER (WHERE amount BETWEEN 500 AND 2000) AS inside,
  count(*) FILTER (WHERE amount < 500 OR amount > 2000) AS outside
FROM cust_loans GROUP BY customer_ID
"""
)

AMOUNT_OWN_STAT_COUNTS = with_loans(
    """
, s AS (SELECT customer_ID, amount,
          avg(amount) OVER (PARTITION BY customer_ID) AS m,
          stddev_pop(amount) OVER (PARTITION BY customer_ID) AS sd
        FROM cust_loans)
SELECT customer_ID,
  count(*) FILTER (WHERE amount > m) AS above_mean,
  count(*) FILTER (WHERE amount < m) AS below_mean,
  count(*) FILTER (WHERE amount >= m - sd AND amount <= m + sd) AS inside_1std,
  count(*) FILTER (WHERE amount IS NOT NULL AND NOT (amount >= m - sd AND amount <= m + sd)) AS outside_1std
FROM s GROUP BY customer_ID
"""
)

TOP_CUSTOMERS_BY_LOANS = with_loans(
    """
, per AS (SELECT customer_ID, count(*) AS loans, coalesce(sum(amount), 0) AS amount_sum
          FROM typed_loans WHERE customer_ID IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY loans DESC, customer_ID) AS INTEGER) AS rank, customer_ID, loans, amount_sum
FROM per ORDER BY loans DESC, customer_ID LIMIT 100
"""
)

MONTHLY_DEFAULT_RATES = with_loans(
    """
SELECT CAST(year(loan_date) AS INTEGER) AS year, CAST(month(loan_date) AS INTEGER) AS month, term,
  count(*) AS loans, count(DISTINCT customer_ID) AS customers,
  avg(CAST(loan_status AS DOUBLE)) AS default_ratio,
  CAST(round(avg(amount), 4) AS DECIMAL(14,4)) AS mean_amount
FROM typed_loans WHERE customer_ID IS NOT NULL AND loan_date IS NOT NULL GROUP BY ALL
"""
)

INCOME_CONFLICTS = with_loans(
    """
SELECT customer_ID, count(DISTINCT annual_income) AS incomes,
  arg_min_null(annual_income, loan_ID) AS kept_income,
  min(annual_income) AS min_income, max(annual_income) AS max_income
FROM cust_loans GROUP BY customer_ID HAVING count(DISTINCT annual_income) >= 2
"""
)

BORROWER_ROLLUP = with_loans(
    """
, kids AS (SELECT customer_ID, count(*) AS n, sum(amount) AS s, max(amount) AS mx, max(loan_date) AS last_d
           FROM typed_loans WHERE customer_ID IS NOT NULL GROUP BY 1)
SELECT b.customer_ID, b.annual_income, coalesce(k.n, 0) AS loans, coalesce(k.s, 0) AS amount_sum,
       k.mx AS amount_max, k.last_d AS last_loan_date
FROM borrowers b LEFT JOIN kids k USING (customer_ID)
"""
)

TIME_SINCE_PREVIOUS_GLOBAL = with_loans(
    """
, o AS (SELECT loan_ID, lag(loan_date) OVER (ORDER BY loan_date, loan_ID) AS prev, loan_date
        FROM cust_loans WHERE loan_date IS NOT NULL)
SELECT c.loan_ID, c.customer_ID, c.loan_date, CAST(date_diff('day', o.prev, o.loan_date) AS DOUBLE) * 86400 AS seconds
FROM cust_loans c LEFT JOIN o USING (loan_ID)
"""
)

TIME_SINCE_PREVIOUS_PER_CUSTOMER = with_loans(
    """
, o AS (SELECT loan_ID, loan_date,
          lag(loan_date) OVER (PARTITION BY customer_ID ORDER BY loan_date, loan_ID) AS prev
        FROM cust_loans WHERE loan_date IS NOT NULL)
SELECT c.loan_ID, c.customer_ID, c.loan_date, CAST(date_diff('day', o.prev, o.loan_date) AS DOUBLE) * 86400 AS seconds
FROM cust_loans c LEFT JOIN o USING (loan_ID)
"""
)

DISTANCE_TO_NEW_YEAR = with_loans(
    """
, b AS (SELECT source_file, line_no, loan_date,
          date_diff('day', date_trunc('year', loan_date), loan_date) AS back,
          date_diff('day', loan_date, date_trunc('year', loan_date) + INTERVAL 1 YEAR) AS fwd
        FROM typed_loans)
SELECT source_file, line_no, loan_date, CAST(CASE WHEN back <= fwd THEN -back ELSE fwd END AS INTEGER) AS days FROM b
"""
)

DISTANCE_TO_CALENDAR_HOLIDAY = with_loans(
    """
, h AS (SELECT holiday_date, min(holiday_name) AS name FROM holidays WHERE country = 'US' GROUP BY 1),
d AS (SELECT DISTINCT loan_date FROM typed_loans WHERE loan_date IS NOT NULL),
best AS (
  SELECT d.loan_date, arg_min(h.holiday_date, (abs(date_diff('day', d.loan_date, h.holiday_date)), h.holiday_date))
         AS hd
  FROM d, h GROUP BY d.loan_date
)
SELECT t.source_file, t.line_no, t.loan_date,
       CAST(date_diff('day', t.loan_date, best.hd) AS INTEGER) AS days, h.name AS holiday_name
FROM typed_loans t LEFT JOIN best USING (loan_date) LEFT JOIN h ON h.holiday_date = best.hd
"""
)

LOAN_CALENDAR_PARTS = with_loans(
    """
SELECT source_file, line_no, loan_date,
  CAST(year(loan_date) AS INTEGER) AS year, CAST(month(loan_date) AS INTEGER) AS month,
  CAST(day(loan_date) AS INTEGER) AS day, CAST(dayofyear(loan_date) AS INTEGER) AS day_of_year,
  CAST(isodow(loan_date) - 1 AS INTEGER) AS weekday, CAST(weekofyear(loan_date) AS INTEGER) AS week,
  CAST(quarter(loan_date) AS INTEGER) AS quarter, CAST(day(last_day(loan_date)) AS INTEGER) AS days_in_month,
  day(loan_date) = 1 AS is_month_start, loan_date = last_day(loan_date) AS is_month_end,
  loan_date = date_trunc('quarter', loan_date) AS is_quarter_start,
  loan_date = CAST(date_trunc('quarter', loan_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS is_quarter_end,
  dayofyear(loan_date) = 1 AS is_year_start,
  (month(loan_date) = 12 AND day(loan_date) = 31) AS is_year_end,
  isodow(loan_date) >= 6 AS is_weekend,
  ((year(loan_date) % 4 = 0 AND year(loan_date) % 100 <> 0) OR year(loan_date) % 400 = 0) AS is_leap_year
FROM typed_loans
"""
)

LOAN_AGE = with_loans(
    """
SELECT c.loan_ID, c.customer_ID,
  CAST(date_diff('day', c.loan_date, DATE '2026-01-01') AS DOUBLE) * 86400 AS seconds_since,
  date_diff('day', b.opened_on, DATE '2026-01-01') / 365.0 AS account_age_years
FROM cust_loans c LEFT JOIN borrowers b USING (customer_ID)
"""
)

HOLIDAY_FLAGS = with_loans(
    """
, h AS (SELECT holiday_date, min(holiday_name) AS name FROM holidays WHERE country = 'US' GROUP BY 1)
SELECT c.loan_ID, c.customer_ID, c.loan_date,
  CASE WHEN c.loan_date IS NOT NULL THEN h.name IS NOT NULL END AS is_holiday, h.name AS holiday_name
FROM cust_loans c LEFT JOIN h ON h.holiday_date = c.loan_date
"""
)

AMOUNT_MATH_TRANSFORMS = with_loans(
    """
, a AS (SELECT loan_ID, customer_ID, CAST(amount AS DOUBLE) AS a FROM cust_loans)
SELECT loan_ID, customer_ID, abs(a) AS absolute, -a AS negate,
  CASE WHEN a >= 0 THEN sqrt(a) END AS square_root, CASE WHEN a > 0 THEN ln(a) END AS natural_log,
  sin(a) AS sine, cos(a) AS cosine, tan(a) AS tangent
FROM a
"""
)

FEE_AMOUNT_ARITHMETIC = with_loans(
    """
, x AS (SELECT loan_ID, customer_ID, CAST(fee AS DOUBLE) AS f, CAST(amount AS DOUBLE) AS a FROM cust_loans)
SELECT loan_ID, customer_ID, f + a AS add, a - f AS subtract, a * f AS multiply,
  CASE WHEN a <> 0 THEN f / a END AS divide,
  CASE WHEN f <> 0 THEN a - f * floor(a / f) END AS modulo
FROM x
"""
)

LOAN_COMPARISONS = with_loans(
    """
SELECT loan_ID, customer_ID, fee > amount / 10 AS fee_gt_tenth, amount >= 2000 AS amount_ge_2000,
  term = 'long' AS term_is_long, loan_status IN (0, 1) AS status_in_valid,
  annual_income IS NULL AS income_missing, (term = 'long') AND (loan_status = 1) AS long_and_default
FROM cust_loans
"""
)

CUMULATIVE_AMOUNT_PER_CUSTOMER = with_loans(
    """
, o AS (SELECT loan_ID,
    count(amount) OVER w AS cum_count, coalesce(sum(amount) OVER w, 0) AS cum_sum,
    avg(CAST(amount AS DOUBLE)) OVER w AS cum_mean, min(amount) OVER w AS cum_min, max(amount) OVER w AS cum_max
  FROM cust_loans WHERE loan_date IS NOT NULL
  WINDOW w AS (PARTITION BY customer_ID ORDER BY loan_date, loan_ID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT c.loan_ID, c.customer_ID, o.cum_count, o.cum_sum, o.cum_mean, o.cum_min, o.cum_max
FROM cust_loans c LEFT JOIN o USING (loan_ID)
"""
)

CUMULATIVE_AMOUNT_GLOBAL = with_loans(
    """
, o AS (SELECT loan_ID, count(amount) OVER w AS cum_count, coalesce(sum(amount) OVER w, 0) AS cum_sum
  FROM cust_loans WHERE loan_date IS NOT NULL
  WINDOW w AS (ORDER BY loan_date, loan_ID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT c.loan_ID, c.customer_ID, o.cum_count, o.cum_sum FROM cust_loans c LEFT JOIN o USING (loan_ID)
"""
)

AMOUNT_CHANGE_PER_CUSTOMER = with_loans(
    """
, o AS (SELECT loan_ID, amount, loan_date,
    lag(amount) OVER w AS prev_amount, lag(loan_date) OVER w AS prev_date
  FROM cust_loans WHERE loan_date IS NOT NULL
  WINDOW w AS (PARTITION BY customer_ID ORDER BY loan_date, loan_ID))
SELECT c.loan_ID, c.customer_ID, o.prev_amount, CAST(o.amount - o.prev_amount AS DECIMAL(11,0)) AS diff,
  CAST(date_diff('day', o.prev_date, o.loan_date) AS INTEGER) AS days_between,
  CASE WHEN date_diff('day', o.prev_date, o.loan_date) <> 0
       THEN CAST(o.amount - o.prev_amount AS DOUBLE) / date_diff('day', o.prev_date, o.loan_date) END
    AS rate_of_change
FROM cust_loans c LEFT JOIN o USING (loan_ID)
"""
)

AMOUNT_PERCENTILE = with_loans(
    """
, r AS (SELECT loan_ID, (rank() OVER (ORDER BY amount) + (count(*) OVER (PARTITION BY amount) - 1) / 2.0)
          / count(*) OVER () AS percentile
        FROM cust_loans WHERE amount IS NOT NULL)
SELECT c.loan_ID, c.customer_ID, r.percentile FROM cust_loans c LEFT JOIN r USING (loan_ID)
"""
)

LOAN_AMOUNT_PERCENTILE_PER_CUSTOMER = with_loans(
    """
, r AS (SELECT loan_ID, (rank() OVER (PARTITION BY customer_ID ORDER BY amount)
            + (count(*) OVER (PARTITION BY customer_ID, amount) - 1) / 2.0)
          / count(*) OVER (PARTITION BY customer_ID) AS percentile
        FROM cust_loans WHERE amount IS NOT NULL)
SELECT c.loan_ID, c.customer_ID, r.percentile FROM cust_loans c LEFT JOIN r USING (loan_ID)
"""
)

ROLLING_AMOUNT_STATS = with_loans(
    """
, o AS (SELECT c.loan_ID,
     (SELECT count(x.amount) FROM cust_loans x WHERE x.customer_ID = c.customer_ID
        AND x.loan_date BETWEEN c.loan_date - 29 AND c.loan_date) AS roll_count,
     (SELECT avg(CAST(x.amount AS DOUBLE)) FROM cust_loans x WHERE x.customer_ID = c.customer_ID
        AND x.loan_date BETWEEN c.loan_date - 29 AND c.loan_date) AS roll_mean,
     (SELECT min(x.amount) FROM cust_loans x WHERE x.customer_ID = c.customer_ID
        AND x.loan_date BETWEEN c.loan_date - 29 AND c.loan_date) AS roll_min,
     (SELECT max(x.amount) FROM cust_loans x WHERE x.customer_ID = c.customer_ID
        AND x.loan_date BETWEEN c.loan_date - 29 AND c.loan_date) AS roll_max,
     (SELECT stddev_samp(x.amount) FROM cust_loans x WHERE x.customer_ID = c.customer_ID
        AND x.loan_date BETWEEN c.loan_date - 29 AND c.loan_date) AS roll_std
   FROM cust_loans c WHERE c.loan_date IS NOT NULL)
SELECT c.loan_ID, c.customer_ID, o.roll_count, o.roll_mean, o.roll_min, o.roll_max, o.roll_std
FROM cust_loans c LEFT JOIN o USING (loan_ID)
"""
)

INCOME_MERGE = """
WITH r AS (SELECT DISTINCT * FROM income_reports),
w AS (SELECT customer_ID, arg_max_null(annual_income, (effective_date, reported_at, report_id)) AS inc,
             max((effective_date, reported_at, report_id)) AS k
      FROM r GROUP BY customer_ID),
ids AS (SELECT customer_ID FROM borrowers UNION SELECT customer_ID FROM w)
SELECT ids.customer_ID,
  CASE WHEN w.customer_ID IS NOT NULL THEN w.inc ELSE b.annual_income END AS annual_income,
  CASE WHEN w.customer_ID IS NOT NULL THEN 'report' ELSE 'master' END AS income_from,
  w.k[1] AS effective_date
FROM ids LEFT JOIN w USING (customer_ID) LEFT JOIN borrowers b USING (customer_ID)
"""

INCOME_AS_OF_LOAN = with_loans(
    """
, l AS (SELECT source_file, line_no, customer_ID, loan_date FROM typed_loans
        WHERE customer_ID IS NOT NULL AND loan_date IS NOT NULL),
m AS (SELECT l.source_file, l.line_no,
        arg_max(r.report_id, (r.effective_date, r.reported_at, r.report_id)) AS report_id,
        arg_max_null(r.annual_income, (r.effective_date, r.reported_at, r.report_id)) AS income_at_loan
      FROM l JOIN income_reports r ON r.customer_ID = l.customer_ID AND r.effective_date <= l.loan_date
      GROUP BY l.source_file, l.line_no)
SELECT l.source_file, l.line_no, l.customer_ID, l.loan_date, m.report_id, m.income_at_loan
FROM l LEFT JOIN m USING (source_file, line_no)
"""
)

EVENTS_FEATURE_MATRIX = """
WITH e AS (SELECT user_id, ts, event_type, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
           FROM events WHERE user_id IS NOT NULL),
mt AS (SELECT user_id, event_type, count(*) AS n FROM e WHERE event_type IS NOT NULL GROUP BY ALL),
mt1 AS (SELECT user_id, arg_min(event_type, (-n, event_type)) AS mode_event_type FROM mt GROUP BY 1),
mh AS (SELECT user_id, hour(ts) AS h, count(*) AS n FROM e WHERE ts IS NOT NULL GROUP BY ALL),
mh1 AS (SELECT user_id, CAST(arg_min(h, (-n, h)) AS INTEGER) AS mode_hour FROM mh GROUP BY 1),
base AS (SELECT user_id, count(*) AS events, max(value) AS max_value, avg(value) AS mean_value,
           min(value) AS min_value, count(DISTINCT event_type) AS num_event_types,
           count(DISTINCT hour(ts)) AS num_hours,
           avg(CASE WHEN isodow(ts) >= 6 THEN 1.0 ELSE 0.0 END) AS weekend_share,
           min(ts) AS first_ts, max(ts) AS last_ts
         FROM e GROUP BY user_id)
SELECT b.user_id, b.events, b.max_value, b.mean_value, b.min_value, mt1.mode_event_type, b.num_event_types,
       mh1.mode_hour, b.num_hours, b.weekend_share, b.first_ts, b.last_ts
FROM base b LEFT JOIN mt1 USING (user_id) LEFT JOIN mh1 USING (user_id)
"""

EVENTS_GAP_STATS = """
WITH e AS (SELECT user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT user_id, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts)) AS gap FROM e)
SELECT user_id, count(gap) AS gaps, min(gap) / 1e6 AS min_gap, avg(gap) / 1e6 AS mean_gap, max(gap) / 1e6 AS max_gap
FROM g GROUP BY user_id
"""

BORROWER_INCOME_GAP = with_loans(
    """
, split AS (SELECT customer_ID, arg_min_null(annual_income, loan_ID) AS loan_income FROM cust_loans GROUP BY 1),
w AS (SELECT customer_ID, arg_max_null(annual_income, (effective_date, reported_at, report_id)) AS report_income
      FROM income_reports GROUP BY customer_ID),
j AS (SELECT b.customer_ID, b.annual_income AS master_income, s.loan_income, w.report_income
      FROM borrowers b LEFT JOIN split s USING (customer_ID) LEFT JOIN w USING (customer_ID))
SELECT customer_ID, master_income, loan_income, report_income,
  coalesce(((master_income IS NOT NULL)::INT + (loan_income IS NOT NULL)::INT + (report_income IS NOT NULL)::INT) >= 2
    AND greatest(master_income, loan_income, report_income) <> least(master_income, loan_income, report_income),
    false) AS differs
FROM j
"""
)

REQUEST_VALIDATION = """
WITH lower_names AS (
  SELECT request_id,
    list_transform(transforms, lambda x: lower(trim(x))) AS lt,
    list_transform(aggregations, lambda x: lower(trim(x))) AS la
  FROM feature_requests),
n AS (
  SELECT request_id,
    list_filter(lt, lambda x, i: list_position(lt, x) = i) AS t,
    list_filter(la, lambda x, i: list_position(la, x) = i) AS a
  FROM lower_names),
u AS (
  SELECT request_id, t, a, list_concat(
    list_filter(coalesce(t, []), lambda x: NOT list_contains(['year', 'month', 'day', 'day_of_year',
      'distance_to_holiday', 'is_month_end', 'is_month_start', 'time_since_previous', 'weekday', 'week',
      'quarter', 'is_weekend', 'days_in_month', 'is_leap_year', 'cum_sum', 'diff', 'percentile', 'absolute'], x)),
    list_filter(coalesce(a, []), lambda x: NOT list_contains(['max', 'min', 'mean', 'count', 'percent_true',
      'num_unique', 'mode', 'sum', 'std', 'skew', 'median', 'first', 'last', 'entropy', 'trend',
      'avg_time_between'], x))) AS uu
  FROM n)
SELECT request_id, t AS transforms, a AS aggregations,
  list_filter(uu, lambda x, i: list_position(uu, x) = i) AS unknown, len(uu) = 0 AS valid
FROM u
"""

RAW_LOAN_LOOKUP = (
    "WITH typed AS ("
    + NESTED_LOAN_TYPING
    + """
), members AS (
  SELECT DISTINCT request_id, trim(unnest(customer_ids)) AS customer_ID FROM feature_requests
  WHERE customer_ids IS NOT NULL
), everyone AS (SELECT request_id FROM feature_requests WHERE customer_ids IS NULL),
pairs AS (
  SELECT m.request_id, t.* FROM typed t JOIN members m ON m.customer_ID = t.customer_ID WHERE t.valid
  UNION ALL
  SELECT e.request_id, t.* FROM typed t, everyone e WHERE t.valid
)
SELECT request_id, doc_id, entry_pos, loan_pos, customer_ID, loan_date, amount, fee, loan_status, term, annual_income
FROM pairs
"""
)

# Every loan with an outcome beside aggregates of the same customer's other lines received before its date.
POINT_IN_TIME_TRAINING_SET = with_loans(
    """,
outcomes AS (
  SELECT * FROM cust_loans WHERE loan_date IS NOT NULL AND loan_status IN (0, 1)
),
known AS (
  SELECT o.loan_ID, count(k.loan_ID) AS known_loans, avg(k.loan_status::DOUBLE) AS default_ratio,
    avg(CASE WHEN k.loan_ID IS NOT NULL THEN (k.term IS NOT DISTINCT FROM 'long')::INT END) AS long_ratio,
    avg(k.amount::DOUBLE) AS mean_amount, max(k.loan_date) AS latest
  FROM outcomes o LEFT JOIN cust_loans k
    ON k.customer_ID = o.customer_ID AND k.loan_ID <> o.loan_ID AND k.received_at < o.loan_date::TIMESTAMP
  GROUP BY o.loan_ID
),
income AS (
  SELECT o.loan_ID, r.annual_income
  FROM outcomes o JOIN income_reports r
    ON r.customer_ID = o.customer_ID AND r.reported_at < o.loan_date::TIMESTAMP AND r.effective_date <= o.loan_date
  QUALIFY row_number() OVER (
    PARTITION BY o.loan_ID ORDER BY r.effective_date DESC, r.reported_at DESC, r.report_id DESC
  ) = 1
)
SELECT source_file, line_no, customer_ID, loan_date, amount, fee, term, i.annual_income AS known_income, known_loans,
  default_ratio, long_ratio, mean_amount, date_diff('day', latest, loan_date) AS days_since_last,
  loan_status = 1 AS defaulted
FROM outcomes JOIN known USING (loan_ID) LEFT JOIN income i USING (loan_ID)
"""
)

_NUMBERS = ["amount", "fee", "known_income", "known_loans", "default_ratio", "long_ratio", "mean_amount", "days_since_last"]

# The training set with gaps filled, words as indicators and numbers scaled by the loans before 2024.
ENCODED_TRAINING_MATRIX = (
    "WITH training_set AS ("
    + POINT_IN_TIME_TRAINING_SET
    + "), old AS (SELECT * FROM training_set WHERE loan_date < DATE '2024-01-01'), fills AS (SELECT "
    + ", ".join(f"coalesce(median({c}::DOUBLE), 0) AS {c}" for c in _NUMBERS)
    + " FROM old), scales AS (SELECT "
    + ", ".join(
        f"avg(coalesce(old.{c}::DOUBLE, fills.{c})) AS {c}_mean, stddev_pop(coalesce(old.{c}::DOUBLE, fills.{c})) AS {c}_dev"
        for c in _NUMBERS
    )
    + " FROM old, fills) SELECT source_file, line_no, loan_date < DATE '2024-01-01' AS training, "
    + ", ".join(f"coalesce((coalesce(t.{c}::DOUBLE, fills.{c}) - {c}_mean) / nullif({c}_dev, 0), 0) AS {c}" for c in _NUMBERS)
    + ", "
    + ", ".join(f"(t.{c} IS NULL)::INT AS {c}_missing" for c in _NUMBERS if c != "known_loans")
    + """, (term IS NOT DISTINCT FROM 'long')::INT AS term_long, (term IS NOT DISTINCT FROM 'short')::INT AS term_short,
  defaulted::INT AS defaulted
FROM training_set t, fills, scales
"""
)

# The income in effect on every effective date, without dates that repeat it.
INCOME_HISTORY = """
WITH daily AS (
  SELECT DISTINCT customer_ID, effective_date AS valid_from,
    first_value(annual_income) OVER (
      PARTITION BY customer_ID, effective_date ORDER BY reported_at DESC, report_id DESC
    ) AS annual_income
  FROM income_reports
),
marked AS (
  SELECT *, lag(valid_from) OVER w IS NULL OR annual_income IS DISTINCT FROM lag(annual_income) OVER w AS starts
  FROM daily WINDOW w AS (PARTITION BY customer_ID ORDER BY valid_from)
)
SELECT customer_ID, valid_from,
  lead(valid_from) OVER (PARTITION BY customer_ID ORDER BY valid_from) - 1 AS valid_to, annual_income
FROM marked WHERE starts
"""

# The customer profile over the lines received up to the end of each month.
MONTHLY_PROFILE_HISTORY = with_loans(
    """,
months AS (
  SELECT unnest(generate_series(min(date_trunc('month', received_at)), max(date_trunc('month', received_at)), INTERVAL 1 MONTH))::DATE AS month
  FROM cust_loans
)
SELECT month, customer_ID, arg_min_null(annual_income, loan_ID) AS annual_income, count(loan_date) AS count,
  min(loan_date) AS min_date, max(loan_date) AS max_date, avg(loan_status::DOUBLE) AS default_ratio,
  avg(CASE WHEN term = 'long' THEN 1.0 ELSE 0.0 END) AS long_ratio,
  min(fee) AS min_fee, max(fee) AS max_fee, CAST(round(sum(fee) / count(fee), 4) AS DECIMAL(14,4)) AS mean_fee,
  min(amount) AS min_amount, max(amount) AS max_amount, CAST(round(sum(amount) / count(amount), 4) AS DECIMAL(14,4)) AS mean_amount
FROM months JOIN cust_loans ON received_at < month + INTERVAL 1 MONTH
GROUP BY month, customer_ID
"""
)

_DRIFTING = [
    "annual_income", "count", "default_ratio", "long_ratio", "min_fee", "max_fee", "mean_fee", "min_amount", "max_amount", "mean_amount",
]
# Stability index of each profile feature against December 2023, over the nulls and ten ranges of equal size.
FEATURE_DRIFT_REPORT = (
    "WITH history AS ("
    + MONTHLY_PROFILE_HISTORY
    + "), cells AS ("
    + " UNION ALL ".join(f"SELECT month, '{c}' AS feature, {c}::DOUBLE AS v FROM history WHERE month >= DATE '2023-12-01'" for c in _DRIFTING)
    + """),
cuts AS (
  SELECT feature, quantile_disc(v, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts
  FROM cells WHERE month = DATE '2023-12-01' AND v IS NOT NULL GROUP BY feature
),
binned AS (
  SELECT month, feature, CASE WHEN v IS NULL THEN 0 ELSE 1 + len(list_filter(cuts, lambda c: c < v)) END AS bin
  FROM cells LEFT JOIN cuts USING (feature)
),
shares AS (
  SELECT month, feature, b, count(*) FILTER (bin = b) / count(*) AS share
  FROM binned, range(11) AS r(b) GROUP BY month, feature, b
)
SELECT m.month, m.feature,
  CASE WHEN any_value(c.cuts) IS NOT NULL THEN sum((greatest(m.share, 0.0001) - greatest(o.share, 0.0001))
    * ln(greatest(m.share, 0.0001) / greatest(o.share, 0.0001))) END AS psi,
  max(m.share) FILTER (m.b = 0) AS null_share
FROM shares m JOIN shares o ON o.feature = m.feature AND o.b = m.b AND o.month = DATE '2023-12-01'
LEFT JOIN cuts c ON c.feature = m.feature
WHERE m.month > DATE '2023-12-01' GROUP BY m.month, m.feature
"""
)

# Bad cells of each whole document; a document without any is loaded.
STRICT_DOCUMENT_LOAD = (
    "WITH flat AS ("
    + NESTED_LOAN_FLATTEN
    + r"""),
cells AS (
  SELECT doc_id, name, nullif(trim(cell, ' ' || chr(9) || chr(10) || chr(13)), '') AS cell,
    list_position(['loan_date', 'amount', 'fee', 'loan_status', 'annual_income'], name) AS nth
  FROM flat UNPIVOT INCLUDE NULLS (cell FOR name IN (loan_date, amount, fee, loan_status, annual_income))
),
bad AS (
  SELECT doc_id, name, nth, count(*) AS n FROM cells
  WHERE cell IS NOT NULL AND CASE WHEN name = 'loan_date'
    THEN NOT regexp_full_match(cell, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') OR try_strptime(cell, '%d/%m/%Y') IS NULL
    ELSE NOT regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?') END
  GROUP BY ALL
),
totals AS (SELECT doc_id, sum(n) AS bad_cells, list(name ORDER BY nth) AS bad_columns FROM bad GROUP BY doc_id),
sizes AS (SELECT doc_id, count(*) AS loans FROM flat GROUP BY doc_id)
SELECT doc_id, bad_cells IS NULL AS loaded, coalesce(loans, 0) AS loans, coalesce(bad_cells, 0)::BIGINT AS bad_cells,
  coalesce(bad_columns, []) AS bad_columns
FROM loan_docs LEFT JOIN sizes USING (doc_id) LEFT JOIN totals USING (doc_id)
"""
)

# One row per file and customer, its lines in order as text records.
NESTED_LOAN_EXPORT = with_loans(
    """
SELECT source_file, customer_ID, list({
    'customer_ID': customer_ID, 'loan_date': strftime(loan_date, '%d/%m/%Y'), 'amount': amount::VARCHAR, 'fee': fee::VARCHAR,
    'loan_status': loan_status::VARCHAR, 'term': term, 'annual_income': annual_income::VARCHAR
  } ORDER BY line_no) AS loans
FROM cust_loans GROUP BY source_file, customer_ID
"""
)
