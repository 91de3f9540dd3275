"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is an independent statement of a query's result over the raw
tables, registered as views under their table names.  The test suite runs
them next to the Spark queries and compares the rows.  The statements are
generated from the same column lists the jobs use, so both sides always
agree on which columns play which role.
"""

from __future__ import annotations

from tillroll.functions.nulls import PLACEHOLDER_TOKENS, READ_NULL_TOKENS
from tillroll.schema import (
    CATEGORICAL_COLUMNS, ID_COLUMNS, NONZERO_COLUMNS, NUMERIC_COLUMNS, ROW_ID, SOURCE_COLUMNS, TEXT_COLUMNS,
    VALIDATED_COLUMNS,
)

# RE2 class of Unicode white space plus the separators 0x1C-0x1F.
_WS = r"[\t\n\x0b\x0c\r\x{1c}-\x{1f}\x{85}\pZ]"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _in(tokens: list[str]) -> str:
    return "(" + ", ".join(_q(t) for t in tokens) + ")"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _read_null(col: str) -> str:
    return f"CASE WHEN {col} IN {_in(READ_NULL_TOKENS)} THEN NULL ELSE {col} END"


def _profile_null(col: str) -> str:
    tokens = READ_NULL_TOKENS + PLACEHOLDER_TOKENS
    return f"CASE WHEN {col} IN {_in(tokens)} OR regexp_full_match({col}, '{_WS}+') THEN NULL ELSE {col} END"


def _number(col: str) -> str:
    v = _strip(col)
    return f"CASE WHEN regexp_full_match({v}, '{_NUMBER}') THEN CAST({v} AS DOUBLE) END"


def _clean_numeric(col: str) -> str:
    n = _number(_read_null(col))
    return f"CASE WHEN {n} >= 0 THEN {n} END"


def _normalize_id(col: str) -> str:
    v = _strip(col)
    digits = f"ltrim(split_part({v}, '.', 1), '0')"
    return (
        f"CASE WHEN regexp_full_match({v}, '[0-9]+(\\.0+)?') "
        f"THEN CASE WHEN {digits} = '' THEN '0' ELSE {digits} END END"
    )


_ALL = ", ".join(SOURCE_COLUMNS)

_MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


def _sql_date(y: str, m: str, d: str) -> str:
    return f"CASE WHEN ({y}) BETWEEN 1 AND 9999 THEN try(make_date({y}, {m}, {d})) END"


def _sql_year(part: str, pivot: int) -> str:
    n = f"TRY_CAST({part} AS INT)"
    return f"CASE WHEN length({part}) = 2 THEN CASE WHEN {n} <= {pivot} THEN 2000 + {n} ELSE 1900 + {n} END ELSE {n} END"


def _sql_month(name: str) -> str:
    arms = " ".join(
        f"WHEN lower({name}) IN ('{full}', '{full[:3]}') THEN {i}" for i, full in enumerate(_MONTHS, start=1)
    )
    return f"CASE {arms} END"


def _parse_date_sql(col: str, pivot: int = 50) -> str:
    """The free-form date rule over ``col``, stated with full-match patterns and make_date."""
    v = _strip(col)
    p = f"string_split_regex({v}, '[-/., ]+')"

    def part(i: int) -> str:
        return f"{p}[{i}]"

    def num(i: int) -> str:
        return f"TRY_CAST({part(i)} AS INT)"

    def sub(start: int, length: int) -> str:
        return f"TRY_CAST(substr({v}, {start}, {length}) AS INT)"

    return f"""CASE
  WHEN regexp_full_match({v}, '[0-9]{{1,2}}-[0-9]{{1,2}}-([0-9]{{2}}|[0-9]{{4}})')
    OR regexp_full_match({v}, '[0-9]{{1,2}}/[0-9]{{1,2}}/([0-9]{{2}}|[0-9]{{4}})')
    THEN coalesce({_sql_date(_sql_year(part(3), pivot), num(1), num(2))}, {_sql_date(_sql_year(part(3), pivot), num(2), num(1))})
  WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') OR regexp_full_match({v}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}')
    THEN {_sql_date(num(1), num(2), num(3))}
  WHEN regexp_full_match({v}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.([0-9]{{2}}|[0-9]{{4}})')
    THEN {_sql_date(_sql_year(part(3), pivot), num(2), num(1))}
  WHEN regexp_full_match({v}, '[0-9]{{8}}')
    THEN coalesce({_sql_date(sub(1, 4), sub(5, 2), sub(7, 2))}, {_sql_date(sub(5, 4), sub(1, 2), sub(3, 2))})
  WHEN regexp_full_match({v}, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}')
    THEN {_sql_date(num(3), _sql_month(part(1)), num(2))}
  WHEN regexp_full_match({v}, '[0-9]{{1,2}} [A-Za-z]+ [0-9]{{4}}')
    THEN {_sql_date(num(3), _sql_month(part(2)), num(1))}
  WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND {sub(12, 2)} <= 23 AND {sub(15, 2)} <= 59 AND {sub(18, 2)} <= 59
    THEN {_sql_date(sub(1, 4), sub(6, 2), sub(9, 2))}
END"""


def _parse_mixed_date_sql(col: str, pivot: int = 68) -> str:
    v = _strip(col)
    p = f"string_split_regex({v}, '[-/]')"
    n = [f"TRY_CAST({p}[{i}] AS INT)" for i in (1, 2, 3)]
    yy = f"CASE WHEN {n[2]} <= {pivot} THEN 2000 + {n[2]} ELSE 1900 + {n[2]} END"
    return f"""CASE
  WHEN contains({v}, '/') THEN CASE WHEN regexp_full_match({v}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
    THEN {_sql_date(n[2], n[0], n[1])} END
  WHEN contains({v}, '-') THEN CASE
    WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN {_sql_date(n[0], n[1], n[2])}
    WHEN regexp_full_match({v}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{2}}') THEN {_sql_date(yy, n[0], n[1])} END
END"""

ORDER_CUSTOMER_VALUE_SQL = """
WITH o AS (
  SELECT o_custkey, o_orderkey, CAST(o_orderdate AS DATE) AS d, o_totalprice FROM orders
), snap AS (SELECT max(d) AS s FROM o),
per AS (
  SELECT o_custkey, max(d) AS last_day, count(DISTINCT o_orderkey) AS frequency,
         coalesce(sum(CAST(o_totalprice AS DECIMAL(38,10))), 0) AS monetary
  FROM o WHERE o_custkey IS NOT NULL GROUP BY o_custkey
)
SELECT o_custkey,
       CAST(date_diff('day', last_day, (SELECT s FROM snap)) AS BIGINT) AS recency,
       CAST(frequency AS BIGINT) AS frequency,
       CAST(monetary AS DOUBLE) AS monetary,
       CAST(monetary AS DOUBLE) * frequency / (date_diff('day', last_day, (SELECT s FROM snap)) + 1) AS clv_score,
       (SELECT s FROM snap) AS snapshot_date
FROM per
"""

NORMALIZE_NULL_TOKENS_SQL = (
    f"SELECT {ROW_ID}, "
    + ", ".join(
        f"CASE WHEN {c} IN {_in(PLACEHOLDER_TOKENS)} OR {c} = '' OR regexp_full_match({c}, '{_WS}+') "
        f"THEN NULL ELSE {c} END AS {c}"
        for c in SOURCE_COLUMNS
    )
    + " FROM txn_raw"
)

STANDARDIZE_PHONES_SQL = f"""
SELECT {ROW_ID}, Phone, CASE WHEN length(d) >= 10 THEN d END AS phone_digits
FROM (SELECT {ROW_ID}, Phone, regexp_replace(regexp_replace(Phone, '\\.0$', ''), '[^0-9]', '', 'g') AS d FROM txn_raw)
"""

NORMALIZE_IDS_SQL = (
    f"SELECT {ROW_ID}, "
    + ", ".join(f"{_normalize_id(c)} AS {c}" for c in ["Transaction_ID", "Customer_ID", "Zipcode"])
    + " FROM txn_raw"
)

CLEAN_NUMERICS_SQL = (
    f"SELECT {ROW_ID}, "
    + ", ".join(f"{_clean_numeric(c)} AS {c}" for c in NUMERIC_COLUMNS)
    + " FROM txn_raw"
)

STANDARDIZE_TIMES_SQL = f"""
SELECT {ROW_ID}, Time,
  CASE WHEN regexp_full_match(Time, '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
        AND CAST(split_part(Time, ':', 1) AS INT) <= 23
        AND CAST(split_part(Time, ':', 2) AS INT) <= 59
        AND CAST(split_part(Time, ':', 3) AS INT) <= 59
       THEN printf('%02d:%02d:%02d', CAST(split_part(Time, ':', 1) AS INT),
                   CAST(split_part(Time, ':', 2) AS INT), CAST(split_part(Time, ':', 3) AS INT))
  END AS time_value
FROM txn_raw
"""

FLAG_MISSING_SQL = (
    f"SELECT {ROW_ID}, missing_columns, 'Missing values' AS message FROM ("
    f"SELECT {ROW_ID}, list_filter(["
    + ", ".join(f"CASE WHEN {c} IS NULL OR {c} IN {_in(READ_NULL_TOKENS)} THEN '{c}' END" for c in SOURCE_COLUMNS)
    + "], lambda x: x IS NOT NULL) AS missing_columns FROM txn_raw) WHERE len(missing_columns) > 0"
)

_READ_VIEW = f"SELECT {ROW_ID}, " + ", ".join(f"{_read_null(c)} AS {c}" for c in SOURCE_COLUMNS) + " FROM txn_raw"

FLAG_DUPLICATES_KEEP_FIRST_SQL = f"""
SELECT {ROW_ID}, first_row_id, 'Duplicate' AS message FROM (
  SELECT {ROW_ID}, min({ROW_ID}) OVER (PARTITION BY {_ALL}) AS first_row_id FROM ({_READ_VIEW})
) WHERE {ROW_ID} > first_row_id
"""

FLAG_DUPLICATES_ALL_COPIES_SQL = f"""
SELECT {ROW_ID}, copies, 'Duplicate' AS message FROM (
  SELECT {ROW_ID}, count(*) OVER (PARTITION BY {_ALL}) AS copies FROM ({_READ_VIEW})
) WHERE copies > 1
"""

FLAG_ZERO_AMOUNTS_SQL = " UNION ALL ".join(
    f"SELECT {ROW_ID}, '{c}' AS \"column\", 'Zero {c}' AS message FROM txn_raw WHERE {_clean_numeric(c)} = 0"
    for c in NONZERO_COLUMNS
)

FLAG_NEGATIVE_VALUES_SQL = " UNION ALL ".join(
    f"SELECT {ROW_ID}, '{c}' AS \"column\", {_number(c)} AS value, 'Negative {c}' AS message "
    f"FROM txn_raw WHERE {_number(c)} < 0"
    for c in NUMERIC_COLUMNS
)

KEEP_FIRST_PER_TRANSACTION_SQL = f"""
SELECT Transaction_ID, min({ROW_ID}) AS {ROW_ID}, count(*) - 1 AS dropped
FROM (SELECT {ROW_ID}, {_normalize_id('Transaction_ID')} AS Transaction_ID FROM txn_raw)
WHERE Transaction_ID IS NOT NULL GROUP BY Transaction_ID
"""

DROP_DUPLICATE_ROWS_SQL = """
SELECT customer_id, transaction_date, amount, count(*) - 1 AS removed
FROM loyalty_input GROUP BY customer_id, transaction_date, amount
"""

HEAD_TAIL_ROWS_SQL = f"""
SELECT * FROM (SELECT 'head' AS "end", {ROW_ID}, {_ALL} FROM txn_raw ORDER BY {ROW_ID} LIMIT 5)
UNION ALL
SELECT * FROM (SELECT 'tail' AS "end", {ROW_ID}, {_ALL} FROM txn_raw ORDER BY {ROW_ID} DESC LIMIT 5)
"""

_PROFILE_VIEW = f"SELECT " + ", ".join(f"{_profile_null(c)} AS {c}" for c in SOURCE_COLUMNS) + " FROM txn_raw"

DUPLICATE_SUMMARY_SQL = f"""
WITH v AS ({_PROFILE_VIEW}), n AS (SELECT count(*) AS n FROM txn_raw)
SELECT 'all' AS subset, (SELECT n FROM n) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM v)) AS duplicates,
       100.0 * ((SELECT n FROM n) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM v))) / (SELECT n FROM n) AS duplicate_pct
UNION ALL
SELECT 'Transaction_ID', (SELECT n FROM n) - (SELECT count(*) FROM (SELECT DISTINCT Transaction_ID FROM v)),
       100.0 * ((SELECT n FROM n) - (SELECT count(*) FROM (SELECT DISTINCT Transaction_ID FROM v))) / (SELECT n FROM n)
"""

DETECT_EXPORT_ENCODING_SQL = """
SELECT file_name,
       CASE WHEN bool_and(try(decode(line)) IS NOT NULL) THEN 'UTF-8' ELSE 'ISO-8859-1' END AS encoding,
       count(*) AS lines
FROM export_lines GROUP BY file_name
"""

CORRELATIONS_SQL = (
    "WITH v AS (SELECT "
    + ", ".join(f"{_number(_profile_null(c))} AS {c}" for c in NUMERIC_COLUMNS)
    + " FROM txn_raw) "
    + " UNION ALL ".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
        f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
        f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r FROM v"
        for i, a in enumerate(NUMERIC_COLUMNS) for b in NUMERIC_COLUMNS[i + 1:]
    )
)

STANDARDIZE_DATES_SQL = f"SELECT {ROW_ID}, Date, {_parse_date_sql('Date')} AS date_value FROM txn_raw"

STANDARDIZE_MIXED_DATES_SQL = f"SELECT {ROW_ID}, Date, {_parse_mixed_date_sql('Date')} AS tx_date FROM txn_raw"

FUTURE_DATES_SQL = (
    f"SELECT {ROW_ID}, Date, date_value FROM ({STANDARDIZE_DATES_SQL}) "
    "WHERE date_value > DATE '2025-01-01'"
)

def _time_sql(col: str) -> str:
    parts = [f"TRY_CAST(split_part({col}, ':', {i}) AS INT)" for i in (1, 2, 3)]
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') "
        f"AND {parts[0]} <= 23 AND {parts[1]} <= 59 AND {parts[2]} <= 59 "
        f"THEN printf('%02d:%02d:%02d', {parts[0]}, {parts[1]}, {parts[2]}) END"
    )


def _cleaned_sql(c: str) -> str:
    r = _read_null(c)
    if c == "Date":
        return _parse_date_sql(r)
    if c == "Time":
        return _time_sql(r)
    if c == "Phone":
        d = f"regexp_replace(regexp_replace({r}, '\\.0$', ''), '[^0-9]', '', 'g')"
        return f"CASE WHEN length({d}) >= 10 THEN {d} END"
    if c in ID_COLUMNS:
        return _normalize_id(r)
    if c in NUMERIC_COLUMNS:
        return _clean_numeric(c)
    if c in TEXT_COLUMNS:
        return f"nullif(trim(regexp_replace({r}, '{_WS}+', ' ', 'g')), '')"
    raise ValueError(c)


_VALIDATED_VIEW = f"""
WITH c AS (
  SELECT {ROW_ID}, {", ".join(f"{_cleaned_sql(c)} AS {c}" for c in SOURCE_COLUMNS)},
         {", ".join(f"({_read_null(c)}) IS NOT NULL AS p_{c}" for c in VALIDATED_COLUMNS)}
  FROM txn_raw
), d AS (SELECT *, min({ROW_ID}) OVER (PARTITION BY {_ALL}) AS first_row FROM c)
SELECT {ROW_ID}, {_ALL}, list_filter([
  {", ".join(f"CASE WHEN p_{c} AND {c} IS NULL THEN 'Invalid {c}' END" for c in VALIDATED_COLUMNS)},
  CASE WHEN {" OR ".join(f"{c} IS NULL" for c in SOURCE_COLUMNS)} THEN 'Missing values' END,
  CASE WHEN {ROW_ID} > first_row THEN 'Duplicate' END,
  {", ".join(f"CASE WHEN {c} = 0 THEN 'Zero {c}' END" for c in NONZERO_COLUMNS)}
], lambda x: x IS NOT NULL) AS msgs
FROM d
"""

CLEAN_AND_QUARANTINE_SQL = f"""
SELECT {ROW_ID}, {_ALL},
       CASE WHEN len(msgs) > 0 THEN array_to_string(msgs, '; ') || '; ' END AS Validation_Errors
FROM ({_VALIDATED_VIEW})
"""

VALIDATION_METRICS_SQL = f"""
WITH v AS ({_VALIDATED_VIEW}), n AS (SELECT count(*) AS n FROM v),
m AS (SELECT {ROW_ID}, unnest(msgs) AS msg FROM v)
SELECT CASE WHEN msg LIKE 'Invalid %' THEN 'invalid' WHEN msg LIKE 'Zero %' THEN 'zero'
            WHEN msg = 'Duplicate' THEN 'duplicate' ELSE 'missing' END AS rule,
       CASE WHEN msg LIKE 'Invalid %' OR msg LIKE 'Zero %' THEN split_part(msg, ' ', 2) END AS "column",
       count(*) AS rows, 100.0 * count(*) / (SELECT n FROM n) AS pct
FROM m GROUP BY 1, 2
UNION ALL
SELECT 'good', NULL, count(*) FILTER (WHERE len(msgs) = 0), 100.0 * count(*) FILTER (WHERE len(msgs) = 0) / (SELECT n FROM n) FROM v
UNION ALL
SELECT 'bad', NULL, count(*) FILTER (WHERE len(msgs) > 0), 100.0 * count(*) FILTER (WHERE len(msgs) > 0) / (SELECT n FROM n) FROM v
"""

NORMALIZE_TEXT_SQL = (
    f"SELECT {ROW_ID}, "
    + ", ".join(f"nullif(trim(regexp_replace({c}, '{_WS}+', ' ', 'g')), '') AS {c}" for c in TEXT_COLUMNS)
    + " FROM txn_raw"
)


def _is_read_null(c: str) -> str:
    return f"({c} IS NULL OR {c} IN {_in(READ_NULL_TOKENS)})"


def _is_blank(c: str) -> str:
    return f"(NOT {_is_read_null(c)} AND regexp_full_match({c}, '{_WS}+'))"


FLAG_BLANK_TEXT_SQL = " UNION ALL ".join(
    f"SELECT {ROW_ID}, '{c}' AS \"column\", 'Empty {c}' AS message FROM txn_raw WHERE {_is_blank(c)}"
    for c in CATEGORICAL_COLUMNS
)

FLAG_INVALID_CELLS_SQL = " UNION ALL ".join(
    f"SELECT {ROW_ID}, '{c}' AS \"column\", {c} AS value, 'Invalid {c}' AS message FROM txn_raw "
    f"WHERE NOT {_is_read_null(c)} AND ({_cleaned_sql(c)}) IS NULL"
    for c in VALIDATED_COLUMNS
)

_AUDIT_VIEW = f"""
WITH r AS ({_READ_VIEW}),
g AS (SELECT {ROW_ID}, count(*) OVER (PARTITION BY {_ALL}) AS copies FROM r),
a AS (
  SELECT t.*, g.copies,
         {_parse_date_sql(_read_null('t.Date'))} AS Date_parsed,
         {_time_sql(_read_null('t.Time'))} AS Time_parsed
  FROM txn_raw t JOIN g USING ({ROW_ID})
)
SELECT {ROW_ID}, Date_parsed, Time_parsed, list_filter([
  CASE WHEN Date_parsed IS NULL OR Time_parsed IS NULL OR {" OR ".join(_is_read_null(c) for c in SOURCE_COLUMNS)}
       THEN 'Missing values' END,
  CASE WHEN copies > 1 THEN 'Duplicate' END,
  {", ".join(f"CASE WHEN {_number(c)} < 0 THEN 'Negative {c}' END" for c in NUMERIC_COLUMNS)},
  {", ".join(f"CASE WHEN {_clean_numeric(c)} = 0 THEN 'Zero {c}' END" for c in NONZERO_COLUMNS)},
  {", ".join(f"CASE WHEN {_is_blank(c)} THEN 'Empty {c}' END" for c in CATEGORICAL_COLUMNS)}
], lambda x: x IS NOT NULL) AS issues
FROM a
"""

AUDIT_PROBLEM_ROWS_SQL = f"""
SELECT {ROW_ID}, Date_parsed, Time_parsed, array_to_string(issues, '; ') || '; ' AS Data_Quality_Issues
FROM ({_AUDIT_VIEW}) WHERE len(issues) > 0
"""

QUALITY_SCORE_SQL = f"""
SELECT count(*) AS rows, count(*) FILTER (WHERE len(issues) > 0) AS problem_rows,
       count(*) FILTER (WHERE len(issues) = 0) AS clean_rows,
       100.0 * count(*) FILTER (WHERE len(issues) = 0) / nullif(count(*), 0) AS quality_pct,
       100.0 * count(*) FILTER (WHERE len(issues) > 0) / nullif(count(*), 0) AS problem_pct
FROM ({_AUDIT_VIEW})
"""

_GOOD = f"SELECT {ROW_ID}, {_ALL} FROM ({_VALIDATED_VIEW}) WHERE len(msgs) = 0"

CUSTOMER_MASTER_SQL = f"""
SELECT Customer_ID AS customer_id,
       arg_min(Name, {ROW_ID}) AS name, arg_min(Email, {ROW_ID}) AS email, arg_min(Phone, {ROW_ID}) AS phone,
       arg_min(Address, {ROW_ID}) AS address, arg_min(City, {ROW_ID}) AS city, arg_min(State, {ROW_ID}) AS state,
       arg_min(Zipcode, {ROW_ID}) AS zipcode, arg_min(Country, {ROW_ID}) AS country,
       CAST(trunc(arg_min(Age, {ROW_ID})) AS BIGINT) AS age, arg_min(Gender, {ROW_ID}) AS gender,
       arg_min(Income, {ROW_ID}) AS income, arg_min(Customer_Segment, {ROW_ID}) AS customer_segment,
       true AS is_loyalty_member, min(Date) AS customer_since, CAST(0 AS BIGINT) AS total_loyalty_points,
       CAST(0 AS BIGINT) AS bonus_points, CAST(NULL AS DATE) AS last_points_update, max(Date) AS last_purchase_date
FROM ({_GOOD}) WHERE Customer_ID IS NOT NULL GROUP BY Customer_ID
"""

PRODUCT_MASTER_SQL = f"""
SELECT printf('P%06d', row_number() OVER (ORDER BY first_row)) AS product_key,
       Product_Category AS product_category, Product_Brand AS product_brand, Product_Type AS product_type,
       products AS product_full_name, true AS is_active
FROM (SELECT Product_Category, Product_Brand, Product_Type, products, min({ROW_ID}) AS first_row
      FROM ({_GOOD}) GROUP BY ALL)
"""

_MONTH_CASE = "CASE " + " ".join(
    f"WHEN Month = '{m.capitalize()}' THEN {i}" for i, m in enumerate(_MONTHS, start=1)
) + " END"

_SALES = f"""
SELECT Transaction_ID AS transaction_id, Customer_ID AS customer_id, Date AS date,
       CAST(coalesce(year(Date), CAST(trunc(Year) AS BIGINT)) AS BIGINT) AS year,
       CAST(coalesce(month(Date), {_MONTH_CASE}) AS BIGINT) AS month, Time AS time,
       CAST(trunc(Total_Purchases) AS BIGINT) AS total_purchases, Amount AS amount, Total_Amount AS total_amount,
       Product_Category AS product_category, Product_Brand AS product_brand, Product_Type AS product_type,
       Shipping_Method AS shipping_method, Payment_Method AS payment_method, Order_Status AS order_status,
       CAST(trunc(Ratings) AS BIGINT) AS ratings, Feedback AS feedback,
       TIMESTAMP '2025-01-01 00:00:00' AS ingestion_timestamp, 'PASS' AS data_quality_flag,
       CAST(NULL AS VARCHAR) AS reject_reason
FROM (SELECT *, row_number() OVER (PARTITION BY Transaction_ID ORDER BY {ROW_ID}) AS rn FROM ({_GOOD})
      WHERE Transaction_ID IS NOT NULL) WHERE rn = 1
"""

SALES_TRANSACTIONS_SQL = _SALES

CUSTOMER_ANALYTICS_SQL = f"""
WITH s AS ({_SALES}), snap AS (SELECT max(date) AS d FROM s),
per AS (
  SELECT customer_id, max(date) AS last_day, count(DISTINCT transaction_id) AS frequency,
         CAST(coalesce(sum(CAST(total_amount AS DECIMAL(38,10))), 0) AS DOUBLE) AS monetary,
         count(DISTINCT product_type) AS product_diversity, coalesce(avg(ratings), 0.0) AS avg_rating
  FROM s WHERE customer_id IS NOT NULL GROUP BY customer_id
), r AS (
  SELECT *, coalesce(date_diff('day', last_day, (SELECT d FROM snap)),
                     date_diff('day', (SELECT min(last_day) FROM per), (SELECT d FROM snap))) AS recency
  FROM per
)
SELECT customer_id, CAST(recency AS BIGINT) AS recency, CAST(frequency AS BIGINT) AS frequency, monetary,
       CAST(1 AS BIGINT) AS rfm_score, 'Medium' AS segment, CAST(product_diversity AS BIGINT) AS product_diversity,
       avg_rating, monetary * frequency / (recency + 1) AS clv_score, (SELECT d FROM snap) AS snapshot_date
FROM r
"""

LOYALTY_LEDGER_SQL = f"""
WITH s AS (
  SELECT customer_id, transaction_id, date, CAST(floor(coalesce(total_amount, 0) / 10) AS BIGINT) AS points_earned
  FROM ({_SALES})
)
SELECT printf('L%07d', row_number() OVER (ORDER BY customer_id NULLS LAST, date NULLS LAST, transaction_id)) AS loyalty_txn_id,
       customer_id, transaction_id, points_earned, CAST(0 AS BIGINT) AS points_redeemed, CAST(0 AS BIGINT) AS bonus_points,
       CAST(sum(points_earned) OVER (PARTITION BY customer_id ORDER BY date NULLS LAST, transaction_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance_after,
       date AS event_date, 'EARN' AS event_type
FROM s
"""

FLAT_SALES_SQL = f"""
SELECT Transaction_ID, Customer_ID, Total_Amount, Product_Category, Shipping_Method, Payment_Method,
       Order_Status, Ratings, Feedback FROM ({_GOOD})
"""

FLAT_CUSTOMER_ANALYTICS_SQL = f"""
SELECT Customer_ID, CAST(sum(CAST(Total_Amount AS DECIMAL(38,10))) AS DOUBLE) AS total_spend,
       avg(Ratings) AS avg_rating, CAST(sum(CAST(Total_Purchases AS DECIMAL(38,10))) AS DOUBLE) AS total_purchases
FROM ({_GOOD}) WHERE Customer_ID IS NOT NULL GROUP BY Customer_ID
"""

CUSTOMER_HISTORY_SQL = f"""
WITH r AS (
  SELECT *, row(City, State, Country, Income, Customer_Segment) AS tracked,
         row_number() OVER w AS place, lag(row(City, State, Country, Income, Customer_Segment)) OVER w AS before
  FROM ({_GOOD}) WINDOW w AS (PARTITION BY Customer_ID ORDER BY Date, Time, {ROW_ID})
), v AS (SELECT *, sum(CASE WHEN before IS NULL OR before <> tracked THEN 1 ELSE 0 END) OVER (PARTITION BY Customer_ID ORDER BY place) AS version FROM r),
g AS (
  SELECT Customer_ID AS customer_id, CAST(version AS BIGINT) AS version, min(City) AS city, min(State) AS state, min(Country) AS country,
         min(Income) AS income, min(Customer_Segment) AS customer_segment, arg_min(Date, place) AS valid_from, count(*) AS purchases
  FROM v GROUP BY ALL
)
SELECT customer_id, version, city, state, country, income, customer_segment, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to, purchases FROM g
"""

PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH b AS (SELECT DISTINCT Customer_ID AS c, products AS p FROM ({_GOOD})),
n AS (SELECT p, count(*) AS buyers FROM b GROUP BY p),
t AS (SELECT x.p, y.p AS q, count(*) AS customers_both FROM b x JOIN b y ON x.c = y.c AND x.p <> y.p GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY customers_both DESC, q) AS position FROM t)
SELECT p AS product, position, q AS recommended_product, customers_both, customers_both / buyers AS confidence
FROM r JOIN n USING (p) WHERE position <= 10
"""

_PURCHASES = f"""
SELECT customer_id, transaction_day, amount FROM (
  SELECT DISTINCT customer_id, transaction_date, {_parse_date_sql("transaction_date")} AS transaction_day,
         CASE WHEN amount IS NULL OR isnan(amount) THEN (SELECT median(amount) FROM loyalty_input WHERE NOT isnan(amount)) ELSE amount END AS amount
  FROM loyalty_input
) WHERE customer_id IS NOT NULL AND transaction_day IS NOT NULL
"""


def _scored(measures: str, period: str) -> str:
    """Quintile scores and segment over ``measures`` (period, customer_id, recency, frequency, monetary) within each period."""
    quintiles = "[0.2, 0.4, 0.6, 0.8]"
    below = lambda edges, x: f"len(list_filter({edges}, lambda e: e < {x}))"
    return f"""
SELECT *, CASE WHEN RFM_score >= 13 THEN 'Champions' WHEN RFM_score >= 10 THEN 'Loyal Customers'
               WHEN RFM_score >= 7 THEN 'Potential Loyalists' WHEN RFM_score >= 5 THEN 'At Risk' WHEN RFM_score < 5 THEN 'Lost' END AS rfm_segment
FROM (SELECT *, R_score + F_score + M_score AS RFM_score FROM (
  SELECT {period}, customer_id, recency, frequency, monetary, CASE WHEN recency IS NOT NULL THEN 5 - {below("r_edges", "recency")} END AS R_score,
         CAST(greatest(1, ceil((row_number() OVER (PARTITION BY {period} ORDER BY frequency, customer_id) - 1) * 5.0 / greatest(1, n - 1))) AS BIGINT) AS F_score,
         1 + {below("m_edges", "monetary")} AS M_score
  FROM ({measures}) JOIN (
    SELECT {period}, count(*) AS n, quantile_cont(CAST(recency AS DOUBLE), {quintiles}) AS r_edges, quantile_cont(monetary, {quintiles}) AS m_edges
    FROM ({measures}) GROUP BY {period}) USING ({period})))
"""


RFM_MONTH_END_HISTORY_SQL = _scored(
    f"""SELECT snapshot_date, customer_id, snapshot_date - max(transaction_day) AS recency, count(*) AS frequency,
               CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS monetary
        FROM (SELECT DISTINCT last_day(transaction_day) AS snapshot_date FROM ({_PURCHASES}))
        JOIN ({_PURCHASES}) ON transaction_day <= snapshot_date GROUP BY snapshot_date, customer_id""",
    "snapshot_date",
)

_QUARTER = "CAST(date_trunc('quarter', transaction_day) AS DATE)"
_QUARTER_SEGMENTS = _scored(
    f"""SELECT period, customer_id, latest - max(transaction_day) AS recency, count(*) AS frequency,
               CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS monetary
        FROM (SELECT *, {_QUARTER} AS period, max(transaction_day) OVER (PARTITION BY {_QUARTER}) AS latest FROM ({_PURCHASES}))
        GROUP BY period, customer_id, latest""",
    "period",
)

CUSTOMER_SEGMENT_MIGRATION_SQL = f"""
WITH s AS ({_QUARTER_SEGMENTS}), q AS (SELECT DISTINCT period FROM s),
p AS (SELECT a.period AS period_start, b.period AS period_end FROM q a JOIN q b ON b.period = a.period + INTERVAL 3 MONTH),
c AS (SELECT DISTINCT period_start, period_end, customer_id FROM p JOIN s ON period IN (period_start, period_end))
SELECT period_start, coalesce(f.rfm_segment, 'Inactive') AS from_segment, coalesce(t.rfm_segment, 'Inactive') AS to_segment, count(*) AS customers
FROM c LEFT JOIN s f ON f.period = period_start AND f.customer_id = c.customer_id
       LEFT JOIN s t ON t.period = period_end AND t.customer_id = c.customer_id GROUP BY ALL
"""

WAREHOUSE_SALES_REPORT_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS sale_month, country, product_category, count(*) AS transactions,
       CAST(sum(total_purchases) AS BIGINT) AS units, CAST(sum(CAST(total_amount AS DECIMAL(38,10))) AS DOUBLE) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM ({_SALES}) JOIN (SELECT customer_id, country FROM ({CUSTOMER_MASTER_SQL})) USING (customer_id)
GROUP BY CUBE (1, 2, 3)
"""

_UNFILLED = ["Transaction_ID", "Customer_ID", "Date", "Time"]
_FILLED = ", ".join(
    c if c in _UNFILLED else f"coalesce({c}, median({c}) OVER ()) AS {c}" if c in NUMERIC_COLUMNS else f"coalesce({c}, 'Unknown') AS {c}"
    for c in SOURCE_COLUMNS
)
_LOYALTY_ROWS = f"""
SELECT min({ROW_ID}) AS {ROW_ID}, {_ALL}, round_even(Total_Amount * 0.1 * 100, 0) / 100 AS accrued_points
FROM (SELECT {ROW_ID}, {_FILLED} FROM ({_VALIDATED_VIEW})) GROUP BY {_ALL}
"""
_LOYALTY_MEASURES = """
SELECT 1 AS everyone, Customer_ID AS customer_id, (SELECT max(Date) FROM loyalty_rows) - max(Date) AS recency, count(*) AS frequency,
       CAST(sum(CAST(Total_Amount AS DECIMAL(38,10))) AS DOUBLE) AS monetary
FROM loyalty_rows WHERE Customer_ID IS NOT NULL GROUP BY Customer_ID
"""
EXPORT_LOYALTY_TRANSACTIONS_SQL = f"""
WITH loyalty_rows AS MATERIALIZED ({_LOYALTY_ROWS}),
b AS (SELECT Customer_ID AS customer, CAST(sum(CAST(accrued_points AS DECIMAL(38,10))) AS DOUBLE) AS total_point_balance FROM loyalty_rows GROUP BY ALL),
s AS ({_scored(_LOYALTY_MEASURES, "everyone")})
SELECT loyalty_rows.*, CASE WHEN loyalty_rows.Customer_ID IS NOT NULL THEN total_point_balance END AS total_point_balance,
       recency, frequency, monetary, R_score, F_score, M_score, RFM_score, rfm_segment
FROM loyalty_rows LEFT JOIN b ON customer = loyalty_rows.Customer_ID LEFT JOIN s ON s.customer_id = loyalty_rows.Customer_ID
"""

REFERENCE_SQL = {
    "warehouse_sales_report": WAREHOUSE_SALES_REPORT_SQL,
    "export_loyalty_transactions": EXPORT_LOYALTY_TRANSACTIONS_SQL,
    "customer_history": CUSTOMER_HISTORY_SQL,
    "product_recommendations": PRODUCT_RECOMMENDATIONS_SQL,
    "rfm_month_end_history": RFM_MONTH_END_HISTORY_SQL,
    "customer_segment_migration": CUSTOMER_SEGMENT_MIGRATION_SQL,
    "customer_master": CUSTOMER_MASTER_SQL,
    "product_master": PRODUCT_MASTER_SQL,
    "sales_transactions": SALES_TRANSACTIONS_SQL,
    "customer_analytics": CUSTOMER_ANALYTICS_SQL,
    "loyalty_ledger": LOYALTY_LEDGER_SQL,
    "flat_sales": FLAT_SALES_SQL,
    "flat_customer_analytics": FLAT_CUSTOMER_ANALYTICS_SQL,
    "normalize_text": NORMALIZE_TEXT_SQL,
    "flag_blank_text": FLAG_BLANK_TEXT_SQL,
    "flag_invalid_cells": FLAG_INVALID_CELLS_SQL,
    "audit_problem_rows": AUDIT_PROBLEM_ROWS_SQL,
    "quality_score": QUALITY_SCORE_SQL,
    "clean_and_quarantine": CLEAN_AND_QUARANTINE_SQL,
    "validation_metrics": VALIDATION_METRICS_SQL,
    "standardize_dates": STANDARDIZE_DATES_SQL,
    "standardize_mixed_dates": STANDARDIZE_MIXED_DATES_SQL,
    "future_dates": FUTURE_DATES_SQL,
    "order_customer_value": ORDER_CUSTOMER_VALUE_SQL,
    "normalize_null_tokens": NORMALIZE_NULL_TOKENS_SQL,
    "standardize_phones": STANDARDIZE_PHONES_SQL,
    "normalize_ids": NORMALIZE_IDS_SQL,
    "clean_numerics": CLEAN_NUMERICS_SQL,
    "standardize_times": STANDARDIZE_TIMES_SQL,
    "flag_missing": FLAG_MISSING_SQL,
    "flag_duplicates_keep_first": FLAG_DUPLICATES_KEEP_FIRST_SQL,
    "flag_duplicates_all_copies": FLAG_DUPLICATES_ALL_COPIES_SQL,
    "flag_zero_amounts": FLAG_ZERO_AMOUNTS_SQL,
    "flag_negative_values": FLAG_NEGATIVE_VALUES_SQL,
    "keep_first_per_transaction": KEEP_FIRST_PER_TRANSACTION_SQL,
    "drop_duplicate_rows": DROP_DUPLICATE_ROWS_SQL,
    "head_tail_rows": HEAD_TAIL_ROWS_SQL,
    "duplicate_summary": DUPLICATE_SUMMARY_SQL,
    "detect_export_encoding": DETECT_EXPORT_ENCODING_SQL,
    "correlations": CORRELATIONS_SQL,
}
