"""DuckDB SQL that states the result of each sales query independently; the tests compare the two."""

# The columns of an order line with their DuckDB types, in the order of the files.
_COLUMNS = {
    "ordernumber": "BIGINT",
    "quantityordered": "INTEGER",
    "priceeach": "FLOAT",
    "orderlinenumber": "INTEGER",
    "sales": "FLOAT",
    "status": "VARCHAR",
    "qtr_id": "INTEGER",
    "month_id": "INTEGER",
    "year_id": "INTEGER",
    "productline": "VARCHAR",
    "msrp": "INTEGER",
    "productcode": "VARCHAR",
    "phone": "VARCHAR",
    "city": "VARCHAR",
    "state": "VARCHAR",
    "postalcode": "INTEGER",
    "country": "VARCHAR",
    "territory": "VARCHAR",
    "contactlastname": "VARCHAR",
    "contactfirstname": "VARCHAR",
    "dealsize": "VARCHAR",
}


def _typed(position: int, sql_type: str) -> str:
    cell = f"fields[{position}]"
    if sql_type == "VARCHAR":
        return cell
    pattern = r"-?\d+(\.\d+)?" if sql_type == "FLOAT" else r"-?\d+"
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') THEN TRY_CAST({cell} AS {sql_type}) END"


_TYPED_COLUMNS = ", ".join(
    f"{_typed(position, sql_type)} AS {name}"
    for position, (name, sql_type) in enumerate(_COLUMNS.items(), 1)
)
_PARSE_ERROR_CASES = " ".join(
    f"WHEN fields[{position}] IS NOT NULL AND ({_typed(position, sql_type)}) IS NULL THEN '{name}'"
    for position, (name, sql_type) in enumerate(_COLUMNS.items(), 1)
    if sql_type != "VARCHAR" and name != "postalcode"
)
_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_VALIDATED_LINES_CTES = f"""
    split AS (
        SELECT *, [
            nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] AS fields
        FROM sales_csv_lines WHERE line_no > 1),
    typed AS (SELECT *, {_TYPED_COLUMNS}, CASE {_PARSE_ERROR_CASES} END AS unreadable FROM split),
    checked AS (
        SELECT *, CASE
            WHEN line_text = '' THEN 'empty'
            WHEN NOT regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN 'bad_quotes'
            WHEN len(fields) <> 21 THEN 'field_count'
            WHEN unreadable IS NOT NULL THEN 'bad_number'
            ELSE 'ok' END AS verdict
        FROM typed)"""
_TOTAL_SALES = "sum(sales::DOUBLE) AS total_sales"
_TOTAL_QUANTITY = "sum(quantityordered)::BIGINT AS total_quantity"

SALES_BY_YEAR = f"SELECT year_id, {_TOTAL_SALES} FROM sales_orders GROUP BY ALL"

SALES_BY_QUARTER = (
    f"SELECT year_id, qtr_id, {_TOTAL_SALES} FROM sales_orders GROUP BY ALL"
)

SALES_BY_CITY_QUARTER = (
    f"SELECT city, qtr_id, {_TOTAL_SALES} FROM sales_orders GROUP BY ALL"
)

SALES_BY_CITY_YEAR_QUARTER = (
    f"SELECT city, year_id, qtr_id, {_TOTAL_SALES} FROM sales_orders GROUP BY ALL"
)

TOP_PRODUCT_BY_QUANTITY = f"""
    SELECT productcode, {_TOTAL_QUANTITY} FROM sales_orders GROUP BY ALL
    ORDER BY total_quantity DESC NULLS LAST, productcode NULLS FIRST LIMIT 1"""

TOP_PRODUCT_BY_ORDERS = """
    SELECT productcode, count(DISTINCT ordernumber) AS order_count
    FROM sales_orders WHERE productcode IS NOT NULL AND ordernumber IS NOT NULL
    GROUP BY ALL ORDER BY order_count DESC, productcode LIMIT 1"""

WEAKEST_QUARTER = f"""
    SELECT qtr_id, {_TOTAL_SALES} FROM sales_orders GROUP BY ALL
    ORDER BY total_sales NULLS FIRST, qtr_id NULLS FIRST LIMIT 1"""

WEAKEST_YEAR_QUARTER = f"""
    SELECT year_id, qtr_id, {_TOTAL_SALES}
    FROM sales_orders WHERE year_id IS NOT NULL AND qtr_id IS NOT NULL AND sales IS NOT NULL
    GROUP BY ALL ORDER BY total_sales, year_id, qtr_id LIMIT 1"""

COUNTRY_SALES_EXTREMES = f"""
    WITH countries AS (SELECT country, {_TOTAL_SALES} FROM sales_orders GROUP BY ALL)
    (SELECT 'max' AS extreme, * FROM countries ORDER BY total_sales DESC NULLS LAST, country NULLS FIRST LIMIT 1)
    UNION ALL
    (SELECT 'min', * FROM countries ORDER BY total_sales NULLS FIRST, country NULLS FIRST LIMIT 1)"""

BEST_MONTH_PER_YEAR = f"""
    SELECT year_id, month_id, {_TOTAL_QUANTITY} FROM sales_orders GROUP BY year_id, month_id
    QUALIFY total_quantity IS NOT DISTINCT FROM max(total_quantity) OVER (PARTITION BY year_id)"""

SALES_GEOGRAPHY_ROLLUP = f"""
    SELECT (3 - grouping(territory) - grouping(country) - grouping(city))::INTEGER AS depth,
        territory, country, city, count(*) AS line_count, count(DISTINCT ordernumber) AS order_count, {_TOTAL_SALES}
    FROM sales_orders GROUP BY ROLLUP (territory, country, city) HAVING count(*) > 0"""

PRODUCT_LINE_GROWTH = f"""
    WITH months AS (
        SELECT productline, year_id, month_id, {_TOTAL_SALES} FROM sales_orders
        WHERE year_id IS NOT NULL AND month_id IS NOT NULL AND sales IS NOT NULL GROUP BY ALL)
    SELECT m.*,
        sum(m.total_sales) OVER (PARTITION BY m.productline, m.year_id ORDER BY m.month_id) AS year_to_date,
        m.total_sales / nullif(p.total_sales, 0) AS prior_year_ratio
    FROM months m LEFT JOIN months p
        ON p.productline IS NOT DISTINCT FROM m.productline AND p.year_id = m.year_id - 1 AND p.month_id = m.month_id"""

PRODUCT_REVENUE_CLASSES = f"""
    WITH products AS (
        SELECT productcode, {_TOTAL_SALES} FROM sales_orders WHERE productcode IS NOT NULL
        GROUP BY ALL HAVING total_sales > 0),
    ranked AS (
        SELECT *, row_number() OVER best_first AS place,
            sum(total_sales) OVER best_first / sum(total_sales) OVER () AS cumulative_share
        FROM products WINDOW best_first AS (ORDER BY total_sales DESC, productcode))
    SELECT *, CASE
        WHEN lag(cumulative_share, 1, 0) OVER (ORDER BY place) < 0.8 THEN 'A'
        WHEN lag(cumulative_share, 1, 0) OVER (ORDER BY place) < 0.95 THEN 'B'
        ELSE 'C' END AS revenue_class
    FROM ranked"""

SALES_CSV_TO_ORC = f"""
    SELECT {_TYPED_COLUMNS}
    FROM (SELECT string_split(line_text, ',') AS fields FROM sales_csv_lines WHERE line_no > 1)"""

SALES_REPORT = f"""
    WITH sales_orders AS ({SALES_CSV_TO_ORC})
    SELECT 'year' AS question, year_id, NULL::INTEGER AS qtr_id, NULL::INTEGER AS month_id, NULL::VARCHAR AS label,
        total_sales AS total FROM ({SALES_BY_YEAR})
    UNION ALL SELECT 'quarter', year_id, qtr_id, NULL, NULL, total_sales FROM ({SALES_BY_QUARTER})
    UNION ALL SELECT 'city_quarter', NULL, qtr_id, NULL, city, total_sales FROM ({SALES_BY_CITY_QUARTER})
    UNION ALL SELECT 'min_quarter', NULL, qtr_id, NULL, NULL, total_sales FROM ({WEAKEST_QUARTER})
    UNION ALL SELECT extreme || '_country', NULL, NULL, NULL, country, total_sales FROM ({COUNTRY_SALES_EXTREMES})
    UNION ALL SELECT 'top_product', NULL, NULL, NULL, productcode, total_quantity FROM ({TOP_PRODUCT_BY_QUANTITY})
    UNION ALL SELECT 'best_month', year_id, NULL, month_id, NULL, total_quantity FROM ({BEST_MONTH_PER_YEAR})"""

SALES_CSV_VALIDATION = f"""
    WITH {_VALIDATED_LINES_CTES}
    SELECT file_name, line_no, verdict, CASE WHEN verdict = 'bad_number' THEN unreadable END AS bad_column
    FROM checked"""

SALES_CORRECTIONS_MERGE = f"""
    WITH {_VALIDATED_LINES_CTES},
    winners AS (
        SELECT {", ".join(_COLUMNS)}, file_name AS source_file FROM checked
        WHERE verdict = 'ok' AND ordernumber IS NOT NULL AND orderlinenumber IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ordernumber, orderlinenumber ORDER BY file_name DESC, line_no DESC) = 1)
    SELECT * FROM winners
    UNION ALL
    SELECT *, NULL FROM sales_orders ANTI JOIN winners USING (ordernumber, orderlinenumber)"""

SALES_MONTHLY_RESTATEMENTS = f"""
    WITH {_VALIDATED_LINES_CTES},
    winners AS (
        SELECT ordernumber, orderlinenumber, year_id, month_id, sales, file_name FROM checked
        WHERE verdict = 'ok' AND ordernumber IS NOT NULL AND orderlinenumber IS NOT NULL
        QUALIFY line_no = max(line_no) OVER (PARTITION BY ordernumber, orderlinenumber, file_name)),
    versions AS (
        SELECT ordernumber, orderlinenumber, year_id, month_id, sales, NULL AS added_by FROM sales_orders
        UNION ALL SELECT * FROM winners),
    lives AS (
        SELECT *, (
            SELECT min(file_name) FROM winners w
            WHERE w.ordernumber = v.ordernumber AND w.orderlinenumber = v.orderlinenumber
                AND coalesce(file_name > added_by, true)) AS removed_by
        FROM versions v),
    touched AS (SELECT DISTINCT unnest([added_by, removed_by]) AS file_name, year_id, month_id FROM lives),
    states AS (
        SELECT *, coalesce(added_by <= file_name, true) AND coalesce(removed_by > file_name, true) AS present
        FROM touched t JOIN lives l
            ON t.year_id IS NOT DISTINCT FROM l.year_id AND t.month_id IS NOT DISTINCT FROM l.month_id)
    SELECT file_name, year_id, month_id, count(*) FILTER (added_by = file_name) AS rows_added,
        count(*) FILTER (removed_by = file_name) AS rows_removed, count(*) FILTER (present) AS line_count,
        coalesce(sum(sales::DOUBLE) FILTER (present), 0) AS total_sales
    FROM states WHERE file_name IS NOT NULL GROUP BY ALL"""

BUYER_COHORT_RETENTION = f"""
    WITH bought AS (
        SELECT *, min([year_id, month_id]) OVER (PARTITION BY phone) AS cohort FROM sales_orders
        WHERE phone IS NOT NULL AND year_id IS NOT NULL AND month_id BETWEEN 1 AND 12),
    sizes AS (SELECT cohort, count(DISTINCT phone) AS cohort_buyers FROM bought GROUP BY ALL)
    SELECT cohort[1] AS cohort_year, cohort[2] AS cohort_month,
        12 * (year_id::BIGINT - cohort[1]) + month_id - cohort[2] AS months_since, cohort_buyers,
        count(DISTINCT phone) AS active_buyers, active_buyers / cohort_buyers AS retention, {_TOTAL_SALES}
    FROM bought JOIN sizes USING (cohort) GROUP BY cohort, year_id, month_id, cohort_buyers"""
