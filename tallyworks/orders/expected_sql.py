"""Independent DuckDB reference queries that the tests compare with the result of each order query."""

from tallyworks.operators.expected_sql import is_strict_json

_LINE_COLUMNS = (
    "order_number, order_date, item_name, quantity, product_price, total_products"
)

_RECORDS_CTES = rf"""
    versions AS (
        SELECT schema_version, schema_text,
            coalesce((schema_text ->> 'additionalProperties')::BOOLEAN, true) AS is_open,
            schema_version = max(schema_version) OVER () AS is_latest
        FROM schema_registry WHERE subject = 'takeaway-value'),
    properties AS (
        SELECT schema_version, key AS name, value ->> 'type' AS wanted
        FROM versions, json_each(schema_text, '$.properties')),
    payloads AS (
        SELECT *, msg_value[1:1] = '\x00'::BLOB AS framed,
            try(decode(CASE WHEN framed THEN msg_value[6:] ELSE msg_value END)) AS payload
        FROM order_topic),
    parsed AS MATERIALIZED (SELECT *, CASE WHEN {is_strict_json("payload")} THEN payload END AS document FROM payloads),
    members AS (
        SELECT partition_id, msg_offset, key AS name, value ->> '$' AS content,
            CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE 'other' END AS found
        FROM parsed, json_each(document) WHERE json_type(document) = 'OBJECT'
        QUALIFY row_number() OVER (PARTITION BY partition_id, msg_offset, key ORDER BY id DESC) = 1),
    held AS (
        SELECT partition_id, msg_offset, schema_version, is_latest,
            CASE WHEN bool_or(wanted IS NULL AND NOT is_open) THEN 'unknown_member'
                WHEN bool_or(wanted <> found) THEN 'wrong_type' END AS fault,
            (any_value(content) FILTER (name = 'Order Number' AND wanted = found))::DOUBLE AS order_number,
            any_value(content) FILTER (name = 'Order Date' AND wanted = found) AS order_date,
            any_value(content) FILTER (name = 'Item Name' AND wanted = found) AS item_name,
            (any_value(content) FILTER (name = 'Quantity' AND wanted = found))::DOUBLE AS quantity,
            (any_value(content) FILTER (name = 'Product Price' AND wanted = found))::DOUBLE AS product_price,
            (any_value(content) FILTER (name = 'Total products' AND wanted = found))::DOUBLE AS total_products
        FROM (SELECT * FROM members, versions) LEFT JOIN properties USING (schema_version, name) GROUP BY ALL),
    records AS (
        SELECT *, CASE
            WHEN msg_value IS NULL THEN 'tombstone'
            WHEN octet_length(msg_value) < 6 OR NOT framed THEN 'bad_frame'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            ELSE coalesce(fault, 'valid') END AS outcome
        FROM parsed LEFT JOIN (SELECT * FROM held WHERE is_latest) USING (partition_id, msg_offset)),
    lines AS (
        SELECT *, CASE WHEN regexp_full_match(order_date, '\d\d/\d\d/\d\d\d\d ([01]\d|2[0-3]):[0-5]\d')
            AND order_date[7:10] <> '0000' THEN try_strptime(order_date, '%d/%m/%Y %H:%M') END AS order_time
        FROM records WHERE outcome = 'valid'),
    messages AS (
        SELECT * FROM lines QUALIFY msg_key IS NULL OR row_number() OVER (PARTITION BY msg_key, msg_value) = 1)"""

_BASKETS_CTES = """
    contents AS (
        SELECT DISTINCT order_number, item_name FROM takeaway_orders
        WHERE order_number IS NOT NULL AND item_name IS NOT NULL)"""

_LATENESS_SQL = f"""
    WITH {_RECORDS_CTES}
    SELECT *, coalesce(
        max(order_time) OVER (ORDER BY msg_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
            <= order_time + INTERVAL 2 HOUR, true) AS in_time
    FROM lines WHERE order_time <= msg_time + INTERVAL 2 HOUR"""


def validated_records_ctes() -> str:
    """Return CTEs that parse the topic and validate its ``records`` against the registered schemas."""
    return _RECORDS_CTES


def records_past_cutoff_sql() -> str:
    """Return SQL selecting the partition and offset of records that are more than two hours late."""
    return f"SELECT partition_id, msg_offset FROM ({_LATENESS_SQL}) WHERE NOT in_time"


ORDERS_CONSUME = f"WITH {_RECORDS_CTES} SELECT partition_id, msg_offset, try(decode(msg_key)) AS msg_key, {_LINE_COLUMNS} FROM lines"

ORDERS_TOPIC_TO_CSV = f"WITH {_RECORDS_CTES} SELECT {_LINE_COLUMNS} FROM lines"

ORDERS_END_TO_END = r"""
    SELECT order_number::DOUBLE AS order_number, order_date, item_name, TRY_CAST(quantity AS DOUBLE) AS quantity,
        TRY_CAST(product_price AS DOUBLE) AS product_price, total_products::DOUBLE AS total_products
    FROM takeaway_orders t
    WHERE regexp_full_match(coalesce(t.quantity, '0'), '-?\d+(\.\d+)?')
        AND regexp_full_match(coalesce(t.product_price, '0'), '-?\d+(\.\d+)?')"""

ORDERS_SEPARATE_GROUPS = f"""
    WITH {_RECORDS_CTES}
    SELECT unnest(['group1', 'group2']) AS group_id, count(*) FILTER (outcome = 'valid') AS consumed,
        count(*) FILTER (outcome = 'tombstone') AS tombstones,
        count(*) FILTER (outcome NOT IN ('valid', 'tombstone')) AS rejected
    FROM records"""

ORDERS_SHARED_GROUP = f"""
    WITH {_RECORDS_CTES}
    SELECT partition_id, count(*) AS records, count(*) FILTER (outcome = 'valid') AS consumed,
        max(msg_offset) + 1 AS next_offset
    FROM records GROUP BY ALL"""

ORDERS_REJECTS = f"""
    WITH {_RECORDS_CTES}
    SELECT partition_id, msg_offset, outcome AS reason, octet_length(msg_value)::INTEGER AS value_bytes
    FROM records WHERE outcome NOT IN ('valid', 'tombstone')"""

ORDERS_DECODE_LENIENT = f"""
    WITH {_RECORDS_CTES}
    SELECT partition_id, msg_offset, framed, {_LINE_COLUMNS} FROM records WHERE json_type(document) = 'OBJECT'"""

ORDERS_SCHEMA_COMPATIBILITY = f"""
    WITH {_RECORDS_CTES},
    objects AS (SELECT partition_id, msg_offset FROM parsed WHERE framed AND json_type(document) = 'OBJECT')
    SELECT schema_version, (SELECT count(*) FROM objects) - count(fault) AS accepted,
        count(*) FILTER (fault = 'unknown_member') AS unknown_member,
        count(*) FILTER (fault = 'wrong_type') AS wrong_type
    FROM versions LEFT JOIN (SELECT * FROM held NATURAL JOIN objects) USING (schema_version) GROUP BY schema_version"""

ORDERS_RECONCILE = f"""
    WITH {_RECORDS_CTES}
    SELECT f.order_number, file_lines, coalesce(sent, 0) AS topic_lines,
        CASE WHEN sent IS NULL THEN 'unpublished' WHEN sent < file_lines THEN 'partial'
            WHEN sent = file_lines THEN 'complete' ELSE 'surplus' END AS status
    FROM (SELECT order_number, count(*) AS file_lines FROM takeaway_orders GROUP BY ALL) f
    LEFT JOIN (SELECT order_number, count(*) AS sent FROM messages GROUP BY ALL) t ON f.order_number = t.order_number
    WHERE f.order_number IS NOT NULL"""

ORDERS_LATE_RECORDS = f"""
    WITH {_RECORDS_CTES}
    SELECT partition_id, msg_offset, order_time,
        epoch(max(order_time) OVER (ORDER BY msg_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) - order_time)::BIGINT
            AS seconds_behind
    FROM lines WHERE order_time IS NOT NULL QUALIFY seconds_behind > 600"""

STREAM_DROP_REDELIVERIES = f"WITH {_RECORDS_CTES} SELECT try(decode(msg_key)) AS msg_key, {_LINE_COLUMNS} FROM messages"

STREAM_HOURLY_REVENUE = f"""
    WITH {_RECORDS_CTES}
    SELECT date_trunc('hour', order_time) AS hour_start, count(*) AS line_count, coalesce(sum(quantity), 0) AS units,
        coalesce(sum(quantity * product_price), 0) AS revenue
    FROM lines WHERE order_time IS NOT NULL GROUP BY ALL"""

STREAM_REVENUE_WITH_CUTOFF = f"""
    SELECT date_trunc('hour', order_time) AS hour_start, count(*) AS line_count, coalesce(sum(quantity), 0) AS units,
        coalesce(sum(quantity * product_price), 0) AS revenue
    FROM ({_LATENESS_SQL}) WHERE in_time GROUP BY hour_start
    QUALIFY hour_start + INTERVAL 3 HOUR <= max(max(order_time)) OVER ()"""

STREAM_TRENDING_DISHES = f"""
    WITH {_RECORDS_CTES},
    windows AS (
        SELECT time_bucket(INTERVAL 6 HOUR, order_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start, *
        FROM lines WHERE order_time IS NOT NULL AND item_name IS NOT NULL AND quantity IS NOT NULL)
    SELECT window_start, item_name, sum(quantity) AS units,
        rank() OVER (PARTITION BY window_start ORDER BY sum(quantity) DESC)::INTEGER AS place
    FROM windows GROUP BY window_start, item_name QUALIFY place <= 3"""

STREAM_DISH_TOTALS_UPSERT = f"""
    WITH {_RECORDS_CTES}
    SELECT item_name, count(*) AS line_count, coalesce(sum(quantity), 0) AS units, max(msg_time) AS last_seen,
        last(product_price ORDER BY msg_time, partition_id, msg_offset) FILTER (product_price IS NOT NULL)
            AS latest_price
    FROM lines WHERE item_name IS NOT NULL GROUP BY ALL"""

STREAM_ORDER_ASSEMBLY = f"""
    WITH {_RECORDS_CTES}
    SELECT order_number::BIGINT AS order_number, count(*) AS lines_seen, max(total_products) AS lines_expected,
        coalesce(sum(quantity * product_price), 0) AS amount,
        CASE WHEN lines_seen < lines_expected THEN 'open' WHEN lines_seen = lines_expected THEN 'complete'
            WHEN lines_seen > lines_expected THEN 'overfull' ELSE 'unknown' END AS status
    FROM messages WHERE order_number = floor(order_number) AND abs(order_number) < 2 ** 53 GROUP BY 1"""

DISH_PAIR_RULES = f"""
    WITH {_BASKETS_CTES},
    counted AS (SELECT *, count(*) OVER (PARTITION BY item_name) AS holders FROM contents)
    SELECT a.item_name, b.item_name AS other_item, count(*) AS baskets, count(*) / a.holders AS confidence,
        count(*) / a.holders / (b.holders / (SELECT count(DISTINCT order_number) FROM contents)) AS lift
    FROM counted a JOIN counted b ON a.order_number = b.order_number AND a.item_name <> b.item_name
    GROUP BY a.item_name, b.item_name, a.holders, b.holders HAVING count(*) >= 5"""
