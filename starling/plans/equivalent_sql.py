"""SQL statements (DuckDB dialect) that state what some queries return, over the raw
feeds registered as views under their own names. Tests run them next to the Spark
jobs and compare results; they are written independently of the DataFrame code.

Surrogate keys follow the library's rule for a first load: rank by natural key.
"""

from __future__ import annotations

# Accepted time layouts as (exact shape, strptime format), tried in this order.
_TIME_LAYOUTS = [
    ("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
    ("[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y/%m/%d %H:%M:%S"),
    ("[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%d/%m/%Y %H:%M:%S"),
    ("[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%d-%m-%Y %H:%M:%S"),
    ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    ("[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d"),
    ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y"),
    ("[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"),
]
# The same layouts in the names reports use for them.
_LAYOUT_NAMES = ["yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd HH:mm:ss", "dd/MM/yyyy HH:mm:ss",
                 "dd-MM-yyyy HH:mm:ss", "yyyy-MM-dd", "yyyy/MM/dd", "dd/MM/yyyy", "dd-MM-yyyy"]


def time_sql(col: str) -> str:
    whens = " ".join(f"WHEN regexp_full_match({col}, '{shape}') THEN try_strptime({col}, '{fmt}')"
                     for shape, fmt in _TIME_LAYOUTS)
    return f"(CASE {whens} END)"


def time_outcome_sql(col: str) -> str:
    whens = " ".join(
        f"WHEN regexp_full_match({col}, '{shape}') AND try_strptime({col}, '{fmt}') IS NOT NULL THEN '{name}'"
        for (shape, fmt), name in zip(_TIME_LAYOUTS, _LAYOUT_NAMES))
    return f"(CASE WHEN {col} IS NULL THEN 'null_input' {whens} ELSE 'unparsed' END)"


def money_sql(col: str) -> str:
    return f"TRY_CAST(replace({col}, ',', '.') AS DECIMAL(18,2))"


def _txt(c: str) -> str:
    return f"coalesce({c}, '')"


def _dec(c: str, zero: str = "0.00") -> str:
    return f"coalesce(CAST({c} AS VARCHAR), '{zero}')"


def _ts(c: str) -> str:
    return f"coalesce(strftime({c}, '%Y-%m-%d %H:%M:%S'), '')"


def _hash(*parts: str) -> str:
    return f"sha256(concat_ws('||', {', '.join(parts)}))"


AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"
OPEN_END = "TIMESTAMP '9999-12-31 00:00:00'"


def _orders_stage(cutoff: str | None, where: str = "TRUE") -> str:
    window = f"AND t >= {cutoff}" if cutoff else ""
    return f"""
    SELECT order_id, customer_id, CAST(t AS DATE) AS order_date, order_status, total_amount,
           {_hash(_txt('customer_id'), "coalesce(strftime(CAST(t AS DATE), '%Y-%m-%d'), '')",
                  _txt('order_status'), _dec('total_amount'))} AS row_hash
    FROM (
      SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY t DESC NULLS LAST,
                customer_id DESC NULLS LAST, order_status DESC NULLS LAST,
                total_amount DESC NULLS LAST) AS rn
      FROM (SELECT order_id, customer_id, {time_sql('order_date')} AS t,
                   trim(upper(order_status)) AS order_status, {money_sql('total_amount')} AS total_amount
            FROM raw_orders WHERE order_id IS NOT NULL AND ({where}))
      WHERE t IS NOT NULL {window}
    ) WHERE rn = 1"""


def _items_stage(cutoff: str | None, where: str = "TRUE") -> str:
    window = f"AND updated_at >= {cutoff}" if cutoff else ""
    return f"""
    SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_amount, updated_at,
           {_hash(_dec('quantity'), _dec('unit_price'), _dec('discount_amount'), _ts('updated_at'))} AS row_hash
    FROM (
      SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY updated_at DESC NULLS LAST,
                order_item_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
                discount_amount DESC NULLS LAST) AS rn
      FROM (SELECT order_item_id, order_id, product_id, {money_sql('quantity')} AS quantity,
                   {money_sql('unit_price')} AS unit_price,
                   {money_sql("coalesce(discount_amount, '0')")} AS discount_amount,
                   {time_sql('updated_at')} AS updated_at
            FROM raw_order_items
            WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND ({where}))
      WHERE updated_at IS NOT NULL {window}
    ) WHERE rn = 1"""


def _products_stage(where: str = "TRUE") -> str:
    return f"""
    SELECT product_id, product_name, category, subcategory, brand, cost_price, list_price, is_active,
           last_update,
           {_hash(_txt('product_name'), _txt('category'), _txt('subcategory'), _txt('brand'),
                  _dec('cost_price'), _dec('list_price'), _txt('is_active'), _ts('last_update'))} AS row_hash
    FROM (
      SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY last_update DESC NULLS LAST,
                product_name DESC NULLS LAST, category DESC NULLS LAST, subcategory DESC NULLS LAST,
                brand DESC NULLS LAST, cost_price DESC NULLS LAST, list_price DESC NULLS LAST,
                is_active DESC NULLS LAST) AS rn
      FROM (SELECT product_id, product_name, category, subcategory, brand,
                   {money_sql('cost_price')} AS cost_price, {money_sql('list_price')} AS list_price,
                   upper(is_active) AS is_active, {time_sql('last_update')} AS last_update
            FROM raw_products WHERE product_id IS NOT NULL AND ({where}))
    ) WHERE rn = 1"""


def _customers_stage(as_of: str, cutoff: str, where: str = "TRUE") -> str:
    return f"""
    SELECT customer_id, customer_name, email, city, state, coalesce(t, {as_of}) AS start_at,
           {_hash(_txt('customer_name'), _txt('email'), _txt('city'), _txt('state'))} AS row_hash
    FROM (
      SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY t DESC NULLS LAST,
                customer_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST,
                state DESC NULLS LAST) AS rn
      FROM (SELECT customer_id, customer_name, lower(email) AS email, city, trim(upper(state)) AS state,
                   {time_sql('last_update_date')} AS t
            FROM raw_customers WHERE customer_id IS NOT NULL AND ({where}))
      WHERE coalesce(t, {as_of}) >= {cutoff}
    ) WHERE rn = 1"""


DAILY_REVENUE_FULL_HISTORY_SQL = f"""
WITH o AS ({_orders_stage(None)}), i AS ({_items_stage(None)})
SELECT o.order_date AS data,
       CAST(sum(CAST(i.quantity * i.unit_price - coalesce(i.discount_amount, 0) AS DECIMAL(18,2)))
            AS DECIMAL(28,2)) AS receita_liquida,
       CAST(sum(i.quantity) AS DECIMAL(28,2)) AS itens
FROM i JOIN o ON i.order_id = o.order_id
GROUP BY o.order_date"""

ORDERS_CLEAN_SQL = _orders_stage("TIMESTAMP '2025-11-02 00:00:00'")
ORDER_ITEMS_CLEAN_SQL = _items_stage("TIMESTAMP '2025-11-02 00:00:00'")
PRODUCTS_CLEAN_SQL = _products_stage()

DIM_CUSTOMER_SCD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_sk, customer_id,
       customer_name, email, city, state, start_at AS effective_start, {OPEN_END} AS effective_end,
       TRUE AS is_current, row_hash
FROM ({_customers_stage(AS_OF, "TIMESTAMP '2025-10-03 00:00:00'")})"""

DIM_PRODUTO_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_sk, product_id AS nk_product_id,
       product_name, category, subcategory, brand, cost_price, list_price, is_active, last_update, row_hash
FROM ({PRODUCTS_CLEAN_SQL})"""

# Portuguese month and weekday names of the calendar (January.., Monday..).
_MONTHS = "['janeiro','fevereiro','março','abril','maio','junho','julho','agosto','setembro','outubro','novembro','dezembro']"
_DAYS = "['segunda','terça','quarta','quinta','sexta','sábado','domingo']"

DIM_TEMPO_SQL = f"""
WITH b AS (SELECT coalesce(min(order_date), DATE '2019-01-01') AS lo,
                  coalesce(max(order_date), DATE '2030-12-31') AS hi FROM ({ORDERS_CLEAN_SQL})),
d AS (SELECT CAST(g AS DATE) AS data FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP),
      INTERVAL 1 DAY) AS s(g))
SELECT CAST(strftime(data, '%Y%m%d') AS INTEGER) AS tempo_sk, CAST(strftime(data, '%Y%m%d') AS INTEGER) AS date_id,
       data, CAST(year(data) AS INTEGER) AS ano, CAST(quarter(data) AS INTEGER) AS trimestre,
       CAST(month(data) AS INTEGER) AS mes, CAST(day(data) AS INTEGER) AS dia,
       CAST(isodow(data) AS INTEGER) AS dia_semana,
       {_MONTHS}[month(data)] AS nome_mes, {_DAYS}[isodow(data)] AS nome_dia
FROM d"""


def _two_runs(run1: str, run2: str, keys: list[str], columns: list[str]) -> str:
    on = " AND ".join(f"r1.{k} = r2.{k}" for k in keys)
    take2 = "r2.row_hash IS NOT NULL AND (r1.row_hash IS NULL OR r1.row_hash <> r2.row_hash)"
    cols = ", ".join(f"CASE WHEN {take2} THEN r2.{c} ELSE r1.{c} END AS {c}" for c in columns)
    return f"SELECT {cols} FROM ({run1}) r1 FULL OUTER JOIN ({run2}) r2 ON {on}"


_ORDER_COLS = ["order_id", "customer_id", "order_date", "order_status", "total_amount", "row_hash"]
_ITEM_COLS = ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_amount",
              "updated_at", "row_hash"]
_PRODUCT_COLS = ["product_id", "product_name", "category", "subcategory", "brand", "cost_price",
                 "list_price", "is_active", "last_update", "row_hash"]

ORDERS_CLEAN_TWO_RUNS_SQL = _two_runs(
    _orders_stage("TIMESTAMP '2025-10-02 00:00:00'",
                  f"{time_sql('order_date')} < TIMESTAMP '2025-12-01 00:00:00'"),
    ORDERS_CLEAN_SQL, ["order_id"], _ORDER_COLS)
ORDER_ITEMS_CLEAN_TWO_RUNS_SQL = _two_runs(
    _items_stage("TIMESTAMP '2025-10-02 00:00:00'",
                 f"{time_sql('updated_at')} < TIMESTAMP '2025-12-01 00:00:00'"),
    ORDER_ITEMS_CLEAN_SQL, ["order_id", "product_id"], _ITEM_COLS)
PRODUCTS_CLEAN_TWO_RUNS_SQL = _two_runs(
    _products_stage(f"{time_sql('last_update')} < TIMESTAMP '2025-09-01 00:00:00'"),
    PRODUCTS_CLEAN_SQL, ["product_id"], _PRODUCT_COLS)

ORDERS_WITHOUT_LINES_SQL = f"""
SELECT o.order_id, o.order_date, o.order_status, o.total_amount FROM ({ORDERS_CLEAN_SQL}) o
WHERE NOT EXISTS (SELECT 1 FROM ({ORDER_ITEMS_CLEAN_SQL}) i WHERE i.order_id = o.order_id)"""

ORDER_STATUS_MIX_BY_MONTH_SQL = f"""
SELECT month, order_status, orders, orders / sum(orders) OVER (PARTITION BY month) AS share
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, order_status, count(*) AS orders
      FROM ({_orders_stage(None)}) GROUP BY 1, 2)"""

RAW_ROW_COUNTS_SQL = """
SELECT 'raw_products' AS table_name, count(*) AS row_count FROM raw_products
UNION ALL SELECT 'raw_customers', count(*) FROM raw_customers
UNION ALL SELECT 'raw_orders', count(*) FROM raw_orders
UNION ALL SELECT 'raw_order_items', count(*) FROM raw_order_items"""

ORDER_STATUS_TOP10_SQL = """
SELECT order_status, count(*) AS n FROM raw_orders GROUP BY order_status
ORDER BY n DESC, order_status ASC NULLS FIRST LIMIT 10"""

DUPLICATE_ORDER_IDS_TOP5_SQL = """
SELECT order_id, count(*) AS n FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id
HAVING count(*) > 1 ORDER BY n DESC, order_id LIMIT 5"""

DUPLICATE_ITEM_PAIRS_TOP5_SQL = """
SELECT order_id, product_id, count(*) AS n FROM raw_order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id, product_id
HAVING count(*) > 1 ORDER BY n DESC, order_id, product_id LIMIT 5"""

_FEED_KEYS = {"raw_products": "product_id", "raw_customers": "customer_id", "raw_orders": "order_id",
              "raw_order_items": "order_item_id"}

DUPLICATE_KEYS_REPORT_SQL = " UNION ALL ".join(
    f"(SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS n, count(DISTINCT t_row) AS distinct_rows "
    f"FROM (SELECT {k}, {t} AS t_row FROM {t}) WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)"
    for t, k in _FEED_KEYS.items())

STATE_VALUE_COUNTS_SQL = """
SELECT state AS raw_state, trim(upper(state)) AS normalised_state, count(*) AS n
FROM raw_customers GROUP BY state"""

REFERENTIAL_ORPHANS_SQL = """
SELECT 'orders.customer_id' AS check_name, customer_id AS missing_value, count(*) AS n FROM raw_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'order_items.order_id', order_id, count(*) FROM raw_order_items
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
GROUP BY order_id
UNION ALL
SELECT 'order_items.product_id', product_id, count(*) FROM raw_order_items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL)
GROUP BY product_id"""

_TIME_COLUMNS = [("raw_products", "last_update"), ("raw_customers", "last_update_date"),
                 ("raw_orders", "order_date"), ("raw_order_items", "updated_at")]
_MONEY_COLUMNS = [("raw_products", "cost_price"), ("raw_products", "list_price"),
                  ("raw_orders", "total_amount"), ("raw_order_items", "quantity"),
                  ("raw_order_items", "unit_price"), ("raw_order_items", "discount_amount")]

TIMESTAMP_PARSE_AUDIT_SQL = " UNION ALL ".join(
    f"(SELECT '{t}.{c}' AS column_name, {time_outcome_sql(c)} AS outcome, count(*) AS n FROM {t} GROUP BY 2)"
    for t, c in _TIME_COLUMNS)


def _money_outcome(c: str) -> str:
    return (f"(CASE WHEN {c} IS NULL THEN 'null_input' "
            f"WHEN TRY_CAST({c} AS DECIMAL(18,2)) IS NOT NULL THEN 'plain' "
            f"WHEN {money_sql(c)} IS NOT NULL THEN 'comma' ELSE 'unreadable' END)")


DECIMAL_PARSE_AUDIT_SQL = " UNION ALL ".join(
    f"(SELECT '{t}.{c}' AS column_name, {_money_outcome(c)} AS outcome, count(*) AS n, "
    f"max({money_sql(c)}) AS max_value FROM {t} GROUP BY 2)"
    for t, c in _MONEY_COLUMNS)

LATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"""(SELECT '{t}' AS table_name,
          CASE WHEN {time_sql(c)} IS NULL THEN 'no_time'
               WHEN {time_sql(c)} < TIMESTAMP '{cut}' THEN 'too_old'
               WHEN {time_sql(c)} > {AS_OF} THEN 'future' ELSE 'in_window' END AS outcome,
          count(*) AS n FROM {t} WHERE {keys} GROUP BY 2)"""
    for t, c, cut, keys in [
        ("raw_orders", "order_date", "2025-11-02 00:00:00", "order_id IS NOT NULL"),
        ("raw_order_items", "updated_at", "2025-11-02 00:00:00", "order_id IS NOT NULL AND product_id IS NOT NULL"),
        ("raw_customers", "last_update_date", "2025-10-03 00:00:00", "customer_id IS NOT NULL")])

_FIRST_COLUMN = {"raw_products": "product_id", "raw_customers": "customer_id", "raw_orders": "order_id",
                 "raw_order_items": "order_item_id"}


_KEY_COLUMNS = [("raw_products", "product_id"), ("raw_customers", "customer_id"), ("raw_orders", "order_id"),
                ("raw_order_items", "order_id"), ("raw_order_items", "product_id")]


def _quarantine_parts() -> list[str]:
    parts = []
    for t, c in _KEY_COLUMNS:
        parts.append(f"SELECT '{t}' AS table_name, {_FIRST_COLUMN[t]} AS record_key, 'null_key' AS reason, "
                     f"'{c}' AS column_name, {c} AS raw_value FROM {t} WHERE {c} IS NULL")
    for t, c in _TIME_COLUMNS:
        parts.append(f"SELECT '{t}', {_FIRST_COLUMN[t]}, 'bad_time', '{c}', {c} FROM {t} "
                     f"WHERE {c} IS NOT NULL AND {time_sql(c)} IS NULL")
    for t, c in _MONEY_COLUMNS:
        parts.append(f"SELECT '{t}', {_FIRST_COLUMN[t]}, 'bad_money', '{c}', {c} FROM {t} "
                     f"WHERE {c} IS NOT NULL AND {money_sql(c)} IS NULL")
    return parts


RAW_QUARANTINE_SQL = " UNION ALL ".join(_quarantine_parts())


# -- customer history -----------------------------------------------------------
_HIST_COLS = ("customer_sk, customer_id, customer_name, email, city, state, effective_start, "
              "effective_end, is_current, row_hash")


def _history_first_load(as_of: str, cutoff: str, where: str = "TRUE") -> str:
    return f"""
    SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_sk, customer_id,
           customer_name, email, city, state, start_at AS effective_start, {OPEN_END} AS effective_end,
           TRUE AS is_current, row_hash
    FROM ({_customers_stage(as_of, cutoff, where)})"""


def _history_second_load(first: str, as_of: str, cutoff: str) -> str:
    return f"""
    WITH h AS ({first}),
    s AS ({_customers_stage(as_of, cutoff)}),
    cur AS (SELECT * FROM h WHERE is_current),
    chg AS (SELECT s.*, cur.customer_sk AS old_sk FROM s LEFT JOIN cur ON s.customer_id = cur.customer_id
            WHERE cur.customer_id IS NULL OR cur.row_hash <> s.row_hash),
    mx AS (SELECT coalesce(max(customer_sk), 0) AS m FROM h)
    SELECT h.customer_sk, h.customer_id, h.customer_name, h.email, h.city, h.state, h.effective_start,
           CASE WHEN c.old_sk IS NOT NULL THEN c.start_at ELSE h.effective_end END AS effective_end,
           CASE WHEN c.old_sk IS NOT NULL THEN FALSE ELSE h.is_current END AS is_current, h.row_hash
    FROM h LEFT JOIN chg c ON c.old_sk = h.customer_sk
    UNION ALL
    SELECT CAST(mx.m + row_number() OVER (ORDER BY customer_id) AS BIGINT), customer_id, customer_name, email,
           city, state, start_at, {OPEN_END}, TRUE, row_hash
    FROM chg, mx"""


CUSTOMERS_FIRST_LOAD_SQL = _history_first_load(
    "TIMESTAMP '2025-10-01 00:00:00'", "TIMESTAMP '2025-07-03 00:00:00'",
    f"{time_sql('last_update_date')} < TIMESTAMP '2025-10-01 00:00:00'")
DIM_CUSTOMER_SCD_TWO_RUNS_SQL = _history_second_load(
    CUSTOMERS_FIRST_LOAD_SQL, AS_OF, "TIMESTAMP '2025-10-03 00:00:00'")

CUSTOMER_CHANGE_DETECTION_SQL = f"""
WITH cur AS (SELECT * FROM ({CUSTOMERS_FIRST_LOAD_SQL}) WHERE is_current),
s AS ({_customers_stage(AS_OF, "TIMESTAMP '2025-10-03 00:00:00'")})
SELECT s.customer_id, CASE WHEN cur.customer_id IS NULL THEN 'new' ELSE 'changed' END AS change_kind,
       cur.row_hash AS old_hash, s.row_hash AS new_hash
FROM s LEFT JOIN cur ON s.customer_id = cur.customer_id
WHERE cur.customer_id IS NULL OR cur.row_hash <> s.row_hash"""


def _snapshot(history: str) -> str:
    return f"""
    SELECT customer_sk, customer_id AS nk_customer_id, customer_name, lower(email) AS email,
           trim(city) AS city, trim(upper(state)) AS state, effective_start, effective_end,
           {_hash(_txt('customer_name'), _txt('lower(email)'), _txt('trim(city)'), _txt('trim(upper(state))'),
                  _ts('effective_start'), _ts('effective_end'))} AS row_hash
    FROM ({history}) WHERE is_current
    UNION ALL
    SELECT CAST(0 AS BIGINT), '_UNKNOWN_', 'Desconhecido', NULL, NULL, NULL, TIMESTAMP '1900-01-01 00:00:00',
           {OPEN_END}, sha256('_UNKNOWN_')"""


def _history_copy(history: str) -> str:
    return f"""
    SELECT customer_sk, customer_id, customer_name, email, city, state, effective_start, effective_end,
           is_current,
           {_hash(_txt('customer_name'), _txt('lower(email)'), _txt('trim(city)'), _txt('trim(upper(state))'),
                  _ts('effective_start'), _ts('effective_end'),
                  "CASE WHEN is_current THEN 'true' ELSE 'false' END")} AS row_hash
    FROM ({history})"""


DIM_CLIENTE_SQL = _snapshot(DIM_CUSTOMER_SCD_TWO_RUNS_SQL)
DIM_CLIENTE_SCD_SQL = _history_copy(DIM_CUSTOMER_SCD_TWO_RUNS_SQL)


# -- facts and reports ------------------------------------------------------------
def _calendar(orders: str) -> str:
    return DIM_TEMPO_SQL.replace(f"FROM ({ORDERS_CLEAN_SQL})", f"FROM ({orders})")


def _fact(items: str, orders: str, calendar: str, products: str, customer_join: str,
          cutoff: str | None) -> str:
    window = f"WHERE o.order_date >= {cutoff}" if cutoff else ""
    return f"""
    SELECT i.order_id, i.order_item_id, c.tempo_sk AS fk_tempo_sk,
           CAST(coalesce(h.customer_sk, 0) AS BIGINT) AS fk_customer_sk, p.product_sk AS fk_product_sk,
           i.quantity, i.unit_price, i.discount_amount,
           CAST(i.quantity * i.unit_price AS DECIMAL(18,2)) AS revenue_gross,
           CAST(i.quantity * i.unit_price - coalesce(i.discount_amount, 0) AS DECIMAL(18,2)) AS revenue_net,
           sha256(concat_ws('||', i.order_id, i.order_item_id, CAST(c.tempo_sk AS VARCHAR),
                  CAST(coalesce(h.customer_sk, 0) AS VARCHAR), coalesce(CAST(p.product_sk AS VARCHAR), '0'),
                  {_dec('i.quantity')}, {_dec('i.unit_price')}, {_dec('i.discount_amount')},
                  {_dec('i.quantity * i.unit_price', '0.0000')})) AS row_hash
    FROM ({items}) i
    JOIN ({orders}) o ON i.order_id = o.order_id
    JOIN ({calendar}) c ON o.order_date = c.data
    LEFT JOIN ({products}) p ON p.nk_product_id = i.product_id
    {customer_join}
    {window}"""


def _as_of_join(history: str, closed: bool = False) -> str:
    upper = "<=" if closed else "<"
    return (f"LEFT JOIN ({history}) h ON h.customer_id = o.customer_id "
            f"AND CAST(h.effective_start AS DATE) <= o.order_date "
            f"AND o.order_date {upper} CAST(h.effective_end AS DATE)")


_CUTOFF = "DATE '2025-11-02'"
FACT_VENDAS_SQL = _fact(ORDER_ITEMS_CLEAN_SQL, ORDERS_CLEAN_SQL, DIM_TEMPO_SQL, DIM_PRODUTO_SQL,
                        _as_of_join(DIM_CLIENTE_SCD_SQL), _CUTOFF)
FACT_VENDAS_CLOSED_BOUNDS_SQL = _fact(ORDER_ITEMS_CLEAN_SQL, ORDERS_CLEAN_SQL, DIM_TEMPO_SQL, DIM_PRODUTO_SQL,
                                      _as_of_join(DIM_CLIENTE_SCD_SQL, closed=True), _CUTOFF)
FACT_VENDAS_CURRENT_SQL = _fact(
    ORDER_ITEMS_CLEAN_SQL, ORDERS_CLEAN_SQL, DIM_TEMPO_SQL, DIM_PRODUTO_SQL,
    f"LEFT JOIN (SELECT customer_sk, nk_customer_id FROM ({DIM_CLIENTE_SQL})) h ON h.nk_customer_id = o.customer_id",
    _CUTOFF)


def _daily(fact: str, calendar: str) -> str:
    return f"""
    SELECT c.data, CAST(sum(f.revenue_net) AS DECIMAL(28,2)) AS receita_liquida,
           CAST(sum(f.quantity) AS DECIMAL(28,2)) AS itens
    FROM ({fact}) f JOIN ({calendar}) c ON f.fk_tempo_sk = c.tempo_sk GROUP BY c.data"""


def _by_state(fact: str, calendar: str, customers: str) -> str:
    return f"""
    SELECT c.data, k.state, CAST(sum(f.revenue_net) AS DECIMAL(28,2)) AS receita_liquida
    FROM ({fact}) f JOIN ({calendar}) c ON f.fk_tempo_sk = c.tempo_sk
    JOIN ({customers}) k ON f.fk_customer_sk = k.customer_sk GROUP BY c.data, k.state"""


VW_VENDAS_DIARIAS_SQL = _daily(FACT_VENDAS_SQL, DIM_TEMPO_SQL)
VW_RECEITA_POR_ESTADO_SQL = _by_state(FACT_VENDAS_SQL, DIM_TEMPO_SQL,
                                      f"SELECT customer_sk, state FROM ({DIM_CLIENTE_SQL})")
REVENUE_BY_STATE_RECONCILED_SQL = _by_state(
    FACT_VENDAS_SQL, DIM_TEMPO_SQL,
    f"SELECT customer_sk, state FROM ({DIM_CLIENTE_SCD_SQL}) UNION ALL SELECT CAST(0 AS BIGINT), NULL")
FACT_VENDAS_PARTITIONED_WRITE_SQL = f"""
SELECT fk_tempo_sk, count(*) AS row_count FROM ({FACT_VENDAS_SQL}) GROUP BY fk_tempo_sk"""

CUSTOMER_POINT_IN_TIME_LOOKUP_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_date, CAST(coalesce(h.customer_sk, 0) AS BIGINT) AS customer_sk,
       h.customer_sk IS NOT NULL AS matched
FROM ({_orders_stage(None)}) o {_as_of_join(DIM_CLIENTE_SCD_SQL)}"""

# -- whole history, no lookbacks (the rebuilt warehouse) ------------------------------
_FULL_ORDERS = _orders_stage(None)
_FULL_ITEMS = _items_stage(None)
_FULL_HISTORY = _history_first_load(AS_OF, "TIMESTAMP '0001-01-01 00:00:00'")
_FULL_CALENDAR = _calendar(_FULL_ORDERS)
_FULL_PRODUCTS = DIM_PRODUTO_SQL
_FULL_HISTORY_COPY = _history_copy(_FULL_HISTORY)
_FULL_FACT = _fact(_FULL_ITEMS, _FULL_ORDERS, _FULL_CALENDAR, _FULL_PRODUCTS,
                   _as_of_join(_FULL_HISTORY_COPY), None)

MONTHLY_REVENUE_BY_CATEGORY_SQL = f"""
SELECT c.ano, c.mes, p.category, CAST(sum(f.revenue_net) AS DECIMAL(28,2)) AS receita_liquida,
       CAST(sum(f.quantity) AS DECIMAL(28,2)) AS itens, count(DISTINCT f.order_id) AS orders
FROM ({_FULL_FACT}) f JOIN ({_FULL_CALENDAR}) c ON f.fk_tempo_sk = c.tempo_sk
LEFT JOIN ({_FULL_PRODUCTS}) p ON f.fk_product_sk = p.product_sk
GROUP BY c.ano, c.mes, p.category"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH f AS ({_FULL_FACT}),
per AS (SELECT fk_product_sk, sum(revenue_net) AS receita FROM f WHERE fk_product_sk IS NOT NULL
        GROUP BY fk_product_sk),
tot AS (SELECT sum(revenue_net) AS total FROM f),
ranked AS (SELECT p.nk_product_id, p.product_name, per.receita,
                  row_number() OVER (ORDER BY per.receita DESC, p.nk_product_id ASC) AS rnk
           FROM per LEFT JOIN ({_FULL_PRODUCTS}) p ON per.fk_product_sk = p.product_sk)
SELECT CAST(rnk AS INTEGER) AS rank, nk_product_id, product_name,
       CAST(receita AS DECIMAL(28,2)) AS receita_liquida, CAST(receita AS DOUBLE) / CAST(tot.total AS DOUBLE) AS share
FROM ranked, tot WHERE rnk <= 20"""

CUSTOMER_LIFETIME_REVENUE_SQL = f"""
SELECT CASE WHEN f.fk_customer_sk = 0 THEN '_UNKNOWN_' ELSE h.customer_id END AS customer_id,
       CAST(sum(f.revenue_net) AS DECIMAL(28,2)) AS receita_liquida, count(DISTINCT f.order_id) AS orders,
       min(c.data) AS first_order, max(c.data) AS last_order, count(DISTINCT f.fk_customer_sk) AS versions
FROM ({_FULL_FACT}) f JOIN ({_FULL_CALENDAR}) c ON f.fk_tempo_sk = c.tempo_sk
LEFT JOIN ({_FULL_HISTORY_COPY}) h ON f.fk_customer_sk = h.customer_sk
GROUP BY 1"""

REVENUE_BY_WEEKDAY_SQL = f"""
SELECT c.dia_semana, c.nome_dia, CAST(sum(f.revenue_net) AS DECIMAL(28,2)) AS receita_liquida, count(*) AS lines
FROM ({_FULL_FACT}) f JOIN ({_FULL_CALENDAR}) c ON f.fk_tempo_sk = c.tempo_sk
GROUP BY c.dia_semana, c.nome_dia"""

DISCOUNT_SHARE_BY_CATEGORY_SQL = f"""
SELECT p.category, CAST(sum(f.revenue_gross) AS DECIMAL(28,2)) AS gross,
       CAST(sum(f.discount_amount) AS DECIMAL(28,2)) AS discount,
       CASE WHEN sum(f.revenue_gross) = 0 THEN NULL
            ELSE CAST(sum(f.discount_amount) AS DOUBLE) / CAST(sum(f.revenue_gross) AS DOUBLE) END AS discount_share
FROM ({_FULL_FACT}) f LEFT JOIN ({_FULL_PRODUCTS}) p ON f.fk_product_sk = p.product_sk
GROUP BY p.category"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT lines, count(*) AS orders, CAST(sum(net) AS DECIMAL(28,2)) AS receita_liquida
FROM (SELECT order_id, count(*) AS lines, sum(revenue_net) AS net FROM ({_FULL_FACT}) GROUP BY order_id)
GROUP BY lines"""

# -- customer history replayed per day, in one pass ----------------------------------------
CUSTOMER_HISTORY_REPLAY_DAILY_SQL = f"""
WITH typed AS (
  SELECT customer_id, customer_name, lower(email) AS email, city, trim(upper(state)) AS state,
         {time_sql('last_update_date')} AS t
  FROM raw_customers WHERE customer_id IS NOT NULL),
b AS (
  SELECT *, CASE WHEN t < TIMESTAMP '2025-10-01 00:00:00' THEN 0
                 ELSE date_diff('day', DATE '2025-10-01', CAST(t AS DATE)) + 1 END AS batch
  FROM typed WHERE t IS NOT NULL AND t < TIMESTAMP '2026-01-01 00:00:00'),
latest AS (
  SELECT *, {_hash(_txt('customer_name'), _txt('email'), _txt('city'), _txt('state'))} AS row_hash
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, batch ORDER BY t DESC NULLS LAST,
               customer_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST,
               state DESC NULLS LAST) AS rn FROM b) WHERE rn = 1),
opened AS (
  SELECT * FROM (SELECT *, lag(row_hash) OVER (PARTITION BY customer_id ORDER BY batch) AS prev FROM latest)
  WHERE prev IS NULL OR prev <> row_hash),
v AS (SELECT *, lead(t) OVER (PARTITION BY customer_id ORDER BY batch) AS next_start FROM opened)
SELECT CAST(row_number() OVER (ORDER BY batch, customer_id) AS BIGINT) AS customer_sk, customer_id,
       customer_name, email, city, state, t AS effective_start, coalesce(next_start, {OPEN_END}) AS effective_end,
       next_start IS NULL AS is_current, row_hash
FROM v"""

STATE_MIGRATIONS_SQL = f"""
SELECT from_state, to_state, count(DISTINCT customer_id) AS customers, count(*) AS transitions
FROM (SELECT customer_id, state AS to_state,
             lag(state) OVER (PARTITION BY customer_id ORDER BY effective_start, customer_sk) AS from_state,
             lag(customer_sk) OVER (PARTITION BY customer_id ORDER BY effective_start, customer_sk) AS prev_sk
      FROM ({CUSTOMER_HISTORY_REPLAY_DAILY_SQL}))
WHERE prev_sk IS NOT NULL AND from_state IS DISTINCT FROM to_state
GROUP BY from_state, to_state"""

CUSTOMER_VERSION_COUNTS_SQL = f"""
SELECT versions, count(*) AS customers
FROM (SELECT customer_id, count(*) AS versions FROM ({CUSTOMER_HISTORY_REPLAY_DAILY_SQL}) GROUP BY customer_id)
GROUP BY versions"""

# -- streams: their final results equal batch queries over the whole feed -----------------
STREAM_ORDERS_CLEAN_SQL = _FULL_ORDERS
STREAM_ITEMS_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM raw_order_items"
STREAM_RAW_LANDING_SQL = "SELECT * FROM raw_order_items"
STREAM_ORDER_STATUS_COUNTS_SQL = """
SELECT trim(upper(order_status)) AS order_status, count(*) AS n FROM raw_orders GROUP BY 1"""
LAND_RAW_TABLES_SQL = RAW_ROW_COUNTS_SQL


def equivalent_sql() -> dict[str, str]:
    """Query name to DuckDB SQL over the raw feeds."""
    return {
        "daily_revenue_full_history": DAILY_REVENUE_FULL_HISTORY_SQL,
        "orders_clean": ORDERS_CLEAN_SQL,
        "order_items_clean": ORDER_ITEMS_CLEAN_SQL,
        "products_clean": PRODUCTS_CLEAN_SQL,
        "dim_customer_scd": DIM_CUSTOMER_SCD_SQL,
        "dim_produto": DIM_PRODUTO_SQL,
        "dim_tempo": DIM_TEMPO_SQL,
        "orders_clean_two_runs": ORDERS_CLEAN_TWO_RUNS_SQL,
        "order_items_clean_two_runs": ORDER_ITEMS_CLEAN_TWO_RUNS_SQL,
        "products_clean_two_runs": PRODUCTS_CLEAN_TWO_RUNS_SQL,
        "orders_without_lines": ORDERS_WITHOUT_LINES_SQL,
        "order_status_mix_by_month": ORDER_STATUS_MIX_BY_MONTH_SQL,
        "raw_row_counts": RAW_ROW_COUNTS_SQL,
        "order_status_top10": ORDER_STATUS_TOP10_SQL,
        "duplicate_order_ids_top5": DUPLICATE_ORDER_IDS_TOP5_SQL,
        "duplicate_item_pairs_top5": DUPLICATE_ITEM_PAIRS_TOP5_SQL,
        "duplicate_keys_report": DUPLICATE_KEYS_REPORT_SQL,
        "state_value_counts": STATE_VALUE_COUNTS_SQL,
        "referential_orphans": REFERENTIAL_ORPHANS_SQL,
        "timestamp_parse_audit": TIMESTAMP_PARSE_AUDIT_SQL,
        "decimal_parse_audit": DECIMAL_PARSE_AUDIT_SQL,
        "late_rows_report": LATE_ROWS_REPORT_SQL,
        "raw_quarantine": RAW_QUARANTINE_SQL,
        "dim_customer_scd_two_runs": DIM_CUSTOMER_SCD_TWO_RUNS_SQL,
        "customer_change_detection": CUSTOMER_CHANGE_DETECTION_SQL,
        "dim_cliente": DIM_CLIENTE_SQL,
        "dim_cliente_scd": DIM_CLIENTE_SCD_SQL,
        "fact_vendas": FACT_VENDAS_SQL,
        "fact_vendas_closed_bounds": FACT_VENDAS_CLOSED_BOUNDS_SQL,
        "fact_vendas_current": FACT_VENDAS_CURRENT_SQL,
        "vw_vendas_diarias": VW_VENDAS_DIARIAS_SQL,
        "vw_receita_por_estado": VW_RECEITA_POR_ESTADO_SQL,
        "revenue_by_state_reconciled": REVENUE_BY_STATE_RECONCILED_SQL,
        "fact_vendas_partitioned_write": FACT_VENDAS_PARTITIONED_WRITE_SQL,
        "customer_point_in_time_lookup": CUSTOMER_POINT_IN_TIME_LOOKUP_SQL,
        "monthly_revenue_by_category": MONTHLY_REVENUE_BY_CATEGORY_SQL,
        "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE_SQL,
        "customer_lifetime_revenue": CUSTOMER_LIFETIME_REVENUE_SQL,
        "revenue_by_weekday": REVENUE_BY_WEEKDAY_SQL,
        "discount_share_by_category": DISCOUNT_SHARE_BY_CATEGORY_SQL,
        "basket_size_distribution": BASKET_SIZE_DISTRIBUTION_SQL,
        "customer_history_replay_daily": CUSTOMER_HISTORY_REPLAY_DAILY_SQL,
        "state_migrations": STATE_MIGRATIONS_SQL,
        "customer_version_counts": CUSTOMER_VERSION_COUNTS_SQL,
        "stream_orders_clean": STREAM_ORDERS_CLEAN_SQL,
        "stream_daily_revenue": DAILY_REVENUE_FULL_HISTORY_SQL,
        "stream_items_exact_dedup": STREAM_ITEMS_EXACT_DEDUP_SQL,
        "stream_raw_landing": STREAM_RAW_LANDING_SQL,
        "stream_order_status_counts": STREAM_ORDER_STATUS_COUNTS_SQL,
        "land_raw_tables": LAND_RAW_TABLES_SQL,
    }
