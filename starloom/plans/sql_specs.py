"""SQL statements of what the main queries return, for DuckDB over the source tables.

Each constant is a complete query over views named after the source tables
(``order_lines``, ``customer_master``, ...). They are written the direct way
a relational engine would state them -- fact-to-fact pairings as literal
joins, type-2 dimensions with window functions -- and the test suite
compares every job with its statement. Outputs are cast to the job's types.
"""

from __future__ import annotations

# Common table expressions: the star layout stated in SQL.
STAR_CTES = """
orders_cur AS (
  SELECT * FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC) = 1
),
lines AS (
  SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1
),
tax AS (
  SELECT tax_type, CAST(tax_pct AS DECIMAL(5,2)) AS tax_pct, territory FROM (VALUES
    ('IVA', '21.00', 'Península y Baleares'), ('IVA', '10.00', 'Península y Baleares'),
    ('IVA', '4.00', 'Península y Baleares'), ('IPSI', '0.50', 'Ceuta'), ('IPSI', '4.00', 'Ceuta'),
    ('IGIC', '7.00', 'Canarias'), ('EXENTO', '0.00', 'Global')) t(tax_type, tax_pct, territory)
),
cust_ext AS (
  SELECT * FROM customer_master
  QUALIFY row_number() OVER (PARTITION BY customer_id, extracted_on) = 1
),
cust_marked AS (
  SELECT *, (lag(extracted_on) OVER w IS NULL
             OR lag(address) OVER w IS DISTINCT FROM address OR lag(city) OVER w IS DISTINCT FROM city
             OR lag(province) OVER w IS DISTINCT FROM province OR lag(email) OVER w IS DISTINCT FROM email) AS starts
  FROM cust_ext WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_on)
),
dim_customer AS (
  SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, name, email, phone, address, city,
         province, postal_code, country, tax_id,
         CASE WHEN tax_id IS NOT NULL THEN 'B2B' ELSE 'B2C' END AS segment, signup_date,
         extracted_on AS valid_from,
         coalesce(lead(extracted_on) OVER w - 1, DATE '9999-12-31') AS valid_to,
         lead(extracted_on) OVER w IS NULL AS is_current
  FROM cust_marked WHERE starts WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_on)
),
emp_ext AS (
  SELECT employee_id, first_name, last_name, email, personal_tax_id, department.name AS department,
         job_title, territory, base_salary, active, hire_date, extracted_on
  FROM employee_master QUALIFY row_number() OVER (PARTITION BY employee_id, extracted_on) = 1
),
emp_marked AS (
  SELECT *, (lag(extracted_on) OVER w IS NULL
             OR lag(job_title) OVER w IS DISTINCT FROM job_title OR lag(department) OVER w IS DISTINCT FROM department
             OR lag(territory) OVER w IS DISTINCT FROM territory
             OR lag(base_salary) OVER w IS DISTINCT FROM base_salary) AS starts
  FROM emp_ext WINDOW w AS (PARTITION BY employee_id ORDER BY extracted_on)
),
dim_employee AS (
  SELECT employee_id, CAST(row_number() OVER w AS INTEGER) AS version,
         last_name || ', ' || first_name AS full_name, first_name, last_name, email, personal_tax_id,
         department, job_title, territory, base_salary, active, hire_date, extracted_on AS valid_from,
         coalesce(lead(extracted_on) OVER w - 1, DATE '9999-12-31') AS valid_to,
         lead(extracted_on) OVER w IS NULL AS is_current
  FROM emp_marked WHERE starts WINDOW w AS (PARTITION BY employee_id ORDER BY extracted_on)
),
sup_ext AS (
  SELECT * FROM supplier_master QUALIFY row_number() OVER (PARTITION BY supplier_id, extracted_on) = 1
),
prod_ext AS (
  SELECT p.product_id, p.name, p.sku, p.category.category_id AS category_id, p.category.name AS category,
         p.category.description AS category_description, p.brand, p.sale_price, p.regional_price,
         p.cost.unit_cost AS unit_cost,
         CAST(CASE WHEN p.cost.unit_cost IS NULL THEN 0 ELSE p.sale_price - p.cost.unit_cost END AS DECIMAL(10,2))
           AS unit_margin,
         coalesce(p.cost.currency, 'EUR') AS cost_currency, p.cost.supplier_id AS supplier_id,
         s.name AS supplier_name, s.country AS supplier_country, p.active, p.extracted_on
  FROM (SELECT * FROM product_master QUALIFY row_number() OVER (PARTITION BY product_id, extracted_on) = 1) p
  LEFT JOIN sup_ext s ON s.supplier_id = p.cost.supplier_id AND s.extracted_on = p.extracted_on
),
prod_marked AS (
  SELECT *, (lag(extracted_on) OVER w IS NULL
             OR lag(sale_price) OVER w IS DISTINCT FROM sale_price OR lag(unit_cost) OVER w IS DISTINCT FROM unit_cost
             OR lag(category) OVER w IS DISTINCT FROM category OR lag(active) OVER w IS DISTINCT FROM active) AS starts
  FROM prod_ext WINDOW w AS (PARTITION BY product_id ORDER BY extracted_on)
),
dim_product AS (
  SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS version, name, sku, category_id, category,
         category_description, brand, sale_price, regional_price, unit_cost, unit_margin, cost_currency,
         supplier_id, supplier_name, supplier_country, active, extracted_on AS valid_from,
         coalesce(lead(extracted_on) OVER w - 1, DATE '9999-12-31') AS valid_to,
         lead(extracted_on) OVER w IS NULL AS is_current
  FROM prod_marked WHERE starts WINDOW w AS (PARTITION BY product_id ORDER BY extracted_on)
),
dim_carrier AS (
  SELECT carrier_id,
         arg_max_null(name, extracted_on) AS name, arg_min_null(tax_id, extracted_on) AS tax_id,
         arg_max_null(service_type, extracted_on) AS service_type, arg_min_null(customs_agent, extracted_on) AS customs_agent,
         arg_max_null(active, extracted_on) AS active
  FROM carrier_master GROUP BY carrier_id
),
sales_base AS (
  SELECT l.line_id, l.order_id, o.order_date, l.product_id, p.version AS product_version, o.customer_id,
         c.version AS customer_version, o.employee_id, e.version AS employee_version, o.channel,
         CASE WHEN t.tax_type IS NULL THEN 'EXENTO' ELSE 'IPSI' END AS tax_type,
         CAST(coalesce(t.tax_pct, 0) AS DECIMAL(5,2)) AS tax_pct, o.status AS order_status, l.quantity,
         l.unit_price, CAST(coalesce(o.discount_pct, 0) AS DECIMAL(5,2)) AS discount_pct, l.tax_rate_pct,
         CAST(coalesce(p.unit_cost, 0) AS DECIMAL(10,2)) AS c,
         CAST(l.quantity * l.unit_price AS DECIMAL(12,2)) AS gross
  FROM lines l
  JOIN orders_cur o ON o.order_id = l.order_id
  JOIN dim_product p ON p.product_id = l.product_id AND p.is_current
  JOIN dim_customer c ON c.customer_id = o.customer_id AND c.is_current
  JOIN dim_employee e ON e.employee_id = o.employee_id AND e.is_current
  LEFT JOIN tax t ON t.tax_type = 'IPSI' AND t.tax_pct = l.tax_rate_pct
),
fact_sales AS (
  SELECT line_id, order_id, CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key, product_id,
         product_version, customer_id, customer_version, employee_id, employee_version, channel, tax_type, tax_pct,
         order_status, quantity, unit_price, discount_pct, gross,
         CAST(round(gross * discount_pct * 0.01, 2) AS DECIMAL(12,2)) AS discount,
         CAST(round(gross * (100 - discount_pct) * 0.01, 2) AS DECIMAL(12,2)) AS net,
         CAST(round(gross * (100 - discount_pct) * 0.01 * tax_rate_pct * 0.01, 2) AS DECIMAL(12,2)) AS tax,
         CAST(round(gross * (100 - discount_pct) * 0.01 * (100 + tax_rate_pct) * 0.01, 2) AS DECIMAL(12,2)) AS total,
         CAST(quantity * c AS DECIMAL(12,2)) AS line_cost,
         CAST(round(gross * (100 - discount_pct) * 0.01 - CAST(quantity * c AS DECIMAL(12,2)), 2) AS DECIMAL(12,2))
           AS line_margin
  FROM sales_base
),
ship_base AS (
  SELECT s.*, o.customer_id, c.version AS customer_version,
         (SELECT d FROM unnest(s.customs) AS u(d) ORDER BY d.declaration_id LIMIT 1) AS first_decl
  FROM shipments s
  JOIN orders_cur o ON o.order_id = s.order_id
  JOIN dim_customer c ON c.customer_id = o.customer_id AND c.is_current
  JOIN dim_carrier k ON k.carrier_id = s.carrier_id
),
fact_shipments AS (
  SELECT shipment_id, order_id, CAST(strftime(dispatched_on, '%Y%m%d') AS INTEGER) AS dispatch_key,
         CAST(strftime(estimated_on, '%Y%m%d') AS INTEGER) AS estimated_key,
         CAST(coalesce(strftime(delivered_on, '%Y%m%d'), '0') AS INTEGER) AS delivered_key,
         customer_id, customer_version, carrier_id, status, dest_province, dest_city, freight, weight_kg,
         CAST(delivered_on - dispatched_on AS INTEGER) AS transit_days,
         CAST(delivered_on - estimated_on AS INTEGER) AS late_days,
         CAST(coalesce(first_decl.cost, 0) AS DECIMAL(10,2)) AS customs_cost,
         CAST(coalesce(first_decl.hold_hours, 0) AS DECIMAL(6,2)) AS customs_hours,
         CAST(freight + coalesce(first_decl.cost, 0) AS DECIMAL(12,2)) AS total_logistics_cost
  FROM ship_base
),
sales_as_of_base AS (
  SELECT l.line_id, l.order_id, o.order_date, l.product_id, p.version AS product_version, o.customer_id,
         c.version AS customer_version, o.employee_id, e.version AS employee_version, o.channel,
         CASE WHEN t.tax_type IS NULL THEN 'EXENTO' ELSE 'IPSI' END AS tax_type,
         CAST(coalesce(t.tax_pct, 0) AS DECIMAL(5,2)) AS tax_pct, o.status AS order_status, l.quantity,
         l.unit_price, CAST(coalesce(o.discount_pct, 0) AS DECIMAL(5,2)) AS discount_pct, l.tax_rate_pct,
         CAST(coalesce(p.unit_cost, 0) AS DECIMAL(10,2)) AS c,
         CAST(l.quantity * l.unit_price AS DECIMAL(12,2)) AS gross
  FROM lines l
  JOIN orders_cur o ON o.order_id = l.order_id
  JOIN dim_product p ON p.product_id = l.product_id AND o.order_date BETWEEN p.valid_from AND p.valid_to
  JOIN dim_customer c ON c.customer_id = o.customer_id AND o.order_date BETWEEN c.valid_from AND c.valid_to
  JOIN dim_employee e ON e.employee_id = o.employee_id AND o.order_date BETWEEN e.valid_from AND e.valid_to
  LEFT JOIN tax t ON t.tax_type = 'IPSI' AND t.tax_pct = l.tax_rate_pct
),
prod_latest AS (
  SELECT * FROM product_master QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY extracted_on DESC) = 1
),
emp_latest AS (
  SELECT * FROM employee_master QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY extracted_on DESC) = 1
),
dim_supplier AS (
  SELECT supplier_id, arg_max_null(name, extracted_on) AS name, arg_max_null(country, extracted_on) AS country
  FROM sup_ext GROUP BY supplier_id
),
fact_inventory AS (
  SELECT m.move_id, CAST(strftime(m.move_date, '%Y%m%d') AS INTEGER) AS date_key, m.product_id,
         p.version AS product_version, ds.supplier_id, m.location, m.move_type, m.reference, m.quantity,
         st.quantity AS stock_after, p.unit_cost,
         CAST(coalesce(m.quantity * p.unit_cost, 0) AS DECIMAL(12,2)) AS total_cost
  FROM stock_moves m
  JOIN dim_product p ON p.product_id = m.product_id AND p.is_current
  LEFT JOIN dim_supplier ds ON ds.supplier_id = p.supplier_id
  LEFT JOIN (SELECT product_id, s.location AS location, max(s.quantity) AS quantity
             FROM (SELECT product_id, unnest(stock) AS s FROM prod_latest) GROUP BY 1, 2) st
    ON st.product_id = m.product_id AND st.location = m.location
  WHERE m.location IN ('Almacén Ceuta', 'Almacén Algeciras', 'Almacén Málaga')
),
fact_commissions AS (
  SELECT k.commission_id, CAST(strftime(k.commission_date, '%Y%m%d') AS INTEGER) AS date_key, k.employee_id,
         e.version AS employee_version, k.order_id, k.amount, k.rate_pct, tg.amount AS quarter_target
  FROM commissions k
  JOIN dim_employee e ON e.employee_id = k.employee_id AND e.is_current
  LEFT JOIN (SELECT employee_id, t.year AS year, t.quarter AS quarter, max(t.amount) AS amount
             FROM (SELECT employee_id, unnest(targets) AS t FROM emp_latest) GROUP BY 1, 2, 3) tg
    ON tg.employee_id = k.employee_id AND tg.year = year(k.commission_date) AND tg.quarter = quarter(k.commission_date)
)
"""


def _round2(num: str, den: str) -> str:
    """``round(num/den, 2)`` half away from zero on integer operands, exactly (NULL on den = 0)."""
    return (f"(CAST(sign({num}) * sign({den}) * ((abs({num}) * 200 + abs({den})) // nullif(2 * abs({den}), 0))"
            f" AS DECIMAL(38,0)) * 0.01)")


def _cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


def mean2(x: str) -> str:
    """Exact mean of a 2-decimal column rounded to 2 places, as decimal(18,2)."""
    return f"CAST({_round2(_cents(f'sum({x})'), f'(100 * count({x}))')} AS DECIMAL(18,2))"


def pct2(num: str, den: str, out: str = "DECIMAL(10,2)") -> str:
    """``round(100*num/den, 2)`` of two 2-decimal aggregates, NULL when den is 0."""
    return f"CAST({_round2('100 * ' + _cents(num), _cents(den))} AS {out})"


def _star(body: str) -> str:
    return f"WITH {STAR_CTES.strip()}\n{body.strip()}\n"


LINE_MEASURES_SQL = """
WITH orders_cur AS (
  SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC) = 1
), lines AS (
  SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1
), cost AS (
  SELECT product_id, cost.unit_cost AS unit_cost FROM product_master
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY extracted_on DESC) = 1
), x AS (
  SELECT l.line_id, l.order_id, l.quantity AS q, CAST(l.quantity * l.unit_price AS DECIMAL(12,2)) AS gross,
         CAST(coalesce(o.discount_pct, 0) AS DECIMAL(5,2)) AS d, l.tax_rate_pct AS t,
         CAST(coalesce(c.unit_cost, 0) AS DECIMAL(10,2)) AS c
  FROM lines l JOIN orders_cur o ON o.order_id = l.order_id LEFT JOIN cost c ON c.product_id = l.product_id
)
SELECT line_id, order_id, CAST(gross * (100 - d) * 0.01 AS DECIMAL(38,6)) AS net_unrounded, gross,
       CAST(round(gross * d * 0.01, 2) AS DECIMAL(12,2)) AS discount,
       CAST(round(gross * (100 - d) * 0.01, 2) AS DECIMAL(12,2)) AS net,
       CAST(round(gross * (100 - d) * 0.01 * t * 0.01, 2) AS DECIMAL(12,2)) AS tax,
       CAST(round(gross * (100 - d) * 0.01 * (100 + t) * 0.01, 2) AS DECIMAL(12,2)) AS total,
       CAST(q * c AS DECIMAL(12,2)) AS line_cost,
       CAST(round(gross * (100 - d) * 0.01 - CAST(q * c AS DECIMAL(12,2)), 2) AS DECIMAL(12,2)) AS line_margin
FROM x
"""

ORDER_CURRENT_STATE_SQL = """
SELECT order_id, customer_id, employee_id, order_date, status, channel, discount_pct, notes, changed_at
FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC) = 1
"""

REVENUE_BY_YEAR_NORMALIZED_SQL = """
WITH orders_cur AS (
  SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC) = 1
), lines AS (
  SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1
)
SELECT CAST(year(o.order_date) AS INTEGER) AS year,
       CAST(sum(CAST(l.quantity * l.unit_price AS DECIMAL(12,2)) * (100 - coalesce(o.discount_pct, 0)) * 0.01)
            AS DECIMAL(38,6)) AS total_net
FROM lines l JOIN orders_cur o ON o.order_id = l.order_id GROUP BY 1 ORDER BY 1
"""

REVENUE_BY_QUARTER_NORMALIZED_SQL = """
WITH orders_cur AS (
  SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC) = 1
), lines AS (
  SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1
)
SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(quarter(o.order_date) AS INTEGER) AS quarter,
       CAST(sum(CAST(l.quantity * l.unit_price AS DECIMAL(12,2)) * (100 - coalesce(o.discount_pct, 0)) * 0.01)
            AS DECIMAL(38,6)) AS total_net
FROM lines l JOIN orders_cur o ON o.order_id = l.order_id GROUP BY 1, 2 ORDER BY 1, 2
"""

ROW_COUNT_AUDIT_SQL = """
SELECT * FROM (
  SELECT 'carrier_master' AS table_name, count(*)::BIGINT AS rows FROM carrier_master
  UNION ALL SELECT 'commissions', count(*) FROM commissions
  UNION ALL SELECT 'customer_master', count(*) FROM customer_master
  UNION ALL SELECT 'employee_master', count(*) FROM employee_master
  UNION ALL SELECT 'invoices', count(*) FROM invoices
  UNION ALL SELECT 'order_headers', count(*) FROM order_headers
  UNION ALL SELECT 'order_lines', count(*) FROM order_lines
  UNION ALL SELECT 'payments', count(*) FROM payments
  UNION ALL SELECT 'product_master', count(*) FROM product_master
  UNION ALL SELECT 'shipments', count(*) FROM shipments
  UNION ALL SELECT 'stock_moves', count(*) FROM stock_moves
  UNION ALL SELECT 'supplier_master', count(*) FROM supplier_master
) ORDER BY table_name
"""

LATE_ORDER_CHANGES_SQL = """
SELECT DISTINCT order_id, order_date, status, changed_at,
       CAST(CAST(changed_at AS DATE) - order_date AS INTEGER) AS lag_days
FROM order_headers
WHERE changed_at >= TIMESTAMP '2024-07-01 12:00:00' AND order_date < DATE '2024-07-01'
"""

DIM_SUPPLIER_SQL = """
WITH s AS (SELECT * FROM supplier_master QUALIFY row_number() OVER (PARTITION BY supplier_id, extracted_on) = 1)
SELECT supplier_id, arg_max_null(name, extracted_on) AS name, arg_max_null(country, extracted_on) AS country,
       arg_min_null(contact, extracted_on) AS contact, arg_min_null(email, extracted_on) AS email,
       arg_min_null(phone, extracted_on) AS phone, arg_min_null(tax_id, extracted_on) AS tax_id,
       arg_max_null(active, extracted_on) AS active
FROM s GROUP BY supplier_id
"""

DIM_CARRIER_SQL = _star("SELECT * FROM dim_carrier")

DIM_CATEGORY_SQL = """
SELECT category.category_id AS category_id, category.name AS name, category.description AS description,
       category.active AS active
FROM product_master
QUALIFY row_number() OVER (PARTITION BY category.category_id ORDER BY extracted_on DESC, product_id) = 1
"""

DIM_CUSTOMER_SQL = _star("SELECT * FROM dim_customer")
DIM_EMPLOYEE_SQL = _star("SELECT * FROM dim_employee")
DIM_PRODUCT_SQL = _star("SELECT * FROM dim_product")
FACT_SALES_SQL = _star("SELECT * FROM fact_sales")
FACT_SHIPMENTS_SQL = _star("SELECT * FROM fact_shipments")

REVENUE_BY_YEAR_SQL = _star("""
SELECT CAST(date_key // 10000 AS SMALLINT) AS year, CAST(sum(net) AS DECIMAL(22,2)) AS total_net
FROM fact_sales GROUP BY 1 ORDER BY 1
""")

REVENUE_BY_QUARTER_SQL = _star("""
SELECT CAST(date_key // 10000 AS SMALLINT) AS year, CAST((date_key // 100 % 100 - 1) // 3 + 1 AS SMALLINT) AS quarter,
       CAST(sum(net) AS DECIMAL(22,2)) AS total_net
FROM fact_sales GROUP BY 1, 2 ORDER BY 1, 2
""")

MARGIN_BY_CATEGORY_TAX_SQL = _star("""
SELECT p.category, f.tax_type, CAST(sum(f.net) AS DECIMAL(22,2)) AS net,
       CAST(sum(f.line_cost) AS DECIMAL(22,2)) AS cost, CAST(sum(f.line_margin) AS DECIMAL(22,2)) AS margin
FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id AND p.version = f.product_version
GROUP BY 1, 2 ORDER BY 1, 2
""")

MARGIN_PCT_BY_CATEGORY_TAX_SQL = _star(f"""
SELECT p.category, f.tax_type, t.territory, CAST(sum(f.net) AS DECIMAL(22,2)) AS net,
       CAST(sum(f.line_cost) AS DECIMAL(22,2)) AS cost, CAST(sum(f.line_margin) AS DECIMAL(22,2)) AS margin,
       {pct2('sum(f.line_margin)', 'sum(f.net)')} AS margin_pct
FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id AND p.version = f.product_version
LEFT JOIN tax t ON t.tax_type = f.tax_type AND t.tax_pct = f.tax_pct
GROUP BY 1, 2, 3 ORDER BY 1, 2
""")

SALES_BY_CATEGORY_SQL = _star("""
SELECT p.category, CAST(sum(f.net) AS DECIMAL(22,2)) AS total_net
FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id AND p.version = f.product_version
GROUP BY 1 ORDER BY 2 DESC NULLS FIRST
""")

UNITS_BY_SUPPLIER_PRODUCT_SQL = _star("""
SELECT p.supplier_name AS supplier, p.supplier_country AS country, p.name AS product,
       CAST(sum(f.quantity) AS BIGINT) AS units
FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id AND p.version = f.product_version
GROUP BY 1, 2, 3 ORDER BY 4 DESC NULLS FIRST
""")

CUSTOMS_DELAY_BY_CARRIER_SQL = _star(f"""
SELECT k.name AS carrier, k.service_type, CAST(count(*) AS BIGINT) AS shipments,
       {mean2('s.customs_hours')} AS avg_hold_hours,
       {mean2('s.total_logistics_cost')}
         AS avg_logistics_cost
FROM fact_shipments s JOIN dim_carrier k ON k.carrier_id = s.carrier_id
GROUP BY 1, 2 ORDER BY 4 DESC NULLS FIRST
""")

CARRIER_LATENESS_SQL = _star(f"""
SELECT k.name AS carrier, k.service_type, CAST(count(*) AS BIGINT) AS shipments,
       {mean2('s.customs_hours')} AS avg_hold_hours,
       {mean2('s.total_logistics_cost')}
         AS avg_logistics_cost,
       {mean2('s.late_days')}
         AS avg_late_days
FROM fact_shipments s JOIN dim_carrier k ON k.carrier_id = s.carrier_id
GROUP BY 1, 2 ORDER BY 4 DESC NULLS FIRST
""")

# Fact-to-fact pairings stated as the literal joins.
CUSTOMS_DELAY_BY_CARRIER_NORMALIZED_SQL = f"""
WITH car AS (
  SELECT carrier_id, name, service_type FROM carrier_master
  QUALIFY row_number() OVER (PARTITION BY carrier_id ORDER BY extracted_on DESC) = 1
), pairs AS (
  SELECT k.name AS carrier, k.service_type, s.freight, d.decl.hold_hours AS hours, d.decl.cost AS dcost
  FROM shipments s JOIN car k ON k.carrier_id = s.carrier_id
  LEFT JOIN LATERAL (SELECT unnest(s.customs) AS decl) d ON true
)
SELECT carrier, service_type, CAST(count(*) AS BIGINT) AS shipments,
       {mean2('hours')} AS avg_hold_hours,
       {mean2('freight + coalesce(dcost, 0)')}
         AS avg_logistics_cost
FROM pairs GROUP BY 1, 2 ORDER BY 4 DESC NULLS FIRST
"""

FACT_SALES_AS_OF_SQL = _star("""
SELECT line_id, order_id, CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key, product_id,
       product_version, customer_id, customer_version, employee_id, employee_version, channel, tax_type, tax_pct,
       order_status, quantity, unit_price, discount_pct, gross,
       CAST(round(gross * discount_pct * 0.01, 2) AS DECIMAL(12,2)) AS discount,
       CAST(round(gross * (100 - discount_pct) * 0.01, 2) AS DECIMAL(12,2)) AS net,
       CAST(round(gross * (100 - discount_pct) * 0.01 * tax_rate_pct * 0.01, 2) AS DECIMAL(12,2)) AS tax,
       CAST(round(gross * (100 - discount_pct) * 0.01 * (100 + tax_rate_pct) * 0.01, 2) AS DECIMAL(12,2)) AS total,
       CAST(quantity * c AS DECIMAL(12,2)) AS line_cost,
       CAST(round(gross * (100 - discount_pct) * 0.01 - CAST(quantity * c AS DECIMAL(12,2)), 2) AS DECIMAL(12,2))
         AS line_margin
FROM sales_as_of_base
""")

FACT_INVENTORY_SQL = _star("SELECT * FROM fact_inventory")
FACT_COMMISSIONS_SQL = _star("SELECT * FROM fact_commissions")

FACT_PAYMENTS_SQL = _star("""
SELECT p.payment_id, p.invoice_id, i.order_id, i.invoice_no,
       CAST(strftime(p.paid_on, '%Y%m%d') AS INTEGER) AS paid_key,
       CAST(strftime(i.issued_on, '%Y%m%d') AS INTEGER) AS issued_key,
       CAST(strftime(i.due_on, '%Y%m%d') AS INTEGER) AS due_key,
       i.customer_id, c.version AS customer_version,
       CASE WHEN t.tax_type IS NULL THEN 'EXENTO' ELSE t.tax_type END AS tax_type,
       CAST(CASE WHEN t.tax_type IS NULL THEN 0 ELSE t.tax_pct END AS DECIMAL(5,2)) AS tax_pct,
       p.method, i.status AS invoice_status, p.amount, i.gross AS invoice_gross, i.tax_amount AS invoice_tax,
       i.total AS invoice_total, CAST(p.paid_on - i.issued_on AS INTEGER) AS days_to_pay
FROM (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1) p
JOIN invoices i ON i.invoice_id = p.invoice_id
JOIN dim_customer c ON c.customer_id = i.customer_id AND c.is_current
LEFT JOIN tax t ON t.tax_type = i.tax_type AND t.tax_pct = i.tax_pct
""")

MARGIN_BY_CATEGORY_TAX_NORMALIZED_SQL = """
WITH orders_cur AS (
  SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC) = 1
), lines AS (
  SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1
), prod AS (
  SELECT product_id, category.name AS category, cost.unit_cost AS unit_cost FROM product_master
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY extracted_on DESC) = 1
), x AS (
  SELECT p.category, i.tax_type,
         CAST(l.quantity * l.unit_price AS DECIMAL(12,2)) * (100 - coalesce(o.discount_pct, 0)) * 0.01 AS n,
         l.quantity * coalesce(p.unit_cost, 0) AS c
  FROM lines l JOIN orders_cur o ON o.order_id = l.order_id JOIN prod p ON p.product_id = l.product_id
  JOIN invoices i ON i.order_id = l.order_id AND i.tax_type IN ('IVA', 'IPSI', 'IGIC', 'EXENTO')
)
SELECT category, tax_type, CAST(sum(n) AS DECIMAL(38,6)) AS net, CAST(sum(c) AS DECIMAL(38,6)) AS cost,
       CAST(sum(n) - sum(c) AS DECIMAL(38,6)) AS margin
FROM x GROUP BY 1, 2 ORDER BY 1, 2
"""

SALES_BY_PROVINCE_NORMALIZED_SQL = f"""
WITH orders_cur AS (
  SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC) = 1
), lines AS (
  SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1
), prod AS (
  SELECT product_id, cost.unit_cost AS unit_cost FROM product_master
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY extracted_on DESC) = 1
), cust AS (
  SELECT customer_id, province FROM customer_master
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_on DESC) = 1
), x AS (
  SELECT c.province, l.order_id,
         CAST(l.quantity * l.unit_price AS DECIMAL(12,2)) * (100 - coalesce(o.discount_pct, 0)) * 0.01 AS n,
         l.quantity * coalesce(p.unit_cost, 0) AS cst, coalesce(s.freight, 0) AS freight
  FROM lines l JOIN orders_cur o ON o.order_id = l.order_id JOIN cust c ON c.customer_id = o.customer_id
  LEFT JOIN prod p ON p.product_id = l.product_id LEFT JOIN shipments s ON s.order_id = l.order_id
)
SELECT province, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(n) AS DECIMAL(38,6)) AS net,
       CAST(sum(cst) AS DECIMAL(38,6)) AS cost, CAST(sum(n) - sum(cst) AS DECIMAL(38,6)) AS margin,
       {mean2('freight')} AS avg_freight
FROM x GROUP BY 1 ORDER BY 3 DESC NULLS FIRST
"""

EMPLOYEE_RANKING_NORMALIZED_SQL = f"""
WITH orders_cur AS (
  SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC) = 1
), lines AS (
  SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1
), emp AS (
  SELECT employee_id, first_name || ' ' || last_name AS employee, territory FROM employee_master
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY extracted_on DESC) = 1
), x AS (
  SELECT e.employee, e.territory, l.order_id,
         CAST(l.quantity * l.unit_price AS DECIMAL(12,2)) * (100 - coalesce(o.discount_pct, 0)) * 0.01 AS n,
         k.amount
  FROM lines l JOIN orders_cur o ON o.order_id = l.order_id JOIN emp e ON e.employee_id = o.employee_id
  LEFT JOIN commissions k ON k.employee_id = o.employee_id AND k.order_id = l.order_id
)
SELECT employee, territory, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(n) AS DECIMAL(38,6)) AS net, CAST(sum(amount) AS DECIMAL(22,2)) AS commissions,
       CAST((CAST(sign(CAST(sum(amount) * 100 AS HUGEINT)) * sign(CAST(sum(n) * 1000000 AS HUGEINT))
              * ((abs(CAST(sum(amount) * 100 AS HUGEINT)) * 1000000 * 200
                  + abs(CAST(sum(n) * 1000000 AS HUGEINT)))
                 // nullif(2 * abs(CAST(sum(n) * 1000000 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01)
            AS DECIMAL(10,2)) AS commission_pct
FROM x GROUP BY 1, 2 ORDER BY 4 DESC NULLS FIRST
"""

CARRIER_LATENESS_NORMALIZED_SQL = f"""
WITH car AS (
  SELECT carrier_id, name, service_type FROM carrier_master
  QUALIFY row_number() OVER (PARTITION BY carrier_id ORDER BY extracted_on DESC) = 1
), pairs AS (
  SELECT k.name AS carrier, k.service_type, s.freight, d.decl.hold_hours AS hours, d.decl.cost AS dcost,
         CAST(s.delivered_on - s.estimated_on AS INTEGER) AS late
  FROM shipments s JOIN car k ON k.carrier_id = s.carrier_id
  LEFT JOIN LATERAL (SELECT unnest(s.customs) AS decl) d ON true
)
SELECT carrier, service_type, CAST(count(*) AS BIGINT) AS shipments,
       {mean2('hours')} AS avg_hold_hours, {mean2('freight + coalesce(dcost, 0)')} AS avg_logistics_cost,
       {mean2('late')} AS avg_late_days
FROM pairs GROUP BY 1, 2 ORDER BY 4 DESC NULLS FIRST
"""

CUSTOMER_ACTIVITY_SQL = _star("""
SELECT customer_id,
       CAST(coalesce(s.orders, 0) AS BIGINT) AS orders, CAST(coalesce(s.net, 0) AS DECIMAL(22,2)) AS net,
       CAST(coalesce(sh.shipments, 0) AS BIGINT) AS shipments, CAST(coalesce(sh.freight, 0) AS DECIMAL(22,2)) AS freight,
       CAST(coalesce(p.payments, 0) AS BIGINT) AS payments, CAST(coalesce(p.paid, 0) AS DECIMAL(22,2)) AS paid
FROM (SELECT customer_id, count(DISTINCT order_id) AS orders, sum(net) AS net FROM fact_sales GROUP BY 1) s
FULL JOIN (SELECT customer_id, count(*) AS shipments, sum(freight) AS freight FROM fact_shipments GROUP BY 1) sh
  USING (customer_id)
FULL JOIN (SELECT i.customer_id, count(*) AS payments, sum(p.amount) AS paid
           FROM (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1) p
           JOIN invoices i ON i.invoice_id = p.invoice_id
           JOIN dim_customer c ON c.customer_id = i.customer_id AND c.is_current GROUP BY 1) p
  USING (customer_id)
""")

REVENUE_ROLLUP_CALENDAR_SQL = _star("""
SELECT CASE grouping(y, q, m) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END
         AS level,
       CAST(y AS SMALLINT) AS year, CAST(q AS SMALLINT) AS quarter, CAST(m AS SMALLINT) AS month,
       CAST(sum(net) AS DECIMAL(22,2)) AS net
FROM (SELECT date_key // 10000 AS y, (date_key // 100 % 100 - 1) // 3 + 1 AS q, date_key // 100 % 100 AS m, net
      FROM fact_sales)
GROUP BY ROLLUP (y, q, m)
""")

CUSTOMER_DATA_ERASURE_SQL = _star("""
SELECT customer_id, version, CASE WHEN NOT erased THEN name END AS name, CASE WHEN NOT erased THEN email END AS email,
       CASE WHEN NOT erased THEN phone END AS phone, CASE WHEN NOT erased THEN address END AS address, city, province,
       CASE WHEN NOT erased THEN postal_code END AS postal_code, country, CASE WHEN NOT erased THEN tax_id END AS tax_id,
       segment, signup_date, valid_from, valid_to, is_current, erased
FROM (SELECT d.*, EXISTS (SELECT 1 FROM dim_customer c
                          WHERE c.customer_id = d.customer_id AND c.is_current AND c.segment = 'B2C'
                            AND c.signup_date <= DATE '2023-12-31')
             AND NOT EXISTS (SELECT 1 FROM order_headers o
                             WHERE o.customer_id = d.customer_id AND o.order_date > DATE '2023-12-31') AS erased
      FROM dim_customer d)
""")

# Query name -> the SQL stating its result.
QUERY_SQL = {
    "line_measures": LINE_MEASURES_SQL,
    "order_current_state": ORDER_CURRENT_STATE_SQL,
    "revenue_by_year_normalized": REVENUE_BY_YEAR_NORMALIZED_SQL,
    "revenue_by_quarter_normalized": REVENUE_BY_QUARTER_NORMALIZED_SQL,
    "row_count_audit": ROW_COUNT_AUDIT_SQL,
    "late_order_changes": LATE_ORDER_CHANGES_SQL,
    "dim_supplier": DIM_SUPPLIER_SQL,
    "dim_carrier": DIM_CARRIER_SQL,
    "dim_category": DIM_CATEGORY_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_employee": DIM_EMPLOYEE_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "fact_sales": FACT_SALES_SQL,
    "fact_shipments": FACT_SHIPMENTS_SQL,
    "revenue_by_year": REVENUE_BY_YEAR_SQL,
    "revenue_by_quarter": REVENUE_BY_QUARTER_SQL,
    "margin_by_category_tax": MARGIN_BY_CATEGORY_TAX_SQL,
    "margin_pct_by_category_tax": MARGIN_PCT_BY_CATEGORY_TAX_SQL,
    "sales_by_category": SALES_BY_CATEGORY_SQL,
    "units_by_supplier_product": UNITS_BY_SUPPLIER_PRODUCT_SQL,
    "customs_delay_by_carrier": CUSTOMS_DELAY_BY_CARRIER_SQL,
    "carrier_lateness": CARRIER_LATENESS_SQL,
    "customs_delay_by_carrier_normalized": CUSTOMS_DELAY_BY_CARRIER_NORMALIZED_SQL,
    "fact_sales_as_of": FACT_SALES_AS_OF_SQL,
    "fact_inventory": FACT_INVENTORY_SQL,
    "fact_payments": FACT_PAYMENTS_SQL,
    "fact_commissions": FACT_COMMISSIONS_SQL,
    "margin_by_category_tax_normalized": MARGIN_BY_CATEGORY_TAX_NORMALIZED_SQL,
    "sales_by_province_normalized": SALES_BY_PROVINCE_NORMALIZED_SQL,
    "employee_ranking_normalized": EMPLOYEE_RANKING_NORMALIZED_SQL,
    "carrier_lateness_normalized": CARRIER_LATENESS_NORMALIZED_SQL,
    "customer_activity": CUSTOMER_ACTIVITY_SQL,
    "revenue_rollup_calendar": REVENUE_ROLLUP_CALENDAR_SQL,
    "customer_data_erasure": CUSTOMER_DATA_ERASURE_SQL,
}
