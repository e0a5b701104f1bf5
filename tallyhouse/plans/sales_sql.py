"""The sales cleaning rules stated in plain SQL, for cross-checks.

``SALES_TYPED_SQL`` flattens and types every landing record exactly as
``operators.sales.to_raw`` does; ``SALES_VALIDATED_SQL`` adds the cleaned
customer id, the filled discount and the ordered data-quality reasons, as
``operators.sales.validate`` does. Both read the view ``sale_drops``.
"""

HMS = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
DATE_CANON_SQL = f"""
CASE
  WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {HMS}') THEN date_text
  WHEN regexp_full_match(date_text, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} {HMS}') THEN replace(date_text, '/', '-')
  WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{HMS}Z')
    THEN substr(date_text, 1, 10) || ' ' || substr(date_text, 12, 8)
  WHEN regexp_full_match(date_text, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
    THEN substr(date_text, 7, 4) || '-' || substr(date_text, 1, 2) || '-' || substr(date_text, 4, 2) || ' 00:00:00'
  WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN date_text || ' 00:00:00'
END"""

DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"

SALES_TYPED_SQL = f"""
SELECT *,
  concat_ws(',',
    CASE WHEN price_text IS NOT NULL AND price IS NULL THEN 'price' END,
    CASE WHEN quantity_text IS NOT NULL AND quantity IS NULL THEN 'quantity' END,
    CASE WHEN discount_text IS NOT NULL AND discount IS NULL THEN 'discount' END,
    CASE WHEN date_text IS NOT NULL AND date IS NULL THEN 'date' END) AS parse_errors
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(price_text, '{DECIMAL_RE}') THEN TRY_CAST(price_text AS DECIMAL(10,2)) END AS price,
    CASE WHEN regexp_full_match(quantity_text, '[+-]?[0-9]+') THEN TRY_CAST(quantity_text AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(discount_text, '{DECIMAL_RE}') THEN TRY_CAST(discount_text AS DECIMAL(5,2)) END
      AS discount,
    TRY_CAST({DATE_CANON_SQL} AS TIMESTAMP) AS date
  FROM (
    SELECT transaction_id, customer_id, product.id AS product_id, product.name AS product_name,
           product.category AS category, product.price AS price_text, quantity AS quantity_text,
           discount AS discount_text, date AS date_text, region,
           landed_at AS insert_date, landing_file AS source_file, file_pos AS source_pos
    FROM sale_drops))
"""

SALES_VALIDATED_SQL = f"""
SELECT *,
  concat_ws('; ',
    CASE WHEN transaction_id IS NULL THEN 'Missing transaction_id' END,
    CASE WHEN customer_id IS NULL THEN 'Missing customer_id' END,
    CASE WHEN price IS NULL THEN 'Missing price' END,
    CASE WHEN quantity <= 0 THEN 'Invalid quantity' END,
    CASE WHEN discount < 0 OR discount > 1 THEN 'Invalid discount' END,
    CASE WHEN price_text IS NOT NULL AND price IS NULL THEN 'Unparsable price' END,
    CASE WHEN quantity_text IS NOT NULL AND quantity IS NULL THEN 'Unparsable quantity' END,
    CASE WHEN discount_text IS NOT NULL AND discount_parsed IS NULL THEN 'Unparsable discount' END,
    CASE WHEN date_text IS NOT NULL AND date IS NULL THEN 'Unparsable date' END) AS dq_errors
FROM (
  SELECT * EXCLUDE (customer_id, discount),
    customer_id AS raw_customer_id,
    CASE WHEN regexp_matches(customer_id, 'C[0-9]+') THEN regexp_extract(customer_id, 'C[0-9]+') END
      AS customer_id,
    discount AS discount_parsed,
    CASE WHEN discount_text IS NULL THEN CAST(0 AS DECIMAL(5,2)) ELSE discount END AS discount
  FROM ({SALES_TYPED_SQL}))
"""

SALES_COLUMNS_SQL = ("transaction_id, customer_id, product_id, product_name, category, price, quantity, "
                     "discount, date, region")
