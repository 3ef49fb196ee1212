WITH
-- The terms in which the other definitions are written.
tokens AS (
    SELECT ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS missing
),
all_loan_rows AS NOT MATERIALIZED (
    SELECT source.*,
           CASE WHEN id NOT IN missing THEN id END AS id_text,
           CASE WHEN books NOT IN missing THEN books END AS book_name,
           CASE WHEN book_checkout NOT IN missing THEN book_checkout END AS checkout_text,
           CASE WHEN book_returned NOT IN missing THEN book_returned END AS returned_text,
           CASE WHEN days_allowed_to_borrow NOT IN missing THEN days_allowed_to_borrow
           END AS maximum_days_to_borrow,
           CASE WHEN customer_id NOT IN missing THEN customer_id END AS customer_text,
           TRY_CAST(regexp_extract(id, '^ *([+-]?\d+)(\.0+)? *$', 1) AS BIGINT) AS book_pk,
           TRY_CAST(regexp_extract(customer_id, '^ *([+-]?\d+)(\.0+)? *$', 1) AS BIGINT) AS book_customer_fk,
           TRY_CAST(regexp_extract(id, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS BIGINT) AS truncated_id,
           TRY_CAST(regexp_extract(customer_id, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS BIGINT) AS truncated_customer,
           replace(book_checkout, '"', '') AS unquoted,
           length(book_checkout) - length(unquoted) AS quotes,
           regexp_replace(unquoted, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS cleaned,
           CASE WHEN regexp_full_match(cleaned, '\d\d?/\d\d?/\d{4}') AND cleaned NOT LIKE '%/0000'
                THEN try_strptime(cleaned, '%d/%m/%Y')::DATE END AS book_checkout_date,
           CASE WHEN regexp_full_match(book_returned, '\d\d?/\d\d?/\d{4}') AND book_returned NOT LIKE '%/0000'
                THEN try_strptime(book_returned, '%d/%m/%Y')::DATE END AS book_returned_date,
           CASE WHEN cleaned = unquoted THEN book_checkout_date END AS strict_checkout_date,
           lower(trim(regexp_replace(days_allowed_to_borrow, '[\t-\r\x{85}\pZ]', ' ', 'g'), ' ')) AS period,
           CASE WHEN period LIKE '%week%' THEN 7 WHEN period LIKE '%day%' THEN 1 END AS unit_days,
           CASE WHEN regexp_full_match(split_part(period, ' ', 1), '[+-]?[0-9]{1,9}')
                THEN unit_days * TRY_CAST(split_part(period, ' ', 1) AS BIGINT) END AS max_borrow_days,
           book_returned_date - book_checkout_date AS borrow_duration,
           coalesce(borrow_duration > max_borrow_days, false) AS returned_overdue,
           coalesce(borrow_duration < 0, false) AS returned_before_checkout,
           nullif(lower(trim(regexp_replace(book_name, '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ')), '') AS title,
           coalesce(left(book_checkout_date::VARCHAR, 7), 'unknown') AS checkout_month,
           list_count([book_name, checkout_text, returned_text, maximum_days_to_borrow]) = 4
               AND list_count([truncated_id, truncated_customer]) = 2 AS is_strict
    FROM (FROM loan_deliveries UNION ALL BY NAME FROM loans_raw) AS source, tokens
),
all_customer_rows AS NOT MATERIALIZED (
    SELECT row_id, exported_at, customer_id,
           TRY_CAST(regexp_extract(customer_id, '^ *([+-]?\d+)(\.0+)? *$', 1) AS BIGINT) AS customer_pk,
           TRY_CAST(regexp_extract(customer_id, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS BIGINT) AS truncated_customer,
           CASE WHEN customer_name NOT IN missing THEN customer_name END AS customer_name
    FROM (FROM customer_deliveries UNION ALL BY NAME FROM customers_raw), tokens
),
loan_rows AS (FROM all_loan_rows WHERE row_id IS NULL),
loans AS (FROM loan_rows WHERE book_pk IS NOT NULL),
delivered_rows AS (FROM all_loan_rows WHERE row_id IS NOT NULL),
delivered_loans AS (FROM delivered_rows WHERE book_pk IS NOT NULL),
latest_loans AS (
    FROM delivered_loans
    QUALIFY row_number() OVER (
        PARTITION BY book_pk ORDER BY exported_at DESC NULLS LAST, row_id DESC) = 1
),
current_loans AS (FROM latest_loans UNION ALL FROM loans ANTI JOIN latest_loans USING (book_pk)),
customer_rows AS (FROM all_customer_rows WHERE row_id IS NULL),
customers AS (SELECT customer_pk, customer_name FROM customer_rows WHERE customer_pk IS NOT NULL),
first_names AS (SELECT customer_pk, min(customer_name) AS customer_name FROM customers GROUP BY ALL),
delivered_customers AS (FROM all_customer_rows WHERE row_id IS NOT NULL AND customer_pk IS NOT NULL),
detail AS (FROM loans LEFT JOIN customers ON book_customer_fk = customer_pk),
summary AS (
    SELECT customer_pk, customer_name, count(*) AS total_books_borrowed,
           min(book_checkout_date) AS first_checkout_date, max(book_returned_date) AS last_return_date
    FROM detail WHERE customer_name IS NOT NULL GROUP BY ALL
),
strict_loans AS (
    SELECT truncated_id AS id, books, strict_checkout_date AS book_checkout,
           book_returned_date AS book_returned, 14::BIGINT AS days_allowed_to_borrow,
           truncated_customer AS customer_id,
           book_returned_date - strict_checkout_date AS loan_duration_days,
           CASE WHEN loan_duration_days > 14 THEN 'Yes' ELSE 'No' END AS overdue,
           coalesce(loan_duration_days < 0, false) AS date_error
    FROM loan_rows WHERE is_strict
),
strict_customers AS (
    SELECT truncated_customer AS customer_id, customer_name
    FROM customer_rows WHERE truncated_customer IS NOT NULL AND customer_name IS NOT NULL
),
strict_records AS (
    SELECT strict_loans.*, coalesce(customer_name, 'Unknown Customer') AS customer_name
    FROM strict_loans LEFT JOIN strict_customers USING (customer_id)
)
