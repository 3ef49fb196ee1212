WITH calendar AS (
    SELECT unnest(generate_series(min(received_at)::DATE, max(received_at)::DATE, INTERVAL 1 DAY))::DATE
        AS today
    FROM loan_deliveries
),
states AS (
    SELECT book_pk, today, row_id, book_customer_fk, returned_text IS NULL AS still_out,
           today - book_checkout_date - max_borrow_days AS days_late
    FROM calendar JOIN delivered_loans ON received_at::DATE <= today
    QUALIFY row_number() OVER (
        PARTITION BY book_pk, today ORDER BY exported_at DESC NULLS LAST, row_id DESC) = 1
)
SELECT book_pk, today AS alert_date, row_id, book_customer_fk, days_late
FROM states
WHERE still_out AND days_late > 0
QUALIFY today = min(today) OVER (PARTITION BY book_pk)
