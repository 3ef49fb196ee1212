WITH ranked AS (
    SELECT checkout_month, year(book_checkout_date) * 12 + month(book_checkout_date) AS month_no,
           title, count(*) AS loan_count,
           row_number() OVER (PARTITION BY checkout_month ORDER BY loan_count DESC, title) AS place
    FROM loans WHERE book_checkout_date IS NOT NULL AND title IS NOT NULL
    GROUP BY checkout_month, month_no, title
)
SELECT chart.checkout_month, chart.place, chart.title, chart.loan_count,
       earlier.place AS previous_place
FROM ranked AS chart
LEFT JOIN ranked AS earlier ON earlier.title = chart.title AND earlier.month_no = chart.month_no - 1
WHERE chart.place <= 10
