SELECT step::BIGINT AS step, function_name, action, records::BIGINT AS records_effected
FROM (
    SELECT 1, 'load_and_clean_csv', 'loans.csv loaded rows', count(*) FROM loans_raw
    UNION ALL SELECT 2, 'load_and_clean_csv', 'loans.csv columns renamed', 6
    UNION ALL SELECT 3, 'load_and_clean_csv', 'loans.csv filtered rows',
        count(*) - count(book_pk) FROM loan_rows
    UNION ALL SELECT 4, 'load_and_clean_csv', 'loans.csv rows with pk violation',
        count(*) - count(DISTINCT book_pk) FROM loans
    UNION ALL SELECT 5, 'load_and_clean_csv', 'customers.csv loaded rows', count(*) FROM customers_raw
    UNION ALL SELECT 6, 'load_and_clean_csv', 'customers.csv columns renamed', 2
    UNION ALL SELECT 7, 'load_and_clean_csv', 'customers.csv filtered rows',
        count(*) - count(customer_pk) FROM customer_rows
    UNION ALL SELECT 8, 'load_and_clean_csv', 'customers.csv rows with pk violation',
        count(*) - count(DISTINCT customer_pk) FROM customers
    UNION ALL SELECT 9, 'remove_quotes_from_field', 'column book_checkout bad data cleaned',
        coalesce(sum(quotes), 0) FROM loans
    UNION ALL SELECT 10, 'flag_returned_before_checkout',
        'returned_before_checkout flagged as returned before checkout',
        count(*) FROM loans WHERE borrow_duration < 0
    UNION ALL SELECT 11, '_save_to_sql', 'books_with_customer saved to SQL', count(*) FROM detail
    UNION ALL SELECT 12, '_save_to_csv', 'books_with_customer saved to CSV', count(*) FROM detail
) AS entries(step, function_name, action, records)
