SELECT DISTINCT exported_at, id, books, book_checkout, book_returned, days_allowed_to_borrow,
       customer_id
FROM delivered_loans
