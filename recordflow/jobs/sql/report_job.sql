FROM summary WHERE total_books_borrowed > 2
