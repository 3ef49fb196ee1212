FROM strict_loans
