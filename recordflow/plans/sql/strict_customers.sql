FROM strict_customers
