FROM strict_records
