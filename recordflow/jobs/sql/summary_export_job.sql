SELECT unnest(['sql', 'csv']) AS sink, * FROM summary
