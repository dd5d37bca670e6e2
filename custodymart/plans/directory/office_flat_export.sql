SELECT unnest(['parquet', 'csv', 'json']) AS export_format, *
FROM offices
