-- The monthly files that a warehouse is first built from.
SELECT unnest(['2024-01', '2024-02', '2024-03'])
