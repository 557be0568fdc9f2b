-- The pickup dates that occur, with their calendar fields.
-- uses: silver_trips
SELECT
    pickup_date AS date_day,
    year(pickup_date)::INTEGER AS year,
    month(pickup_date)::INTEGER AS month,
    day(pickup_date)::INTEGER AS day,
    strftime(pickup_date, '%W') AS week_of_year,
    isodow(pickup_date) >= 6 AS is_weekend
FROM silver_trips
GROUP BY pickup_date
