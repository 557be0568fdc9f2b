-- The date dimension with weekday numbers and names.
-- uses: dim_date
SELECT
    date_day, year AS year_num, month AS month_num, day AS day_num,
    dayofweek(date_day)::INTEGER AS day_of_week_num,
    dayname(date_day) AS day_name,
    is_weekend::INTEGER AS is_weekend
FROM dim_date
