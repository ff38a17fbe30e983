WITH charged AS (
    SELECT * FROM trip_log WHERE price > 0 AND NOT isnan(price) AND trim(reason, ' ') <> ''
), earliest AS (
    SELECT DISTINCT ON (driver) driver, price, "user" AS rider
    FROM charged
    ORDER BY driver, updated_at NULLS LAST, line_no
)
SELECT driver, price, split_part(locale, '-', 2) AS locale_country
FROM earliest LEFT JOIN riders ON id = rider
