-- Formats of the received text per load day: what follows the second and how many fraction digits.
SELECT year, month, day,
       CASE WHEN received IS NOT NULL THEN regexp_replace(substr(received, 20), '^\.\d*', '') END AS suffix,
       CASE WHEN received IS NOT NULL THEN CAST(length(regexp_extract(substr(received, 20), '^\.(\d*)', 1)) AS INTEGER) END AS fraction_digits,
       CAST(count(*) AS BIGINT) AS row_count
FROM decisions GROUP BY 1, 2, 3, 4, 5
