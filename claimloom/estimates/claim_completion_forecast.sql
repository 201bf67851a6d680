-- uses: source_a_rows
WITH known AS (
    SELECT
        CAST(strftime(claim_date, '%Y%m') AS INTEGER) AS month,
        date_diff('month', claim_date, max(received_at) OVER ()) AS age,
        date_diff('month', claim_date, received_at) AS lag,
        date_diff('month', min(received_at) OVER (), claim_date) >= 0 AS was_watched
    FROM source_a_rows
    QUALIFY age >= 0
),
steps AS (
    SELECT step, count(*) FILTER (lag <= step) / nullif(count(*) FILTER (lag < step), 0) AS growth
    FROM (SELECT lag, unnest(generate_series(1, age)) AS step FROM known WHERE was_watched)
    GROUP BY step
),
months AS (
    SELECT
        month,
        count(*) AS received_rows,
        (SELECT coalesce(product(growth), 1) FROM steps WHERE step > age) AS to_come
    FROM known
    GROUP BY month, age
)
SELECT month, received_rows, 1 / to_come AS completeness, received_rows * to_come AS projected_rows
FROM months
