-- Works out for every day which line would start there and where the next would, then follows
-- that chain from each patient's first day.
-- uses: therapy_days
WITH RECURSIVE days AS (
    SELECT *, day - lag(day) OVER (PARTITION BY patient_id ORDER BY day) AS pause FROM therapy_days
),
regimens AS (
    SELECT patient_id, opening.day AS start_date, list_distinct(flatten(list(given.agents))) AS regimen
    FROM days AS opening
    JOIN days AS given USING (patient_id)
    WHERE given.day - opening.day BETWEEN 0 AND 27
    GROUP BY ALL
),
possible AS (
    SELECT
        regimens.*,
        min(day) FILTER (
            day - start_date > 27 AND (pause > 90 OR NOT list_has_all(regimen, agents))
        ) AS next_start
    FROM regimens
    JOIN days USING (patient_id)
    GROUP BY ALL
),
chain AS (
    SELECT *, 1 AS line_number
    FROM possible
    WHERE (patient_id, start_date) IN (SELECT (patient_id, day) FROM days WHERE day_number = 1)
    UNION ALL
    SELECT possible.*, line_number + 1
    FROM chain
    JOIN possible ON possible.patient_id = chain.patient_id AND possible.start_date = chain.next_start
)
SELECT
    patient_id,
    line_number,
    start_date,
    max(day) AS end_date,
    array_to_string(list_sort(regimen), '+') AS regimen,
    count(*) AS therapy_days
FROM chain
JOIN days USING (patient_id)
WHERE day >= start_date AND day < coalesce(next_start, 'infinity')
GROUP BY patient_id, line_number, start_date, chain.regimen
