-- uses: diagnosed_patients
WITH distances AS (
    SELECT 'calendar' AS month_rule, month, months_before AS distance FROM diagnosed_patients
    UNION ALL
    SELECT 'whole', month, months_before - if(day(init_date) < day(first_claim_date), 1, 0)
    FROM diagnosed_patients
)
SELECT month_rule, min_months, month, count(*) AS pat_count
FROM (SELECT *, unnest([0, 1, 3, 6, 12]) AS min_months FROM distances)
WHERE distance >= min_months
GROUP BY ALL
