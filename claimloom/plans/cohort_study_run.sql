-- uses: new_patients
SELECT month, count(*) AS pat_count FROM new_patients GROUP BY month ORDER BY month
