-- uses: first_year_cohort
-- Raw segment values among cohort clients, NULL included, with client counts.
SELECT segment, count(*) AS clients
FROM first_year_cohort
GROUP BY segment
