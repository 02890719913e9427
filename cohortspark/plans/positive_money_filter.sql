-- uses: first_year_cohort
-- Cohort rows without zero or negative revenue or cost; NULL amounts keep the row.
SELECT client_id, revenue, cost
FROM first_year_cohort
WHERE coalesce(revenue > 0, true) AND coalesce(cost > 0, true)
