-- uses: clean_modelling_table
-- Every modelling row with a revenue predicted at the mean revenue.
SELECT client_id, CAST(revenue AS DOUBLE) AS revenue,
       avg(CAST(revenue AS DOUBLE)) OVER () AS prediction
FROM clean_modelling_table
WHERE revenue IS NOT NULL
