-- uses: median_impute, clean_modelling_table
-- Modelling rows with a revenue and their imputed annual volume and look-back value.
SELECT m.client_id, CAST(c.revenue AS DOUBLE) AS y, m.annual_volume AS x1, m.prior_value AS x2
FROM median_impute m
JOIN clean_modelling_table c ON c.client_id = m.client_id
WHERE c.revenue IS NOT NULL
