-- Balance lines whose net revenue differs from revenue minus cost.
SELECT balance_id, shipment_id, CAST(net_revenue_usd - (revenue_usd - cost_usd) AS DECIMAL(16, 2)) AS difference
FROM balances
WHERE net_revenue_usd <> revenue_usd - cost_usd
