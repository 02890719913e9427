-- Distinct confirmed account-to-bill pairs with their best confirmed match score.
SELECT account_id, bill_id, max(match_score) AS best_score
FROM matches
WHERE is_confirmed
GROUP BY account_id, bill_id
