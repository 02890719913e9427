-- E-commerce platform terms matched literally and case-sensitively; other partners only when none matches.
WITH f AS (
  SELECT account_id, partners,
         coalesce(contains(partners, 'CartForge') OR contains(partners, 'Shopwell Plus')
                  OR contains(partners, 'StoreLoom') OR contains(partners, 'Vendora Commerce'), false) AS uses_ecommerce
  FROM accounts
)
SELECT account_id, uses_ecommerce, partners IS NOT NULL AND NOT uses_ecommerce AS has_other_partners
FROM f
