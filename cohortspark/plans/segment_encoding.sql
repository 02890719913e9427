-- Key merged into Enterprise, Unknown to NULL, then the four ordered segments as 0..3.
SELECT account_id,
       CASE segment WHEN 'Emerging' THEN 0 WHEN 'SMB' THEN 1 WHEN 'Mid-Market' THEN 2
                    WHEN 'Enterprise' THEN 3 WHEN 'Key' THEN 3 END AS segment_code
FROM accounts
