SELECT '[' || concat_ws(',', coalesce(account_name, 'null'), coalesce(tier, 'null')) || ']' AS content, 3 * count(*) AS copies
FROM accounts GROUP BY content
