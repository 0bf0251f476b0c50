-- Accounts whose e-mail repeats another's once case and outer spaces are ignored.
WITH k AS (SELECT id, email, lower(trim(email)) AS login_key FROM accounts),
s AS (SELECT login_key, count(*) AS n_accounts, min(id) AS first_id FROM k GROUP BY login_key HAVING count(*) > 1)
SELECT id, email, login_key, n_accounts, first_id FROM k JOIN s USING (login_key)
