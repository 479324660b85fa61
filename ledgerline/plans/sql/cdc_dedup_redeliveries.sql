-- One row per change with its number of copies.
SELECT *, count(*) AS copies FROM account_changes GROUP BY ALL
