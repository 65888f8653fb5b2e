-- Roster ids listed more than once.
SELECT Id, count(*) AS n_rows, count(DISTINCT Team) AS n_teams, count(DISTINCT Name) AS n_names
FROM sales_member GROUP BY 1 HAVING count(*) >= 2
