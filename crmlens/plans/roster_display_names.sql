-- One name per exact roster id: the name on its latest sheet row.
SELECT Id, Name FROM (SELECT Id, Name, row_number() OVER (PARTITION BY Id ORDER BY _ DESC) AS rn FROM sales_member)
WHERE rn = 1
