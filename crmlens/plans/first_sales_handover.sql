-- Per lead that reached an SDR, the first one, and the first sales owner after that.
WITH owner AS (
    SELECT DISTINCT ON (Id) Id, LeadId, CreatedDate, NewValue FROM lead_history
    WHERE Field IN ('Owner', 'ownerAssignment') AND DataType = 'EntityId' AND LeadId IS NOT NULL AND CreatedDate IS NOT NULL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY LeadId ORDER BY CreatedDate, Id) AS place,
           NewValue IN (SELECT Id FROM sales_member WHERE Team = 'SDR Owner') AS sdr,
           NewValue IN (SELECT Id FROM sales_member WHERE Team = 'Sales Owner') AS sales
    FROM owner
),
first_sdr AS (SELECT * FROM placed WHERE sdr QUALIFY row_number() OVER (PARTITION BY LeadId ORDER BY place) = 1),
first_sales AS (
    SELECT p.* FROM placed p JOIN first_sdr s ON s.LeadId = p.LeadId AND p.place > s.place WHERE p.sales
    QUALIFY row_number() OVER (PARTITION BY p.LeadId ORDER BY p.place) = 1
)
SELECT s.LeadId, s.NewValue AS sdr_owner, s.CreatedDate AS sdr_at, o.NewValue AS sales_owner, o.CreatedDate AS sales_at,
       date_diff('second', s.CreatedDate, o.CreatedDate) AS wait_seconds
FROM first_sdr s LEFT JOIN first_sales o ON o.LeadId = s.LeadId
