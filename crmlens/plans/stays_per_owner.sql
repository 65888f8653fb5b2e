-- How long leads stay with each owner.
WITH owner AS (
    SELECT DISTINCT ON (Id) Id, LeadId, CreatedDate, NewValue FROM lead_history
    WHERE Field IN ('Owner', 'ownerAssignment') AND DataType = 'EntityId'
      AND LeadId IS NOT NULL AND CreatedDate IS NOT NULL AND NewValue IS NOT NULL
),
steps AS (SELECT *, lag(NewValue) OVER (PARTITION BY LeadId ORDER BY CreatedDate, Id) AS had FROM owner),
stays AS (
    SELECT *, lead(CreatedDate) OVER (PARTITION BY LeadId ORDER BY CreatedDate, Id) AS ended
    FROM steps WHERE had IS DISTINCT FROM NewValue
)
SELECT s.NewValue AS owner_id, any_value(u.Name) AS name, count(DISTINCT LeadId) AS n_leads, count(ended) AS n_ended,
       sum(date_diff('second', s.CreatedDate, ended))::BIGINT AS total_seconds,
       max(date_diff('second', s.CreatedDate, ended)) AS longest_seconds, count(*) - count(ended) AS n_running
FROM stays s LEFT JOIN crm_user u ON u.Id = s.NewValue
GROUP BY s.NewValue
