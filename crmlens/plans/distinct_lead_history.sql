-- One lead history row per Id.
SELECT DISTINCT ON (Id) * FROM lead_history
