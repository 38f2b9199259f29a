-- For use inside a statement that has a churn_score.
SELECT coalesce(arg_max(label, lowest), 'Active')
FROM (VALUES ('At Risk', 35), ('High Risk', 60), ('Churned', 80)) AS segments (label, lowest)
WHERE lowest <= churn_score
