-- uses: care_worklist
SELECT s.manager_id, manager_name, department, count(*) AS customers, sum(t) AS total_value,
       count(*) FILTER (s.final_segmentation_priority <= 5) AS at_risk_customers,
       count(*) FILTER (action = 'retention') AS retention_calls,
       count(*) FILTER (action = 'expansion') AS expansion_calls,
       count(*) FILTER (action = 'activation') AS activation_calls
FROM dated_segments s LEFT JOIN managers USING (manager_id) LEFT JOIN care_worklist USING (customer_id)
GROUP BY 1, 2, 3
