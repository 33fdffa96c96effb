-- uses: care_worklist
SELECT action, count(*) AS customers, sum(total_relationship_value) AS total_value
FROM care_worklist JOIN dated_segments USING (customer_id)
GROUP BY 1
