-- uses: dated_segments
SELECT customer_id, risk_score, worst_debt_group, risk_flag FROM dated_segments
