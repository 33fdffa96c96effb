-- uses: dated_segments
SELECT customer_id, risk_segment FROM dated_segments
