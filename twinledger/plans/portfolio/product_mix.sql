-- uses: dated_segments
SELECT product_segment, count(*) AS customers, count(*) / (SELECT count(*) FROM customers) AS share
FROM dated_segments
GROUP BY 1
