-- uses: closing_dates as days, dated_segments
SELECT day AS as_of_date, final_segmentation_priority, count(*) AS customers,
       sum(current_deposit_balance) AS deposits, sum(current_loan_balance) AS loans
FROM dated_segments
GROUP BY ALL
