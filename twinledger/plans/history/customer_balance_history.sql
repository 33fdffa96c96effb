-- uses: closing_dates as days, dated_ratios
SELECT customer_id, day AS snapshot_date, current_deposit_balance AS deposits, current_loan_balance AS loans,
       deposits - lag(current_deposit_balance) OVER so_far AS deposit_change, deposit_trend_ratio,
       (max(current_deposit_balance) OVER so_far - deposits)
           / nullif(greatest(max(current_deposit_balance) OVER so_far, 0), 0) AS drawdown
FROM dated_ratios
WINDOW so_far AS (PARTITION BY customer_id ORDER BY day)
