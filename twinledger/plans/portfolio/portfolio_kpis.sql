-- uses: dated_ratios, today
SELECT (FROM today) AS as_of_date, count(*) AS customers,
       coalesce(sum(current_deposit_balance), 0) AS deposits, coalesce(sum(current_loan_balance), 0) AS loans,
       coalesce(sum(total_relationship_value), 0) AS total_value, coalesce(sum(net_position), 0) AS net_position
FROM dated_ratios
