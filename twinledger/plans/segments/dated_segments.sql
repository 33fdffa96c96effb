-- Every customer on each of `days`, under each row of `limits`. In every classification the first true condition wins.
-- d, l and t are deposits, loans and their total; q and y the total's quarter and year averages.
-- uses: dated_ratios, default_limits as limits
WITH measured AS (
    SELECT *, current_deposit_balance AS d, current_loan_balance AS l, total_relationship_value AS t,
           num_products AS p, num_product_group AS g, relationship_tenure_days AS age,
           num_active_accounts > 0 AS live,
           has_collateral_loan = 1 AS secured,
           total_relationship_value >= value_floor AS rich,
           worst_debt_group >= bad_group OR coalesce(risk_score < safe_score, false) AS high,
           worst_debt_group < bad_group AND coalesce(risk_score >= safe_score, false) AS low,
           y > 0 AND q > 1.2 * y
               OR avg_deposit_balance_365d > 0 AND avg_deposit_balance_90d > 1.2 * avg_deposit_balance_365d
               OR avg_loan_balance_365d > 0 AND avg_loan_balance_90d > 1.2 * avg_loan_balance_365d AS rising,
           num_closed_accounts_90d > 0 AND y > 0 AND q < 0.95 * y AS slipping
    FROM dated_ratios JOIN limits ON true
),
classed AS (
    SELECT *,
           CASE WHEN least(d, l) > 100_000_000_000 THEN 'Large Dual Relationship'
                WHEN d > 100_000_000_000 THEN 'Large Deposit Customer'
                WHEN l > 100_000_000_000 THEN 'Large Loan Customer'
                WHEN t > 100_000_000_000 THEN 'Large Relationship'
                WHEN t > 10_000_000_000 THEN 'High Relationship'
                WHEN t > 5_000_000_000 THEN 'Medium Relationship'
                WHEN t > 1_000_000_000 THEN 'Low Relationship'
                WHEN t > 100_000_000 THEN 'Mass Relationship'
                ELSE 'Very Low Relationship' END AS value_segment,
           CASE WHEN d < 0 OR l < 0 OR t = 0 THEN 'No Financial Relationship'
                WHEN l = 0 THEN 'Deposit Only'
                WHEN d = 0 THEN 'Loan Only'
                WHEN abs(d - l) <= 0.20 * t THEN 'Balanced Relationship'
                WHEN d >= 0.60 * t THEN 'Liquidity Surplus Customer'
                WHEN l >= 0.90 * t THEN 'Leverage-Oriented Customer'
                ELSE 'Dual Relationship' END AS relationship_segment,
           CASE WHEN g >= 3 AND p >= 4 THEN 'Multi-Product Relationship'
                WHEN g = 1 AND p <= 2 THEN 'Single Product Group Customer'
                WHEN g <= 2 AND p >= 3 THEN 'Shallow Product Group Customer'
                WHEN g = 0 OR p = 0 THEN 'No Product Customer'
                ELSE 'Standard Relationship' END AS product_segment,
           CASE WHEN NOT live THEN 'Closed Account'
                WHEN age <= 90 THEN 'New to Bank'
                WHEN age <= 365 THEN 'Forming Relationship'
                WHEN y = 0 THEN 'Dormant Relationship'
                WHEN y < 0 THEN 'Undetermined'
                WHEN q >= 1.20 * y THEN 'Growing'
                WHEN q >= 0.85 * y THEN 'Stable / Maintaining'
                WHEN q >= 0.50 * y THEN 'Shrinking'
                ELSE 'Sharply Declining' END AS life_cycle_segment,
           CASE WHEN high THEN 'High Risk Identified'
                WHEN low THEN 'Low Risk Identified'
                ELSE 'No Risk Score' END AS risk_flag,
           if(rich, 'High Value Identified', 'Low Value Identified') AS value_flag,
           CASE WHEN high THEN if(rich, 'High Value - High Risk', 'Low Value - High Risk')
                WHEN low THEN if(rich, 'High Value - Low Risk', 'Low Value - Low Risk')
                ELSE 'Unscored Risk' END AS risk_segment
    FROM measured
),
described AS (
    SELECT *,
           relationship_segment IN ('Deposit Only', 'Liquidity Surplus Customer') AS saver,
           relationship_segment IN ('Loan Only', 'Leverage-Oriented Customer') AS borrower,
           relationship_segment = 'Balanced Relationship' AS balanced,
           product_segment IN ('Single Product Group Customer', 'Shallow Product Group Customer') AS narrow,
           product_segment = 'Multi-Product Relationship' AS broad,
           product_segment = 'No Product Customer' AS idle,
           life_cycle_segment IN ('New to Bank', 'Forming Relationship') AS young,
           life_cycle_segment = 'Forming Relationship' AS forming,
           life_cycle_segment = 'Growing' AS growing,
           life_cycle_segment IN ('Shrinking', 'Sharply Declining') AS declining,
           life_cycle_segment = 'Dormant Relationship' AS dormant
    FROM classed
),
-- Each rule is a priority, its label and its condition.
matched AS (
    SELECT *, list_filter([
        (1, 'Risk - Needs Bad Debt Provision',
            l > 0 AND (worst_debt_group >= bad_group OR high AND rich AND NOT secured)),
        (2, 'Risk - Needs Re-appraisal', l > 0 AND high AND NOT secured),
        (3, 'Risk with Collateral - Needs Control', l > 0 AND high AND rich),
        (4, 'Potential Risk - Deposit Customer', l = 0 AND high AND saver),
        (5, 'Potential Risk - No Product Relationship', l = 0 AND high),
        (6, 'High Value Customer - Needs Retention', rich AND low AND live AND (declining OR slipping)),
        (7, 'High Value Customer - Needs Relationship Expansion', rich AND low AND live AND narrow),
        (8, 'Stable High Value Customer', rich),
        (9, 'High Potential New Customer', low AND young AND rising),
        (10, 'Cross-sell Potential Customer', low AND live AND narrow),
        (11, 'Passive Customer - No Product Used', low AND forming AND idle),
        (12, 'New Customer - Building Relationship', low AND young),
        (13, 'Mature Customer', growing),
        (14, 'Deep Relationship Customer - Needs Maintenance', live AND broad),
        (15, 'Stable Balanced Relationship Customer', live AND balanced),
        (16, 'Deposit-Leaning Customer', live AND saver),
        (17, 'Loan-Leaning Customer', live AND borrower),
        (18, 'Dormant Relationship Customer', dormant AND regexp_full_match(lower(status), 'active *')),
        (19, 'Closed / Inactive', dormant OR NOT live AND d = 0 AND l = 0),
        (20, 'Base Customer / Standard Relationship', true)
    ]::STRUCT(priority INTEGER, label VARCHAR, holds BOOLEAN)[], lambda rule: rule.holds) AS satisfied
    FROM described
)
SELECT *, satisfied[1].priority AS final_segmentation_priority, satisfied[1].label AS final_segmentation
FROM matched
