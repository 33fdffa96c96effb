-- uses: portfolio_report, profile_report, risk_report, care_report, today
SELECT page, measure, (SELECT day FROM today) AS as_of_date, coalesce(value, 0)::DECIMAL(38, 4) AS value
FROM (VALUES
    ('portfolio', 'customers', (SELECT customers::DECIMAL(38, 4) FROM portfolio_report WHERE panel = 'total')),
    ('portfolio', 'deposits', (SELECT deposits::DECIMAL(38, 4) FROM portfolio_report WHERE panel = 'total')),
    ('portfolio', 'loans', (SELECT loans::DECIMAL(38, 4) FROM portfolio_report WHERE panel = 'total')),
    ('profile', 'customers', (SELECT count(*) FROM profile_report)),
    ('profile', 'account_rows', (SELECT sum(account_rows)::BIGINT FROM profile_report)),
    ('profile', 'account_balance', (SELECT sum(account_balance)::DECIMAL(38, 4) FROM profile_report)),
    ('risk', 'customers', (SELECT count(*) FROM risk_report)),
    ('risk', 'exposure', (SELECT sum(exposure)::DECIMAL(38, 4) FROM risk_report)),
    ('risk', 'provision', (SELECT sum(provision) FROM risk_report)),
    ('risk', 'score_outlier', (SELECT count(*) FROM risk_report WHERE score_outlier)),
    ('care', 'customers', (SELECT count(*) FROM care_report)),
    ('care', 'total_relationship_value', (SELECT sum(total_relationship_value)::DECIMAL(38, 4) FROM care_report)),
    ('care', 'activation_score', (SELECT sum(activation_score)::BIGINT FROM care_report)),
    ('care', 'offer_product', (SELECT count(offer_product) FROM care_report)),
    ('care', 'next_maturity', (SELECT count(next_maturity) FROM care_report))
) AS totals (page, measure, value)
