-- uses: holder_features
SELECT customer_id, customer_name, tier_code, tier_name, tier_type, customer_class, district, age_group, occupation,
       status, risk_score, f.* EXCLUDE (day, with_late_rows, customer_id)
FROM customers JOIN holder_features f USING (customer_id)
