-- uses: tier_scores as scores, box_statistics
SELECT grp AS tier_code, * EXCLUDE (grp) FROM box_statistics
