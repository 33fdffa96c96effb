-- uses: department_scores as scores, box_statistics
SELECT grp AS department, * EXCLUDE (grp) FROM box_statistics
