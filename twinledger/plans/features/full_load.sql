SELECT true AS with_late_rows
