SELECT unnest([false, true]) AS with_late_rows
