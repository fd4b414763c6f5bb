SELECT isoyear(week_start) AS iso_year, week(week_start) AS iso_week, step, total, dropped,
       round((total - dropped) / total * 100 * 100) / 100 AS conversion_rate
FROM whole_session_counts
