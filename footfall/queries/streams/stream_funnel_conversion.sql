SELECT * EXCLUDE (year) FROM conversion_report
