SELECT * FROM conversion_report
