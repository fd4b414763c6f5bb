SELECT total, dropped, rate AS conversion_rate, step, year, week
FROM earliest_year_counts
WHERE step = 'landing'
