SELECT total, dropped, round(rate * 100) / 100 AS conversion_rate, step, week, year
FROM earliest_year_counts
WHERE step = 'checkout'
