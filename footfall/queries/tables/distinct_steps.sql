SELECT DISTINCT string_value FROM params WHERE key = 'step'
