SELECT event_timestamp, session_id, user_pseudo_id, line_no::INTEGER AS line_no,
       product, amount, currency
FROM item_lines
