SELECT row_id, concat(event_text, ' ', market_news, ' ', press_release) AS combined_text FROM demand_records
