SELECT reason AS quarantine_reason, count(*) AS trade_count FROM messages WHERE NOT is_clean GROUP BY ALL
