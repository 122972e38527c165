last_day(unnest(generate_series(
    date_trunc('month', min(month_end))::TIMESTAMP, max(month_end)::TIMESTAMP, INTERVAL 1 MONTH)))
