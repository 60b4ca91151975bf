SELECT coalesce(college_code, 'Unknown') AS college_code,
    make_timestamp(epoch_us(published_at))::DATE AS published_on,
    count(*) AS entries, count(*) FILTER (pass_flag) AS passes,
    count(*) FILTER (epoch_us(received_at) - epoch_us(published_at) > 72 * 3600e6) AS late_entries
FROM entries
LEFT JOIN cohorts USING (cohort_id)
WHERE published_at IS NOT NULL
GROUP BY ALL
