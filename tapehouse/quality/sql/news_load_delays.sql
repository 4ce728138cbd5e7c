SELECT source, count(*) AS articles, count(*) FILTER (delay < 0) AS dated_ahead,
       count(*) FILTER (delay = 0) AS same_day, quantile_disc(delay, 0.5) AS median_delay,
       quantile_disc(delay, 0.95) AS p95_delay, max(delay) AS max_delay
FROM (
    SELECT source, (min(date) - min(time_published))::INT AS delay FROM news_data
    WHERE source IS NOT NULL AND url IS NOT NULL AND date IS NOT NULL AND time_published IS NOT NULL
    GROUP BY source, url
)
GROUP BY source
