SELECT
    range::INTEGER AS threshold,
    count(*) FILTER (abs(z_score) > range) AS flagged,
    count(*) FILTER (anomaly_injected = 1) AS injected,
    count(*) FILTER (abs(z_score) > range AND anomaly_injected = 1) AS detected,
    100 * detected / nullif(flagged, 0) AS precision_pct,
    100 * detected / nullif(injected, 0) AS recall_pct
FROM range(1, 7) LEFT JOIN (SELECT *, unnest(range(1, 7)) AS range FROM ($scored_amounts)) USING (range)
GROUP BY range
