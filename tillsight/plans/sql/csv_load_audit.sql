SELECT
    feed,
    file_name,
    count(*) AS line_count,
    count(*) FILTER (verdict = 'skipped') AS skipped,
    count(*) FILTER (verdict = 'malformed') AS malformed,
    count(*) FILTER (verdict = 'missing_id') AS missing_id,
    count(*) FILTER (verdict = 'bad_value') AS bad_value,
    count(*) FILTER (verdict = 'accepted') AS accepted
FROM ($judged_lines)
GROUP BY ALL
