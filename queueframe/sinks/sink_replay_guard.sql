WITH eligible AS (
    SELECT * FROM sink_rows
    QUALIFY batch_id > greatest(-1, max(batch_id) FILTER (completed) OVER (
        PARTITION BY writer_id ORDER BY call_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
), per_call AS (
    SELECT writer_id, batch_id, content, call_no, count(*) AS offered FROM eligible GROUP BY ALL
)
SELECT writer_id, batch_id, content, max(offered) AS copies FROM per_call GROUP BY ALL
