WITH offline AS (
    SELECT this.session_id, this.topic, this.started_at,
           CASE WHEN count(earlier.session_id) = count(earlier.stopped_at) AND max(earlier.stopped_at) < this.started_at
                THEN max(earlier.stopped_at) END AS offline_since
    FROM subscriptions AS this LEFT JOIN subscriptions AS earlier
      ON earlier.topic = this.topic AND earlier.client_id = this.client_id
     AND (earlier.started_at, earlier.session_id) < (this.started_at, this.session_id)
    WHERE this.client_id <> '' GROUP BY this.session_id, this.topic, this.started_at
)
SELECT session_id, offline_since, count(message_id) AS messages, CAST(sum(coalesce(strlen(content), 0)) AS bigint) AS content_bytes
FROM offline LEFT JOIN (SELECT DISTINCT * FROM messages)
  ON queue = topic AND enqueued_at >= offline_since AND enqueued_at < started_at
GROUP BY session_id, offline_since
