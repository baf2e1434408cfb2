SELECT * EXCLUDE (to_topic, to_queue) FROM outbox
