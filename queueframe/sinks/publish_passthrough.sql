SELECT outbox_id, amount, created_at, note, tags FROM outbox
