SELECT delivery_id, file, snapshot_at, delivered_at,
       date_diff('microsecond', snapshot_at, delivered_at) / 3600000000.0 AS lag_hours
FROM nt_deliveries WHERE date_diff('microsecond', snapshot_at, delivered_at) / 3600000000.0 > 24
