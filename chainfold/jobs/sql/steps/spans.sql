SELECT span, coalesce(TIMESTAMPTZ '2026-04-20 00:00:00+00' - to_hours(hours), '-infinity') AS since
FROM (VALUES ('24h', 24), ('7d', 168), ('30d', 720), ('all', NULL)) lengths(span, hours)
