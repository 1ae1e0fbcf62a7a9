WITH desk_requests AS (FROM desk_journal)
-- include lookup_by_key.sql
