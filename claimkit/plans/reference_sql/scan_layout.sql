WITH
-- include: _snapshots
done AS (SELECT 1)
SELECT version, tbl AS "table", column_name, size, start_pos AS "start", end_pos AS "end", type FROM layout
