-- Root, depth and id path of every area, following parent pointers.
WITH RECURSIVE walk AS (
    SELECT id_area AS start, id_area AS cur, id_parent_area AS nxt, 0 AS steps,
           CAST(id_area AS VARCHAR) AS path, [id_area] AS seen, false AS looped
    FROM area
    UNION ALL
    SELECT w.start, a.id_area, a.id_parent_area, w.steps + 1,
           CAST(a.id_area AS VARCHAR) || '/' || w.path, list_append(w.seen, a.id_area),
           list_contains(w.seen, a.id_area)
    FROM walk w JOIN area a ON a.id_area = w.nxt
    WHERE NOT w.looped
), last AS (
    SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start ORDER BY steps DESC) = 1
)
SELECT start AS id_area,
       CASE WHEN looped THEN 'cycle' WHEN nxt IS NULL THEN 'ok' ELSE 'orphan' END AS status,
       CASE WHEN NOT looped AND nxt IS NULL THEN cur END AS root_id,
       CASE WHEN NOT looped THEN CAST(steps AS INTEGER) END AS depth,
       CASE WHEN NOT looped THEN path END AS path
FROM last
