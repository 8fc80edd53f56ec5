-- Accrued spending per area, alone and with every area below it in the tree.
WITH RECURSIVE @current_movements:MONTO_NACI@,
areas AS (
    SELECT DISTINCT ANO_EJE, EXPEDIENTE,
           CASE WHEN SEC_AREA IN ('', 'None', '\N') THEN NULL ELSE SEC_AREA END AS SEC_AREA
    FROM expediente
), by_code AS (
    SELECT COALESCE(a.SEC_AREA, '0000') AS code, SUM(m.MONTO_NACI) AS amount
    FROM cur m LEFT JOIN areas a ON a.ANO_EJE = m.ANO_EJE AND a.EXPEDIENTE = m.EXPEDIENTE
    WHERE m.CICLO = 'G' AND m.FASE = 'D'
    GROUP BY 1
), direct AS (
    SELECT ar.id_area, COALESCE(b.amount, 0) AS direct
    FROM area ar LEFT JOIN by_code b ON b.code = ar.cod_siaf_area
), walk AS (
    SELECT id_area AS start, id_area AS cur, id_parent_area AS nxt, 0 AS steps,
           [id_area] AS seen, false AS looped
    FROM area
    UNION ALL
    SELECT w.start, a.id_area, a.id_parent_area, w.steps + 1, list_append(w.seen, a.id_area),
           list_contains(w.seen, a.id_area)
    FROM walk w JOIN area a ON a.id_area = w.nxt
    WHERE NOT w.looped
), cyclic AS (
    SELECT DISTINCT start FROM walk WHERE looped
), contributions AS (
    SELECT DISTINCT w.cur AS ancestor, w.start AS id_area
    FROM walk w WHERE w.start NOT IN (SELECT start FROM cyclic)
    UNION ALL
    SELECT start, start FROM cyclic
)
SELECT d.id_area, CAST(d.direct AS DECIMAL(29, 2)) AS direct,
       CAST(COALESCE((SELECT SUM(x.direct) FROM contributions c JOIN direct x ON x.id_area = c.id_area
                      WHERE c.ancestor = d.id_area), 0) AS DECIMAL(29, 2)) AS rolled
FROM direct d
