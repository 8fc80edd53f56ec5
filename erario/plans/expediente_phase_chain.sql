-- Start, depth and phase path of each spending phase within its file and cycle.
WITH RECURSIVE nodes AS (
    SELECT ANO_EJE, SEC_EJEC, EXPEDIENTE, CICLO, SECUENCIA, min(SECUENCIA_) AS p, min(FASE) AS fase
    FROM expediente_fase GROUP BY ANO_EJE, SEC_EJEC, EXPEDIENTE, CICLO, SECUENCIA
), links AS (
    SELECT n.*, CASE WHEN n.p IS NULL OR n.p = '0000' OR n.p = n.SECUENCIA
                       OR NOT EXISTS (SELECT 1 FROM nodes q WHERE q.ANO_EJE = n.ANO_EJE
                                      AND q.SEC_EJEC = n.SEC_EJEC AND q.EXPEDIENTE = n.EXPEDIENTE
                                      AND q.CICLO = n.CICLO AND q.SECUENCIA = n.p)
                     THEN NULL ELSE n.p END AS parent
    FROM nodes n
), walk AS (
    SELECT ANO_EJE, SEC_EJEC, EXPEDIENTE, CICLO, SECUENCIA AS start, SECUENCIA AS cur,
           parent AS nxt, 0 AS steps, fase AS path, [SECUENCIA] AS seen, false AS looped
    FROM links
    UNION ALL
    SELECT w.ANO_EJE, w.SEC_EJEC, w.EXPEDIENTE, w.CICLO, w.start, l.SECUENCIA, l.parent,
           w.steps + 1, concat_ws('>', l.fase, w.path), list_append(w.seen, l.SECUENCIA),
           list_contains(w.seen, l.SECUENCIA)
    FROM walk w JOIN links l ON l.ANO_EJE = w.ANO_EJE AND l.SEC_EJEC = w.SEC_EJEC
                            AND l.EXPEDIENTE = w.EXPEDIENTE AND l.CICLO = w.CICLO
                            AND l.SECUENCIA = w.nxt
    WHERE NOT w.looped
), last AS (
    SELECT * FROM walk QUALIFY row_number() OVER (
        PARTITION BY ANO_EJE, SEC_EJEC, EXPEDIENTE, CICLO, start ORDER BY steps DESC) = 1
)
SELECT ANO_EJE AS ano_eje, SEC_EJEC AS sec_ejec, EXPEDIENTE AS expediente, CICLO AS ciclo,
       start AS secuencia, CASE WHEN NOT looped THEN cur END AS root_secuencia,
       CASE WHEN NOT looped THEN CAST(steps AS INTEGER) END AS depth,
       CASE WHEN NOT looped THEN path END AS path
FROM last
