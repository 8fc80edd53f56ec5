-- Originating phase and depth of each certificate phase.
WITH RECURSIVE nodes AS (
    SELECT ANO_EJE, SEC_EJEC, CERTIFICAD, SECUENCIA, min(SECUENCIA_) AS p
    FROM certificado_fase GROUP BY ALL
), links AS (
    SELECT n.*, CASE WHEN n.p IS NULL OR n.p = '0000' OR n.p = n.SECUENCIA
                       OR NOT EXISTS (SELECT 1 FROM nodes q WHERE q.ANO_EJE = n.ANO_EJE
                                      AND q.SEC_EJEC = n.SEC_EJEC AND q.CERTIFICAD = n.CERTIFICAD
                                      AND q.SECUENCIA = n.p)
                     THEN NULL ELSE n.p END AS parent
    FROM nodes n
), walk AS (
    SELECT ANO_EJE, SEC_EJEC, CERTIFICAD, SECUENCIA AS start, SECUENCIA AS cur, parent AS nxt,
           0 AS steps, [SECUENCIA] AS seen, false AS looped
    FROM links
    UNION ALL
    SELECT w.ANO_EJE, w.SEC_EJEC, w.CERTIFICAD, w.start, l.SECUENCIA, l.parent, w.steps + 1,
           list_append(w.seen, l.SECUENCIA), list_contains(w.seen, l.SECUENCIA)
    FROM walk w JOIN links l ON l.ANO_EJE = w.ANO_EJE AND l.SEC_EJEC = w.SEC_EJEC
                            AND l.CERTIFICAD = w.CERTIFICAD AND l.SECUENCIA = w.nxt
    WHERE NOT w.looped
), last AS (
    SELECT * FROM walk QUALIFY row_number() OVER (
        PARTITION BY ANO_EJE, SEC_EJEC, CERTIFICAD, start ORDER BY steps DESC) = 1
)
SELECT ANO_EJE AS ano_eje, SEC_EJEC AS sec_ejec, CERTIFICAD AS certificado, start AS secuencia,
       CASE WHEN NOT looped THEN cur END AS root_secuencia,
       CASE WHEN NOT looped THEN CAST(steps AS INTEGER) END AS depth
FROM last
