-- Current movements whose amount is extreme for their unit, year and document type.
WITH @current_movements:COD_DOC@,
v AS (SELECT * FROM cur WHERE MONTO_NACI IS NOT NULL),
g AS (
    SELECT ANO_EJE, SEC_EJEC, COD_DOC, COUNT(*) AS n FROM v GROUP BY ALL HAVING COUNT(*) >= 20
), med AS (
    SELECT ANO_EJE, SEC_EJEC, COD_DOC, MONTO_NACI AS median FROM (
        SELECT v.*, g.n, row_number() OVER (PARTITION BY v.ANO_EJE, v.SEC_EJEC, v.COD_DOC
                                            ORDER BY v.MONTO_NACI) AS k
        FROM v JOIN g ON g.ANO_EJE = v.ANO_EJE AND g.SEC_EJEC = v.SEC_EJEC
                     AND g.COD_DOC IS NOT DISTINCT FROM v.COD_DOC
    ) WHERE k = CAST(ceil(n / 2.0) AS BIGINT)
), d AS (
    SELECT v.*, m.median, abs(v.MONTO_NACI - m.median) AS dist
    FROM v JOIN med m ON m.ANO_EJE = v.ANO_EJE AND m.SEC_EJEC = v.SEC_EJEC
                     AND m.COD_DOC IS NOT DISTINCT FROM v.COD_DOC
), mad AS (
    SELECT ANO_EJE, SEC_EJEC, COD_DOC, dist AS mad FROM (
        SELECT d.*, g.n, row_number() OVER (PARTITION BY d.ANO_EJE, d.SEC_EJEC, d.COD_DOC
                                            ORDER BY d.dist) AS k
        FROM d JOIN g ON g.ANO_EJE = d.ANO_EJE AND g.SEC_EJEC = d.SEC_EJEC
                     AND g.COD_DOC IS NOT DISTINCT FROM d.COD_DOC
    ) WHERE k = CAST(ceil(n / 2.0) AS BIGINT)
)
SELECT concat_ws('|', COALESCE(d.ANO_EJE, ''), COALESCE(d.SEC_EJEC, ''), COALESCE(d.EXPEDIENTE, ''),
                 COALESCE(d.CICLO, ''), COALESCE(d.FASE, ''), COALESCE(d.SECUENCIA, ''),
                 COALESCE(d.CORRELATIV, '')) AS id,
       d.ANO_EJE AS ano_eje, d.SEC_EJEC AS sec_ejec, d.COD_DOC AS cod_doc,
       CAST(d.MONTO_NACI AS DECIMAL(19, 2)) AS monto, CAST(d.median AS DECIMAL(19, 2)) AS median,
       CAST(x.mad AS DECIMAL(19, 2)) AS mad
FROM d JOIN mad x ON x.ANO_EJE = d.ANO_EJE AND x.SEC_EJEC = d.SEC_EJEC
                 AND x.COD_DOC IS NOT DISTINCT FROM d.COD_DOC
WHERE x.mad > 0 AND d.dist > 10 * x.mad
