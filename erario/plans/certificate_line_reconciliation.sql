-- Certificate phases whose certified movements differ from their classifier lines.
WITH mv AS (
    SELECT ANO_EJE, SEC_EJEC, CERTIFICAD, SECUENCIA, SUM(MONTO_NACI) AS movements
    FROM (SELECT DISTINCT * FROM certificado_secuencia WHERE COD_DOC IN ('086', '000')) d
    GROUP BY ALL
), ln AS (
    SELECT ANO_EJE, SEC_EJEC, CERTIFICAD, SECUENCIA, SUM(MONTO_NACI) AS lines
    FROM (SELECT DISTINCT * FROM certificado_meta) d GROUP BY ALL
), j AS (
    SELECT ANO_EJE, SEC_EJEC, CERTIFICAD, SECUENCIA, mv.movements, ln.lines,
           mv.ANO_EJE IS NOT NULL AS has_m, ln.ANO_EJE IS NOT NULL AS has_l
    FROM mv FULL OUTER JOIN ln USING (ANO_EJE, SEC_EJEC, CERTIFICAD, SECUENCIA)
)
SELECT ANO_EJE AS ano_eje, SEC_EJEC AS sec_ejec, CERTIFICAD AS certificado, SECUENCIA AS secuencia,
       CAST(movements AS DECIMAL(29, 2)) AS movements, CAST(lines AS DECIMAL(29, 2)) AS lines,
       CAST(COALESCE(movements, 0) - COALESCE(lines, 0) AS DECIMAL(30, 2)) AS difference
FROM j
WHERE NOT has_m OR NOT has_l OR movements IS DISTINCT FROM lines
