-- Certified amount per fiscal year and funding source (trimmed codes).
WITH phases AS (
    SELECT ANO_EJE, SEC_EJEC, CERTIFICAD, SECUENCIA, trim(FUENTE_FIN, ' ') AS fuente
    FROM (SELECT DISTINCT * FROM certificado_fase) d
), sources AS (
    SELECT siaf_codigo AS fuente, upper(desc_fuente) AS desc_fuente
    FROM fuente WHERE esta_fuente = '1'
)
SELECT m.ANO_EJE AS ano_eje, p.fuente, s.desc_fuente,
       CAST(SUM(m.MONTO_NACI) AS DECIMAL(29, 2)) AS monto, CAST(COUNT(*) AS BIGINT) AS movements
FROM certificado_secuencia m
LEFT JOIN phases p USING (ANO_EJE, SEC_EJEC, CERTIFICAD, SECUENCIA)
LEFT JOIN sources s ON s.fuente = p.fuente
WHERE m.COD_DOC IN ('086', '000')
GROUP BY 1, 2, 3
