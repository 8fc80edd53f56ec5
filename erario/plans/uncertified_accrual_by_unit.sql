-- Current accrued movements none of whose phases names a certificate, per year and unit.
WITH @current_movements:MONTO_NACI@,
certified AS (
    SELECT DISTINCT ANO_EJE, SEC_EJEC, EXPEDIENTE, CICLO, FASE, SECUENCIA
    FROM expediente_fase WHERE CERTIFICAD IS NOT NULL
)
SELECT m.ANO_EJE AS ano_eje, m.SEC_EJEC AS sec_ejec, CAST(COUNT(*) AS BIGINT) AS movements,
       CAST(SUM(m.MONTO_NACI) AS DECIMAL(29, 2)) AS monto
FROM cur m
WHERE m.CICLO = 'G' AND m.FASE = 'D'
  AND NOT EXISTS (SELECT 1 FROM certified c WHERE c.ANO_EJE = m.ANO_EJE AND c.SEC_EJEC = m.SEC_EJEC
                  AND c.EXPEDIENTE = m.EXPEDIENTE AND c.CICLO = m.CICLO AND c.FASE = m.FASE
                  AND c.SECUENCIA = m.SECUENCIA)
GROUP BY 1, 2
