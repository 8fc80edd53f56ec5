-- Certified amount, accrued spending against it, and the remaining balance.
WITH @current_movements:MONTO_NACI@,
certified AS (
    SELECT ANO_EJE, SEC_EJEC, CERTIFICAD, SUM(MONTO_NACI) AS certified
    FROM certificado_secuencia WHERE COD_DOC IN ('086', '000') GROUP BY ALL
), links AS (
    SELECT DISTINCT ANO_EJE, SEC_EJEC, EXPEDIENTE, CICLO, FASE, SECUENCIA, CERTIFICAD
    FROM expediente_fase WHERE CERTIFICAD IS NOT NULL
), spent AS (
    SELECT l.ANO_EJE, l.SEC_EJEC, l.CERTIFICAD, SUM(m.MONTO_NACI) AS accrued
    FROM cur m JOIN links l USING (ANO_EJE, SEC_EJEC, EXPEDIENTE, CICLO, FASE, SECUENCIA)
    WHERE m.CICLO = 'G' AND m.FASE = 'D'
    GROUP BY ALL
)
SELECT ANO_EJE AS ano_eje, SEC_EJEC AS sec_ejec, CERTIFICAD AS certificado,
       CAST(certified AS DECIMAL(29, 2)) AS certified, CAST(accrued AS DECIMAL(29, 2)) AS accrued,
       CAST(COALESCE(certified, 0) - COALESCE(accrued, 0) AS DECIMAL(30, 2)) AS balance
FROM certified FULL OUTER JOIN spent USING (ANO_EJE, SEC_EJEC, CERTIFICAD)
