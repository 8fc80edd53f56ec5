-- Accruals that payments up to 2025-12-31 do not cover.
WITH f AS (
    SELECT DISTINCT * FROM expediente_fase WHERE CICLO = 'G' AND (MEJOR_FECH IS NULL OR MEJOR_FECH <= DATE '2025-12-31')
), owed AS (
    SELECT ANO_EJE, SEC_EJEC, EXPEDIENTE, SECUENCIA, COALESCE(SUM(MONTO_NACI), 0) AS accrued, MIN(MEJOR_FECH) AS since,
           MIN(CASE WHEN RUC NOT IN ('', 'None', '\N') THEN RUC END) AS ruc
    FROM f WHERE FASE = 'D' GROUP BY ALL
), payments AS (
    SELECT ANO_EJE, SEC_EJEC, EXPEDIENTE, SECUENCIA_ AS SECUENCIA, SUM(MONTO_NACI) AS paid FROM f WHERE FASE = 'G' GROUP BY ALL
)
SELECT ANO_EJE AS ano_eje, SEC_EJEC AS sec_ejec, EXPEDIENTE AS expediente, SECUENCIA AS secuencia, ruc,
       CAST(accrued AS DECIMAL(29, 2)) AS accrued, CAST(COALESCE(paid, 0) AS DECIMAL(29, 2)) AS paid,
       CAST(accrued - COALESCE(paid, 0) AS DECIMAL(30, 2)) AS unpaid, CAST(DATE '2025-12-31' - since AS INTEGER) AS days
FROM owed LEFT JOIN payments USING (ANO_EJE, SEC_EJEC, EXPEDIENTE, SECUENCIA)
WHERE accrued > COALESCE(paid, 0)
