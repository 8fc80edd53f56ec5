-- Accrued totals at each month end, from the latest version per movement among the rows known by then.
WITH r AS (
    SELECT ANO_EJE, SEC_EJEC, EXPEDIENTE, SECUENCIA, CORRELATIV, FECHA_MODI, FECHA_MOD, MONTO_NACI,
           CASE WHEN ESTADO NOT IN ('', 'None', '\N') THEN ESTADO END AS ESTADO, COALESCE(FECHA_MODI, FECHA_CREA) AS known
    FROM expediente_secuencia WHERE CICLO = 'G' AND FASE = 'D'
), months AS (
    SELECT DISTINCT ANO_EJE, SEC_EJEC, last_day(known) AS month_end FROM r WHERE known IS NOT NULL
), state AS (
    SELECT m.ANO_EJE, m.SEC_EJEC, m.month_end, r.MONTO_NACI, row_number() OVER (
        PARTITION BY m.ANO_EJE, m.SEC_EJEC, m.month_end, r.EXPEDIENTE, r.SECUENCIA, r.CORRELATIV
        ORDER BY r.FECHA_MODI DESC NULLS LAST, r.FECHA_MOD DESC NULLS LAST, r.MONTO_NACI DESC NULLS LAST, r.ESTADO DESC NULLS LAST) AS place
    FROM months m JOIN r ON r.ANO_EJE = m.ANO_EJE AND r.SEC_EJEC = m.SEC_EJEC AND (r.known IS NULL OR r.known <= m.month_end)
)
SELECT ANO_EJE AS ano_eje, SEC_EJEC AS sec_ejec, month_end, CAST(COUNT(*) AS BIGINT) AS movements, CAST(SUM(MONTO_NACI) AS DECIMAL(29, 2)) AS monto
FROM state WHERE place = 1 GROUP BY ALL
