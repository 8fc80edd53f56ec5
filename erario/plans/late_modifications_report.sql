-- Current movements last modified in another year than their fiscal year.
WITH @current_movements:MONTO_NACI@
SELECT ANO_EJE AS ano_eje, SEC_EJEC AS sec_ejec, CAST(year(FECHA_MOD) AS INTEGER) AS mod_year,
       CAST(COUNT(*) AS BIGINT) AS movements, CAST(SUM(MONTO_NACI) AS DECIMAL(29, 2)) AS monto,
       CAST(SUM(CASE WHEN CICLO = 'G' AND FASE = 'D' THEN 1 ELSE 0 END) AS BIGINT) AS accrued
FROM cur
WHERE FECHA_MOD IS NOT NULL AND regexp_full_match(ANO_EJE, '[0-9]{4}')
  AND year(FECHA_MOD) <> CAST(ANO_EJE AS INTEGER)
GROUP BY 1, 2, 3
