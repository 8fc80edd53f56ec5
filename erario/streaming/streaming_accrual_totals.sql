-- Accrued totals per fiscal year and unit over the current movements.
WITH @current_movements:MONTO_NACI@
SELECT ANO_EJE AS ano_eje, SEC_EJEC AS sec_ejec, CAST(SUM(MONTO_NACI) AS DECIMAL(29, 2)) AS monto,
       CAST(COUNT(*) AS BIGINT) AS movements
FROM cur WHERE CICLO = 'G' AND FASE = 'D'
GROUP BY 1, 2
