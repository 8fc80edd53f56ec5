-- Accrued spending per fiscal year, authorisation month and requesting area.
WITH @current_movements:FECHA_AUTO@,
areas AS (
    SELECT DISTINCT ANO_EJE, EXPEDIENTE,
           CASE WHEN SEC_AREA IN ('', 'None', '\N') THEN NULL ELSE SEC_AREA END AS SEC_AREA
    FROM expediente
)
SELECT m.ANO_EJE AS ano_eje, CAST(month(m.FECHA_AUTO) AS INTEGER) AS month,
       COALESCE(a.SEC_AREA, '0000') AS area,
       CAST(COUNT(*) AS BIGINT) AS movements, CAST(SUM(m.MONTO_NACI) AS DECIMAL(29, 2)) AS monto
FROM cur m LEFT JOIN areas a ON a.ANO_EJE = m.ANO_EJE AND a.EXPEDIENTE = m.EXPEDIENTE
WHERE m.CICLO = 'G' AND m.FASE = 'D'
GROUP BY 1, 2, 3
