-- Monthly accrued spending per unit with its running total within the year.
WITH @current_movements:FECHA_DOC@,
monthly AS (
    SELECT ANO_EJE AS ano_eje, SEC_EJEC AS sec_ejec, CAST(month(FECHA_DOC) AS INTEGER) AS month,
           CAST(SUM(MONTO_NACI) AS DECIMAL(29, 2)) AS monto
    FROM cur WHERE CICLO = 'G' AND FASE = 'D' AND FECHA_DOC IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT ano_eje, sec_ejec, month, monto,
       CAST(SUM(COALESCE(monto, 0)) OVER (PARTITION BY ano_eje, sec_ejec ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(29, 2)) AS running
FROM monthly
