-- The ten suppliers with the most accrued spending in each fiscal year.
WITH @current_movements:MONTO_NACI@,
links AS (
    SELECT DISTINCT ANO_EJE, SEC_EJEC, EXPEDIENTE, CICLO, FASE, SECUENCIA, RUC
    FROM expediente_fase WHERE RUC IS NOT NULL
), totals AS (
    SELECT m.ANO_EJE, l.RUC, SUM(m.MONTO_NACI) AS monto, COUNT(*) AS movements
    FROM cur m JOIN links l USING (ANO_EJE, SEC_EJEC, EXPEDIENTE, CICLO, FASE, SECUENCIA)
    WHERE m.CICLO = 'G' AND m.FASE = 'D'
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ANO_EJE ORDER BY monto DESC NULLS LAST, RUC ASC) AS rk
    FROM totals
)
SELECT ANO_EJE AS ano_eje, CAST(rk AS INTEGER) AS rank, RUC AS ruc,
       CAST(monto AS DECIMAL(29, 2)) AS monto, CAST(movements AS BIGINT) AS movements
FROM ranked WHERE rk <= 10
