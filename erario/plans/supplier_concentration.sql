-- Suppliers, top share and Herfindahl index of accrued spending per unit and year.
WITH @current_movements:MONTO_NACI@,
links AS (
    SELECT DISTINCT ANO_EJE, SEC_EJEC, EXPEDIENTE, CICLO, FASE, SECUENCIA, RUC
    FROM expediente_fase WHERE RUC IS NOT NULL
), per_supplier AS (
    SELECT m.ANO_EJE, m.SEC_EJEC, l.RUC, SUM(m.MONTO_NACI) AS t
    FROM cur m JOIN links l USING (ANO_EJE, SEC_EJEC, EXPEDIENTE, CICLO, FASE, SECUENCIA)
    WHERE m.CICLO = 'G' AND m.FASE = 'D'
    GROUP BY 1, 2, 3
    HAVING SUM(m.MONTO_NACI) > 0
)
SELECT ANO_EJE AS ano_eje, SEC_EJEC AS sec_ejec, CAST(COUNT(*) AS BIGINT) AS suppliers,
       CAST(SUM(t) AS DECIMAL(29, 2)) AS total,
       CAST(MAX(t) AS DOUBLE) / CAST(SUM(t) AS DOUBLE) AS top_share,
       SUM(CAST(t AS DOUBLE) * CAST(t AS DOUBLE)) / (CAST(SUM(t) AS DOUBLE) * CAST(SUM(t) AS DOUBLE)) AS hhi
FROM per_supplier
GROUP BY 1, 2
