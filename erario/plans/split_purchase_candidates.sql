WITH small AS (
    SELECT DISTINCT * FROM expediente_fase
    WHERE CICLO = 'G' AND FASE = 'C' AND MONTO_NACI > 0 AND MONTO_NACI <= 40000 AND MEJOR_FECH IS NOT NULL
      AND RUC NOT IN ('', 'None', '\N')
),
summed AS (
    SELECT *, COUNT(*) OVER recent AS purchases, SUM(MONTO_NACI) OVER recent AS total
    FROM small
    WINDOW recent AS (PARTITION BY SEC_EJEC, RUC ORDER BY MEJOR_FECH RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW)
)
SELECT ANO_EJE AS ano_eje, SEC_EJEC AS sec_ejec, EXPEDIENTE AS expediente, SECUENCIA AS secuencia, RUC AS ruc,
       MEJOR_FECH AS fecha, MONTO_NACI AS monto, purchases, CAST(total AS DECIMAL(29, 2)) AS total
FROM summed WHERE total > 40000
