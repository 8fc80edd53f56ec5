-- Days from accrual to payment of linked spending phases per unit and year.
WITH phases AS (SELECT DISTINCT * FROM expediente_fase WHERE MEJOR_FECH IS NOT NULL),
pairs AS (
    SELECT d.ANO_EJE, d.SEC_EJEC, date_diff('day', d.MEJOR_FECH, g.MEJOR_FECH) AS lag
    FROM phases d JOIN phases g
      ON g.ANO_EJE = d.ANO_EJE AND g.SEC_EJEC = d.SEC_EJEC AND g.EXPEDIENTE = d.EXPEDIENTE
     AND g.CICLO = d.CICLO AND g.SECUENCIA_ = d.SECUENCIA
    WHERE d.FASE = 'D' AND g.FASE = 'G'
)
SELECT ANO_EJE AS ano_eje, SEC_EJEC AS sec_ejec, CAST(COUNT(*) AS BIGINT) AS pairs,
       AVG(CAST(lag AS DOUBLE)) AS avg_lag, CAST(MAX(lag) AS INTEGER) AS max_lag,
       CAST(SUM(CASE WHEN lag < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative
FROM pairs GROUP BY 1, 2
