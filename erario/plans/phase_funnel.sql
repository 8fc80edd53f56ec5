-- Files, phases and phase amounts per fiscal year and phase of the spending cycle.
WITH phases AS (SELECT DISTINCT * FROM expediente_fase WHERE CICLO = 'G')
SELECT ANO_EJE AS ano_eje, FASE AS fase,
       CAST(COUNT(DISTINCT (SEC_EJEC, EXPEDIENTE)) AS BIGINT) AS files,
       CAST(COUNT(*) AS BIGINT) AS phases,
       CAST(SUM(MONTO_NACI) AS DECIMAL(29, 2)) AS monto
FROM phases
GROUP BY 1, 2
