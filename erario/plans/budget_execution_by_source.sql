WITH @current_movements@,
codes AS (
    SELECT id_fuente, CASE WHEN trim(siaf_codigo, ' ') IN ('', 'None', '\N') THEN NULL ELSE trim(siaf_codigo, ' ') END AS fuente
    FROM fuente
),
certificate_codes AS (
    SELECT DISTINCT ANO_EJE, SEC_EJEC, CERTIFICAD, SECUENCIA,
           CASE WHEN trim(FUENTE_FIN, ' ') IN ('', 'None', '\N') THEN NULL ELSE trim(FUENTE_FIN, ' ') END AS fuente
    FROM certificado_fase
),
file_codes AS (
    SELECT DISTINCT ANO_EJE, SEC_EJEC, EXPEDIENTE, CICLO, FASE, SECUENCIA,
           CASE WHEN trim(FUENTE_FIN, ' ') IN ('', 'None', '\N') THEN NULL ELSE trim(FUENTE_FIN, ' ') END AS fuente
    FROM expediente_fase
),
sides AS (
    SELECT CAST(id_periodo_pla AS VARCHAR) AS ano_eje, fuente, monto_pia AS pia, monto_pim AS pim,
           NULL::DECIMAL(19, 2) AS certified, NULL::DECIMAL(19, 2) AS accrued
    FROM vw_pim LEFT JOIN codes USING (id_fuente)
    UNION ALL
    SELECT s.ANO_EJE, fuente, NULL, NULL, s.MONTO_NACI, NULL
    FROM certificado_secuencia s LEFT JOIN certificate_codes USING (ANO_EJE, SEC_EJEC, CERTIFICAD, SECUENCIA)
    WHERE s.COD_DOC IN ('086', '000')
    UNION ALL
    SELECT cur.ANO_EJE, fuente, NULL, NULL, NULL, cur.MONTO_NACI
    FROM cur LEFT JOIN file_codes USING (ANO_EJE, SEC_EJEC, EXPEDIENTE, CICLO, FASE, SECUENCIA)
    WHERE cur.CICLO = 'G' AND cur.FASE = 'D'
)
SELECT ano_eje, fuente, CAST(SUM(pia) AS DECIMAL(29, 2)) AS pia, CAST(SUM(pim) AS DECIMAL(29, 2)) AS pim,
       CAST(SUM(certified) AS DECIMAL(29, 2)) AS certified, CAST(SUM(accrued) AS DECIMAL(29, 2)) AS accrued,
       CASE WHEN SUM(pim) <> 0 THEN CAST(SUM(accrued) AS DOUBLE) / CAST(SUM(pim) AS DOUBLE) END AS rate
FROM sides GROUP BY ano_eje, fuente
