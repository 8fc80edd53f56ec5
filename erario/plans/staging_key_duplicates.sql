-- Repeated natural-key values of the eight extracts, with distinct row versions.
SELECT 'certificado' AS "table", concat_ws('|', COALESCE(ANO_EJE, ''), COALESCE(SEC_EJEC, ''), COALESCE(CERTIFICAD, '')) AS key_value,
       CAST(COUNT(*) AS BIGINT) AS copies, CAST(COUNT(DISTINCT r) AS BIGINT) AS versions
FROM certificado r GROUP BY 1, 2 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'certificado_fase' AS "table", concat_ws('|', COALESCE(ANO_EJE, ''), COALESCE(SEC_EJEC, ''), COALESCE(CERTIFICAD, ''), COALESCE(SECUENCIA, '')) AS key_value,
       CAST(COUNT(*) AS BIGINT) AS copies, CAST(COUNT(DISTINCT r) AS BIGINT) AS versions
FROM certificado_fase r GROUP BY 1, 2 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'certificado_secuencia' AS "table", concat_ws('|', COALESCE(ANO_EJE, ''), COALESCE(SEC_EJEC, ''), COALESCE(CERTIFICAD, ''), COALESCE(SECUENCIA, ''), COALESCE(CORRELATIV, '')) AS key_value,
       CAST(COUNT(*) AS BIGINT) AS copies, CAST(COUNT(DISTINCT r) AS BIGINT) AS versions
FROM certificado_secuencia r GROUP BY 1, 2 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'certificado_meta' AS "table", concat_ws('|', COALESCE(ANO_EJE, ''), COALESCE(SEC_EJEC, ''), COALESCE(CERTIFICAD, ''), COALESCE(SECUENCIA, ''), COALESCE(CORRELATIV, '')) AS key_value,
       CAST(COUNT(*) AS BIGINT) AS copies, CAST(COUNT(DISTINCT r) AS BIGINT) AS versions
FROM certificado_meta r GROUP BY 1, 2 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'expediente' AS "table", concat_ws('|', COALESCE(ANO_EJE, ''), COALESCE(SEC_EJEC, ''), COALESCE(EXPEDIENTE, '')) AS key_value,
       CAST(COUNT(*) AS BIGINT) AS copies, CAST(COUNT(DISTINCT r) AS BIGINT) AS versions
FROM expediente r GROUP BY 1, 2 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'expediente_fase' AS "table", concat_ws('|', COALESCE(ANO_EJE, ''), COALESCE(SEC_EJEC, ''), COALESCE(EXPEDIENTE, ''), COALESCE(CICLO, ''), COALESCE(FASE, ''), COALESCE(SECUENCIA, '')) AS key_value,
       CAST(COUNT(*) AS BIGINT) AS copies, CAST(COUNT(DISTINCT r) AS BIGINT) AS versions
FROM expediente_fase r GROUP BY 1, 2 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'expediente_secuencia' AS "table", concat_ws('|', COALESCE(ANO_EJE, ''), COALESCE(SEC_EJEC, ''), COALESCE(EXPEDIENTE, ''), COALESCE(CICLO, ''), COALESCE(FASE, ''), COALESCE(SECUENCIA, ''), COALESCE(CORRELATIV, '')) AS key_value,
       CAST(COUNT(*) AS BIGINT) AS copies, CAST(COUNT(DISTINCT r) AS BIGINT) AS versions
FROM expediente_secuencia r GROUP BY 1, 2 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'expediente_meta' AS "table", concat_ws('|', COALESCE(ANO_EJE, ''), COALESCE(SEC_EJEC, ''), COALESCE(EXPEDIENTE, ''), COALESCE(CICLO, ''), COALESCE(FASE, ''), COALESCE(SECUENCIA, ''), COALESCE(CORRELATIV, '')) AS key_value,
       CAST(COUNT(*) AS BIGINT) AS copies, CAST(COUNT(DISTINCT r) AS BIGINT) AS versions
FROM expediente_meta r GROUP BY 1, 2 HAVING COUNT(*) >= 2
