-- Child rows per relation between the extracts, and those without a parent row.
SELECT 'sec_cert' AS relation, CAST(COUNT(*) AS BIGINT) AS child_rows,
       CAST(COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM certificado_fase p WHERE p.ANO_EJE = c.ANO_EJE AND p.SEC_EJEC = c.SEC_EJEC AND p.CERTIFICAD = c.CERTIFICAD AND p.SECUENCIA = c.SECUENCIA)) AS BIGINT) AS orphan_rows
FROM certificado_secuencia c
UNION ALL
SELECT 'meta_cert', COUNT(*),
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM certificado_fase p WHERE p.ANO_EJE = c.ANO_EJE AND p.SEC_EJEC = c.SEC_EJEC AND p.CERTIFICAD = c.CERTIFICAD AND p.SECUENCIA = c.SECUENCIA))
FROM certificado_meta c
UNION ALL
SELECT 'fase_cert', COUNT(*),
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM certificado p WHERE p.ANO_EJE = c.ANO_EJE AND p.SEC_EJEC = c.SEC_EJEC AND p.CERTIFICAD = c.CERTIFICAD))
FROM certificado_fase c
UNION ALL
SELECT 'sec_exp', COUNT(*),
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM expediente_fase p WHERE p.ANO_EJE = c.ANO_EJE AND p.SEC_EJEC = c.SEC_EJEC AND p.EXPEDIENTE = c.EXPEDIENTE AND p.CICLO = c.CICLO AND p.FASE = c.FASE AND p.SECUENCIA = c.SECUENCIA))
FROM expediente_secuencia c
UNION ALL
SELECT 'meta_exp', COUNT(*),
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM expediente_fase p WHERE p.ANO_EJE = c.ANO_EJE AND p.SEC_EJEC = c.SEC_EJEC AND p.EXPEDIENTE = c.EXPEDIENTE AND p.CICLO = c.CICLO AND p.FASE = c.FASE AND p.SECUENCIA = c.SECUENCIA))
FROM expediente_meta c
UNION ALL
SELECT 'fase_exp', COUNT(*),
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM expediente p WHERE p.ANO_EJE = c.ANO_EJE AND p.SEC_EJEC = c.SEC_EJEC AND p.EXPEDIENTE = c.EXPEDIENTE))
FROM expediente_fase c
UNION ALL
SELECT 'fase_exp_cert', COUNT(*),
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM certificado p WHERE p.ANO_EJE = c.ANO_EJE AND p.SEC_EJEC = c.SEC_EJEC AND p.CERTIFICAD = c.CERTIFICAD))
FROM expediente_fase c WHERE c.CERTIFICAD IS NOT NULL
