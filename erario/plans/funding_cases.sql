-- Certificates and spending files joined by links, one row per closed case.
WITH RECURSIVE @current_movements:CICLO@, links AS (
    SELECT DISTINCT ANO_EJE, SEC_EJEC, CASE WHEN CERTIFICAD NOT IN ('', 'None', '\N') THEN CERTIFICAD END AS cert,
           CASE WHEN EXPEDIENTE NOT IN ('', 'None', '\N') THEN EXPEDIENTE END AS file
    FROM expediente_fase
), certs AS (
    SELECT ANO_EJE, SEC_EJEC, cert, SUM(certified) AS certified FROM (
        SELECT ANO_EJE, SEC_EJEC, CASE WHEN CERTIFICAD NOT IN ('', 'None', '\N') THEN CERTIFICAD END AS cert,
               CASE WHEN COD_DOC IN ('086', '000') THEN MONTO_NACI END AS certified FROM certificado_secuencia
        UNION ALL SELECT ANO_EJE, SEC_EJEC, cert, NULL FROM links) WHERE cert IS NOT NULL GROUP BY ALL
), files AS (
    SELECT ANO_EJE, SEC_EJEC, file, SUM(accrued) AS accrued FROM (
        SELECT ANO_EJE, SEC_EJEC, EXPEDIENTE AS file, CASE WHEN CICLO = 'G' AND FASE = 'D' THEN MONTO_NACI END AS accrued FROM cur
        UNION ALL SELECT ANO_EJE, SEC_EJEC, file, NULL FROM links) WHERE file IS NOT NULL GROUP BY ALL
), docs AS (
    SELECT {'y': ANO_EJE, 'u': SEC_EJEC, 'k': 'c', 'd': cert} AS doc, certified, CAST(NULL AS DECIMAL(38, 2)) AS accrued FROM certs
    UNION ALL SELECT {'y': ANO_EJE, 'u': SEC_EJEC, 'k': 'f', 'd': file}, CAST(NULL AS DECIMAL(38, 2)), accrued FROM files
), edges AS (
    SELECT {'y': ANO_EJE, 'u': SEC_EJEC, 'k': 'c', 'd': cert} AS a, {'y': ANO_EJE, 'u': SEC_EJEC, 'k': 'f', 'd': file} AS b
    FROM links WHERE cert IS NOT NULL AND file IS NOT NULL
), ways AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reach AS (
    SELECT doc, doc AS other FROM docs
    UNION SELECT r.doc, w.b FROM reach r JOIN ways w ON w.a = r.other
), cases AS (SELECT doc, MIN(other) AS root FROM reach GROUP BY doc)
SELECT root.y AS ano_eje, root.u AS sec_ejec, MIN(CASE WHEN doc.k = 'c' THEN doc.d END) AS first_certificado,
       MIN(CASE WHEN doc.k = 'f' THEN doc.d END) AS first_expediente,
       CAST(COUNT(*) FILTER (doc.k = 'c') AS BIGINT) AS certificates, CAST(COUNT(*) FILTER (doc.k = 'f') AS BIGINT) AS files,
       CAST(SUM(certified) AS DECIMAL(29, 2)) AS certified, CAST(SUM(accrued) AS DECIMAL(29, 2)) AS accrued,
       CAST(COALESCE(SUM(certified), 0) - COALESCE(SUM(accrued), 0) AS DECIMAL(30, 2)) AS balance
FROM cases JOIN docs USING (doc) GROUP BY root
