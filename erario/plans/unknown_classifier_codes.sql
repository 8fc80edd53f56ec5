-- Classifier codes on certificate and spending lines that the catalog does not know.
WITH lines AS (
    SELECT 'certificado_meta' AS "table",
           CASE WHEN ID_CLASIFI IN ('', 'None', '\N') THEN NULL ELSE ID_CLASIFI END AS id_clasificador,
           MONTO_NACI
    FROM certificado_meta
    UNION ALL
    SELECT 'expediente_meta',
           CASE WHEN ID_CLASIFI IN ('', 'None', '\N') THEN NULL ELSE ID_CLASIFI END, MONTO_NACI
    FROM expediente_meta
)
SELECT "table", id_clasificador, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(MONTO_NACI) AS DECIMAL(29, 2)) AS monto
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM clasificador c WHERE c.codigo_siaf = l.id_clasificador)
GROUP BY 1, 2
