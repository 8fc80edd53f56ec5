-- Certified versus accrued line amounts per fiscal year and generica.
WITH gmap AS (
    SELECT DISTINCT codigo_siaf, substring(cod_clasif, 1, 2) AS generica
    FROM clasificador WHERE codigo_siaf IS NOT NULL
), cert AS (
    SELECT l.ANO_EJE, g.generica, SUM(l.MONTO_NACI) AS certified
    FROM certificado_meta l LEFT JOIN gmap g ON g.codigo_siaf = l.ID_CLASIFI
    GROUP BY 1, 2
), acc AS (
    SELECT l.ANO_EJE, g.generica, SUM(l.MONTO_NACI) AS accrued
    FROM expediente_meta l LEFT JOIN gmap g ON g.codigo_siaf = l.ID_CLASIFI
    WHERE l.CICLO = 'G' AND l.FASE = 'D'
    GROUP BY 1, 2
)
SELECT COALESCE(c.ANO_EJE, a.ANO_EJE) AS ano_eje,
       CASE WHEN c.ANO_EJE IS NOT NULL THEN c.generica ELSE a.generica END AS generica,
       CAST(c.certified AS DECIMAL(29, 2)) AS certified,
       CAST(a.accrued AS DECIMAL(29, 2)) AS accrued,
       CASE WHEN c.certified IS NULL OR c.certified = 0 THEN NULL
            ELSE CAST(a.accrued AS DOUBLE) / CAST(c.certified AS DOUBLE) END AS rate
FROM cert c FULL OUTER JOIN acc a
  ON a.ANO_EJE = c.ANO_EJE AND a.generica IS NOT DISTINCT FROM c.generica
