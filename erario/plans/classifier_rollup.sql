-- Accrued line amounts per catalog code, including all codes below it.
WITH codes AS (
    SELECT DISTINCT cod_clasif FROM clasificador WHERE cod_clasif IS NOT NULL
), own AS (
    SELECT DISTINCT codigo_siaf, cod_clasif FROM clasificador
    WHERE codigo_siaf IS NOT NULL AND cod_clasif IS NOT NULL
), anc AS (
    SELECT DISTINCT o.codigo_siaf, c.cod_clasif AS ancestor
    FROM own o JOIN codes c ON starts_with(o.cod_clasif, c.cod_clasif)
)
SELECT a.ancestor AS cod_clasif, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(l.MONTO_NACI) AS DECIMAL(29, 2)) AS monto
FROM expediente_meta l JOIN anc a ON a.codigo_siaf = l.ID_CLASIFI
WHERE l.CICLO = 'G' AND l.FASE = 'D'
GROUP BY 1
