-- Reads the marts hechos_pim, dm_certificado and dm_expediente.
WITH facts AS (
    SELECT CAST(id_periodo_pla AS VARCHAR) AS ano_eje, cod_siaf_area AS area, fuente_siaf AS fuente,
           substring(cod_clasif, 1, 2) AS generica, monto_pim AS pim, NULL::DECIMAL(19, 2) AS certified,
           NULL::DECIMAL(19, 2) AS accrued
    FROM hechos_pim LEFT JOIN clasificador ON id_clasificador = id_generica
    UNION ALL
    SELECT ano_eje, cod_siaf_area, siaf_id_fuente, generica, NULL, monto_clasificador, NULL FROM dm_certificado
    UNION ALL
    SELECT ano_eje, area_siaf, fuente_siaf, generica, NULL, NULL, monto_nacional FROM dm_expediente
),
trimmed AS (SELECT * REPLACE (coalesce(area, '0000') AS area, trim(fuente, ' ') AS fuente) FROM facts)
SELECT ano_eje, CAST(7 - grouping(area, fuente, generica) AS INTEGER) AS level, area, fuente, generica,
       CAST(SUM(pim) AS DECIMAL(29, 2)) AS pim, CAST(SUM(certified) AS DECIMAL(29, 2)) AS certified,
       CAST(SUM(accrued) AS DECIMAL(29, 2)) AS accrued
FROM trimmed GROUP BY ano_eje, CUBE (area, fuente, generica)
