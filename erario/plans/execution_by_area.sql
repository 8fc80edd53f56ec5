-- Certified and accrued amounts per fiscal year and requesting area, with the execution rate.
WITH certified AS (
    SELECT anio AS ano_eje, cod_siaf_area AS area, SUM(monto) AS certified
    FROM (
WITH headers AS (
    SELECT DISTINCT ANO_EJE AS ano_eje, CERTIFICAD AS certificado
    FROM certificado
    WHERE regexp_full_match(ANO_EJE, '[0-9]{4}') AND ESTADO_REG = 'A' AND TIPO_CERTI = '2'
), cert_area AS (
    SELECT DISTINCT v.siaf_certificado, h.ano_eje, a.cod_siaf_area
    FROM vw_certificacion v
    JOIN headers h ON CAST(v.id_anio AS VARCHAR) = h.ano_eje AND v.siaf_certificado = h.certificado
    JOIN area a ON a.id_area = v.id_area
    WHERE v.esta_cert = 'A' AND v.tipo_cert = 'DP'
), sums AS (
    SELECT ANO_EJE AS ano_eje, SEC_EJEC AS sec_ejec, CERTIFICAD AS certificado,
           SUM(MONTO_NACI) AS monto
    FROM certificado_secuencia
    WHERE regexp_full_match(ANO_EJE, '[0-9]{4}') AND COD_DOC IN ('086', '000')
    GROUP BY 1, 2, 3
)
SELECT s.ano_eje AS anio, s.certificado AS num_certificado,
       COALESCE(c.cod_siaf_area, '0000') AS cod_siaf_area,
       CAST(s.monto AS DECIMAL(29, 2)) AS monto
FROM sums s
LEFT JOIN cert_area c ON c.siaf_certificado = s.certificado AND c.ano_eje = s.ano_eje
    ) fact
    GROUP BY 1, 2
), spent AS (
    SELECT ano_eje, area_siaf AS area, SUM(monto_nacional) AS accrued
    FROM (
WITH s AS (
    SELECT ANO_EJE AS ano_eje, SEC_EJEC AS sec_ejec, EXPEDIENTE AS expediente, CICLO AS ciclo,
           FASE AS fase, SECUENCIA AS secuencia, CORRELATIV AS correlativo,
           CASE WHEN COD_DOC IN ('', 'None', '\N') THEN NULL ELSE COD_DOC END AS cod_doc,
           CASE WHEN NUM_DOC IN ('', 'None', '\N') THEN NULL ELSE NUM_DOC END AS num_doc,
           FECHA_AUTO AS fecha_autorizacion, FECHA_MOD AS fecha_mod
    FROM expediente_secuencia
    WHERE regexp_full_match(ANO_EJE, '[0-9]{4}') AND CICLO = 'G' AND FASE = 'D'
), h AS (
    SELECT DISTINCT ANO_EJE AS ano_eje, EXPEDIENTE AS expediente,
           CASE WHEN SEC_AREA IN ('', 'None', '\N') THEN NULL ELSE SEC_AREA END AS sec_area
    FROM expediente
    WHERE regexp_full_match(ANO_EJE, '[0-9]{4}')
), moves AS (
    SELECT DISTINCT s.ano_eje, s.sec_ejec, s.expediente, s.ciclo, s.fase, s.secuencia,
           s.correlativo, s.cod_doc, s.num_doc, s.fecha_autorizacion,
           COALESCE(h.sec_area, '0000') AS area_siaf
    FROM s LEFT JOIN h ON h.ano_eje = s.ano_eje AND h.expediente = s.expediente
    WHERE COALESCE(year(s.fecha_mod), CAST(s.ano_eje AS INTEGER)) = CAST(s.ano_eje AS INTEGER)
), f AS (
    SELECT ANO_EJE AS ano_eje, EXPEDIENTE AS expediente, SECUENCIA AS secuencia,
           CASE WHEN CERTIFICAD IN ('', 'None', '\N') THEN NULL ELSE CERTIFICAD END AS certificado,
           CASE WHEN CERTIFICA2 IN ('', 'None', '\N') THEN NULL ELSE CERTIFICA2 END AS certificado_secuencia,
           CASE WHEN FUENTE_FIN IN ('', 'None', '\N') THEN NULL ELSE FUENTE_FIN END AS fuente_financ
    FROM expediente_fase
    WHERE regexp_full_match(ANO_EJE, '[0-9]{4}')
), m AS (
    SELECT ANO_EJE AS ano_eje, EXPEDIENTE AS expediente, SECUENCIA AS secuencia,
           CORRELATIV AS correlativo, MONTO_NACI AS monto_nacional,
           CASE WHEN ESTADO_ENV IN ('', 'None', '\N') THEN NULL ELSE ESTADO_ENV END AS estado_envio,
           CASE WHEN ID_CLASIFI IN ('', 'None', '\N') THEN NULL ELSE ID_CLASIFI END AS id_clasificador
    FROM expediente_meta
    WHERE regexp_full_match(ANO_EJE, '[0-9]{4}') AND CICLO = 'G' AND FASE = 'D'
), codes AS (
    SELECT DISTINCT cod_clasif, codigo_siaf FROM clasificador
)
SELECT mv.ano_eje, mv.sec_ejec, mv.area_siaf, mv.expediente, mv.fase, mv.secuencia,
       mv.correlativo, mv.ciclo, f.certificado, f.certificado_secuencia, mv.fecha_autorizacion,
       f.fuente_financ AS fuente_siaf, c.cod_clasif AS clasificador,
       substring(c.cod_clasif, 1, 2) AS generica, m.monto_nacional, mv.cod_doc, mv.num_doc,
       m.estado_envio, m.id_clasificador AS siaf_id_clasificador
FROM moves mv
JOIN f ON f.ano_eje = mv.ano_eje AND f.expediente = mv.expediente AND f.secuencia = mv.secuencia
      AND f.fuente_financ <> '88' AND f.certificado IS NOT NULL
JOIN m ON m.ano_eje = mv.ano_eje AND m.expediente = mv.expediente
      AND m.secuencia = mv.secuencia AND m.correlativo = mv.correlativo
LEFT JOIN codes c ON c.codigo_siaf = m.id_clasificador
    ) lines
    GROUP BY 1, 2
)
SELECT ano_eje, area, CAST(certified AS DECIMAL(29, 2)) AS certified,
       CAST(accrued AS DECIMAL(29, 2)) AS accrued,
       CASE WHEN certified IS NULL OR certified = 0 THEN NULL
            ELSE CAST(accrued AS DOUBLE) / CAST(certified AS DOUBLE) END AS rate
FROM certified FULL OUTER JOIN spent USING (ano_eje, area)
