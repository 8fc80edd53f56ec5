-- Approved certificates and the areas of their requesting memos, over staged
-- certificate headers (approved, type 2, four-digit year).
WITH headers AS (
    SELECT DISTINCT ANO_EJE AS ano_eje, CERTIFICAD AS certificado
    FROM certificado
    WHERE regexp_full_match(ANO_EJE, '[0-9]{4}') AND ESTADO_REG = 'A' AND TIPO_CERTI = '2'
)
SELECT DISTINCT v.siaf_certificado, h.ano_eje, a.cod_siaf_area
FROM vw_certificacion v
JOIN headers h ON CAST(v.id_anio AS VARCHAR) = h.ano_eje AND v.siaf_certificado = h.certificado
JOIN area a ON a.id_area = v.id_area
WHERE v.esta_cert = 'A' AND v.tipo_cert = 'DP'
