-- Active sources with abrev_fuente taken from siaf_codigo, null tokens as null.
SELECT id_fuente,
       CASE WHEN siaf_codigo IN ('', 'None', '\N') THEN NULL ELSE siaf_codigo END AS siaf_codigo,
       CASE WHEN desc_fuente IN ('', 'None', '\N') THEN NULL ELSE desc_fuente END AS desc_fuente,
       CASE WHEN esta_fuente IN ('', 'None', '\N') THEN NULL ELSE esta_fuente END AS esta_fuente,
       CASE WHEN siaf_codigo IN ('', 'None', '\N') THEN NULL ELSE siaf_codigo END AS abrev_fuente
FROM fuente WHERE esta_fuente = '1'
