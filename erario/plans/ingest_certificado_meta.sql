-- Staging rows of certificado_meta: every four-digit year, mapped columns, null tokens as null.
SELECT
    CASE WHEN ANO_EJE IN ('', 'None', '\N') THEN NULL ELSE ANO_EJE END AS ano_eje,
    CASE WHEN SEC_EJEC IN ('', 'None', '\N') THEN NULL ELSE SEC_EJEC END AS sec_ejec,
    CASE WHEN CERTIFICAD IN ('', 'None', '\N') THEN NULL ELSE CERTIFICAD END AS certificado,
    CASE WHEN SECUENCIA IN ('', 'None', '\N') THEN NULL ELSE SECUENCIA END AS secuencia,
    CASE WHEN CORRELATIV IN ('', 'None', '\N') THEN NULL ELSE CORRELATIV END AS correlativo,
    CASE WHEN ID_CLASIFI IN ('', 'None', '\N') THEN NULL ELSE ID_CLASIFI END AS id_clasificador,
    CASE WHEN SEC_FUNC IN ('', 'None', '\N') THEN NULL ELSE SEC_FUNC END AS sec_func,
    CAST(MONTO AS DECIMAL(19, 2)) AS monto,
    CAST(MONTO_COMP AS DECIMAL(19, 2)) AS monto_comprometido,
    CAST(MONTO_NACI AS DECIMAL(19, 2)) AS monto_nacional,
    CASE WHEN ESTADO_REG IN ('', 'None', '\N') THEN NULL ELSE ESTADO_REG END AS estado_registro,
    CASE WHEN COD_ERROR IN ('', 'None', '\N') THEN NULL ELSE COD_ERROR END AS cod_error,
    CASE WHEN COD_MENSA IN ('', 'None', '\N') THEN NULL ELSE COD_MENSA END AS cod_mensa,
    CASE WHEN ESTADO_ENV IN ('', 'None', '\N') THEN NULL ELSE ESTADO_ENV END AS estado_envio,
    CAST(MONTO_NAC2 AS DECIMAL(19, 2)) AS monto_nacional_ajuste,
    CAST(NULL AS VARCHAR) AS sys_cod_clasif,
    CAST(NULL AS VARCHAR) AS sys_id_clasificador
FROM certificado_meta
WHERE regexp_full_match(ANO_EJE, '[0-9]{4}')
