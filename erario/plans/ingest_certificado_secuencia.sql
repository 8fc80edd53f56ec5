-- Staging rows of certificado_secuencia: every four-digit year, mapped columns, null tokens as null.
SELECT
    CASE WHEN ANO_EJE IN ('', 'None', '\N') THEN NULL ELSE ANO_EJE END AS ano_eje,
    CASE WHEN SEC_EJEC IN ('', 'None', '\N') THEN NULL ELSE SEC_EJEC END AS sec_ejec,
    CASE WHEN CERTIFICAD IN ('', 'None', '\N') THEN NULL ELSE CERTIFICAD END AS certificado,
    CASE WHEN SECUENCIA IN ('', 'None', '\N') THEN NULL ELSE SECUENCIA END AS secuencia,
    CASE WHEN CORRELATIV IN ('', 'None', '\N') THEN NULL ELSE CORRELATIV END AS correlativo,
    CASE WHEN COD_DOC IN ('', 'None', '\N') THEN NULL ELSE COD_DOC END AS cod_doc,
    CASE WHEN NUM_DOC IN ('', 'None', '\N') THEN NULL ELSE NUM_DOC END AS num_doc,
    CAST(FECHA_DOC AS DATE) AS fecha_doc,
    CASE WHEN ESTADO_REG IN ('', 'None', '\N') THEN NULL ELSE ESTADO_REG END AS estado_registro,
    CASE WHEN ESTADO_ENV IN ('', 'None', '\N') THEN NULL ELSE ESTADO_ENV END AS estado_envio,
    CASE WHEN IND_CERTIF IN ('', 'None', '\N') THEN NULL ELSE IND_CERTIF END AS ind_certificacion,
    CAST(NULL AS VARCHAR) AS estado_registro2,
    CAST(NULL AS VARCHAR) AS estado_envio2,
    CAST(MONTO AS DECIMAL(19, 2)) AS monto,
    CAST(MONTO_COMP AS DECIMAL(19, 2)) AS monto_comprometido,
    CAST(MONTO_NACI AS DECIMAL(19, 2)) AS monto_nacional,
    CASE WHEN MONEDA IN ('', 'None', '\N') THEN NULL ELSE MONEDA END AS moneda,
    CAST(TIPO_CAMBI AS DECIMAL(19, 6)) AS tipo_cambio,
    CASE WHEN COD_ERROR IN ('', 'None', '\N') THEN NULL ELSE COD_ERROR END AS cod_error,
    CASE WHEN COD_MENSA IN ('', 'None', '\N') THEN NULL ELSE COD_MENSA END AS cod_mensa,
    CASE WHEN TIPO_REGIS IN ('', 'None', '\N') THEN NULL ELSE TIPO_REGIS END AS tipo_registro,
    CAST(FECHA_BD_O AS DATE) AS fecha_bd_oracle,
    CASE WHEN ESTADO_CTB IN ('', 'None', '\N') THEN NULL ELSE ESTADO_CTB END AS estado_ctb,
    CAST(NULL AS VARCHAR) AS secuencia_solicitud,
    CAST(FECHA_CREA AS DATE) AS fecha_creacion_clt,
    CAST(FECHA_MODI AS DATE) AS fecha_modificacion_clt,
    CAST(NULL AS VARCHAR) AS flg_interfase
FROM certificado_secuencia
WHERE regexp_full_match(ANO_EJE, '[0-9]{4}')
