-- Staging rows of certificado_fase: every four-digit year, mapped columns, null tokens as null.
SELECT
    CASE WHEN ANO_EJE IN ('', 'None', '\N') THEN NULL ELSE ANO_EJE END AS ano_eje,
    CASE WHEN SEC_EJEC IN ('', 'None', '\N') THEN NULL ELSE SEC_EJEC END AS sec_ejec,
    CASE WHEN CERTIFICAD IN ('', 'None', '\N') THEN NULL ELSE CERTIFICAD END AS certificado,
    CASE WHEN SECUENCIA IN ('', 'None', '\N') THEN NULL ELSE SECUENCIA END AS secuencia,
    CASE WHEN SECUENCIA_ IN ('', 'None', '\N') THEN NULL ELSE SECUENCIA_ END AS secuencia_padre,
    CASE WHEN FUENTE_FIN IN ('', 'None', '\N') THEN NULL ELSE FUENTE_FIN END AS fuente_financ,
    CASE WHEN ETAPA IN ('', 'None', '\N') THEN NULL ELSE ETAPA END AS etapa,
    CASE WHEN TIPO_ID IN ('', 'None', '\N') THEN NULL ELSE TIPO_ID END AS tipo_id,
    CASE WHEN RUC IN ('', 'None', '\N') THEN NULL ELSE RUC END AS ruc,
    CASE WHEN ES_COMPROM IN ('', 'None', '\N') THEN NULL ELSE ES_COMPROM END AS es_compromiso,
    CAST(MONTO AS DECIMAL(19, 2)) AS monto,
    CAST(MONTO_COMP AS DECIMAL(19, 2)) AS monto_comprometido,
    CAST(MONTO_NACI AS DECIMAL(19, 2)) AS monto_nacional,
    CASE WHEN GLOSA IN ('', 'None', '\N') THEN NULL ELSE GLOSA END AS glosa,
    CASE WHEN ESTADO_REG IN ('', 'None', '\N') THEN NULL ELSE ESTADO_REG END AS estado_registro,
    CASE WHEN COD_ERROR IN ('', 'None', '\N') THEN NULL ELSE COD_ERROR END AS cod_error,
    CASE WHEN COD_MENSA IN ('', 'None', '\N') THEN NULL ELSE COD_MENSA END AS cod_mensa,
    CASE WHEN ESTADO_ENV IN ('', 'None', '\N') THEN NULL ELSE ESTADO_ENV END AS estado_envio,
    CAST(SALDO_NACI AS DECIMAL(19, 2)) AS saldo_nacional,
    CASE WHEN IND_ANULAC IN ('', 'None', '\N') THEN NULL ELSE IND_ANULAC END AS ind_anulacion,
    CASE WHEN TIPO_FINAN IN ('', 'None', '\N') THEN NULL ELSE TIPO_FINAN END AS tipo_financiamiento,
    CASE WHEN TIPO_OPERA IN ('', 'None', '\N') THEN NULL ELSE TIPO_OPERA END AS tipo_operacion,
    CASE WHEN SEC_AREA IN ('', 'None', '\N') THEN NULL ELSE SEC_AREA END AS sec_area
FROM certificado_fase
WHERE regexp_full_match(ANO_EJE, '[0-9]{4}')
