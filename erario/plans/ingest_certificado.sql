-- Staging rows of certificado: every four-digit year, mapped columns, null tokens as null.
SELECT
    CASE WHEN ANO_EJE IN ('', 'None', '\N') THEN NULL ELSE ANO_EJE END AS ano_eje,
    CASE WHEN CERTIFICAD IN ('', 'None', '\N') THEN NULL ELSE CERTIFICAD END AS certificado,
    CASE WHEN SEC_EJEC IN ('', 'None', '\N') THEN NULL ELSE SEC_EJEC END AS sec_ejec,
    CASE WHEN TIPO_CERTI IN ('', 'None', '\N') THEN NULL ELSE TIPO_CERTI END AS tipo_certificado,
    CASE WHEN ESTADO_REG IN ('', 'None', '\N') THEN NULL ELSE ESTADO_REG END AS estado_registro,
    CASE WHEN COD_ERROR IN ('', 'None', '\N') THEN NULL ELSE COD_ERROR END AS cod_error,
    CASE WHEN COD_MENSA IN ('', 'None', '\N') THEN NULL ELSE COD_MENSA END AS cod_mensa,
    CASE WHEN ESTADO_ENV IN ('', 'None', '\N') THEN NULL ELSE ESTADO_ENV END AS estado_envio
FROM certificado
WHERE regexp_full_match(ANO_EJE, '[0-9]{4}') AND ESTADO_REG IN ('A') AND TIPO_CERTI IN ('2')
