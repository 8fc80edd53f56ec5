-- Staging rows of expediente: every four-digit year, mapped columns, null tokens as null.
SELECT
    CASE WHEN ANO_EJE IN ('', 'None', '\N') THEN NULL ELSE ANO_EJE END AS ano_eje,
    CASE WHEN SEC_EJEC IN ('', 'None', '\N') THEN NULL ELSE SEC_EJEC END AS sec_ejec,
    CASE WHEN EXPEDIENTE IN ('', 'None', '\N') THEN NULL ELSE EXPEDIENTE END AS expediente,
    CASE WHEN MES_EJE IN ('', 'None', '\N') THEN NULL ELSE MES_EJE END AS mes_eje,
    CASE WHEN COD_DOC IN ('', 'None', '\N') THEN NULL ELSE COD_DOC END AS cod_doc,
    CASE WHEN NUM_DOC IN ('', 'None', '\N') THEN NULL ELSE NUM_DOC END AS num_doc,
    CAST(FECHA_DOC AS DATE) AS fecha_doc,
    CAST(FECHA_ING AS DATE) AS fecha_ing,
    CASE WHEN USUARIO_IN IN ('', 'None', '\N') THEN NULL ELSE USUARIO_IN END AS usuario_ing,
    CAST(FECHA_MOD AS DATE) AS fecha_mod,
    CASE WHEN USUARIO_MO IN ('', 'None', '\N') THEN NULL ELSE USUARIO_MO END AS usuario_mod,
    CASE WHEN TIPO_OPERA IN ('', 'None', '\N') THEN NULL ELSE TIPO_OPERA END AS tipo_operacion,
    CASE WHEN SEC_EJEC2 IN ('', 'None', '\N') THEN NULL ELSE SEC_EJEC2 END AS sec_ejec2,
    CASE WHEN MODALIDAD_ IN ('', 'None', '\N') THEN NULL ELSE MODALIDAD_ END AS modalidad_compra,
    CASE WHEN CLASE_MENO IN ('', 'None', '\N') THEN NULL ELSE CLASE_MENO END AS clase_menor_cuantia,
    CASE WHEN SEC_AREA IN ('', 'None', '\N') THEN NULL ELSE SEC_AREA END AS sec_area,
    CASE WHEN FLAG_ENCAR IN ('', 'None', '\N') THEN NULL ELSE FLAG_ENCAR END AS flag_encargo,
    CASE WHEN EXPEDIENT2 IN ('', 'None', '\N') THEN NULL ELSE EXPEDIENT2 END AS expediente_encargante,
    CASE WHEN COD_MENSA IN ('', 'None', '\N') THEN NULL ELSE COD_MENSA END AS cod_mensa,
    CASE WHEN ESTADO IN ('', 'None', '\N') THEN NULL ELSE ESTADO END AS estado,
    CASE WHEN ESTADO_ENV IN ('', 'None', '\N') THEN NULL ELSE ESTADO_ENV END AS estado_envio,
    CASE WHEN ARCHIVO IN ('', 'None', '\N') THEN NULL ELSE ARCHIVO END AS archivo,
    CASE WHEN TIPO_PROCE IN ('', 'None', '\N') THEN NULL ELSE TIPO_PROCE END AS tipo_proceso,
    CASE WHEN ID_PROCESO IN ('', 'None', '\N') THEN NULL ELSE ID_PROCESO END AS id_proceso,
    CASE WHEN ID_CONTRAT IN ('', 'None', '\N') THEN NULL ELSE ID_CONTRAT END AS id_contrato,
    CASE WHEN SEC_EJEC_C IN ('', 'None', '\N') THEN NULL ELSE SEC_EJEC_C END AS sec_ejec_contrato,
    CASE WHEN FASE_CONTR IN ('', 'None', '\N') THEN NULL ELSE FASE_CONTR END AS fase_contractual,
    CASE WHEN PROCEDENCI IN ('', 'None', '\N') THEN NULL ELSE PROCEDENCI END AS procedencia,
    CASE WHEN EXPEDIENT3 IN ('', 'None', '\N') THEN NULL ELSE EXPEDIENT3 END AS expediente_financiamiento
FROM expediente
WHERE regexp_full_match(ANO_EJE, '[0-9]{4}')
