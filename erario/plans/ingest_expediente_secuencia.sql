-- Staging rows of expediente_secuencia: every four-digit year, mapped columns, null tokens as null.
SELECT
    CASE WHEN ANO_EJE IN ('', 'None', '\N') THEN NULL ELSE ANO_EJE END AS ano_eje,
    CASE WHEN SEC_EJEC IN ('', 'None', '\N') THEN NULL ELSE SEC_EJEC END AS sec_ejec,
    CASE WHEN EXPEDIENTE IN ('', 'None', '\N') THEN NULL ELSE EXPEDIENTE END AS expediente,
    CASE WHEN CICLO IN ('', 'None', '\N') THEN NULL ELSE CICLO END AS ciclo,
    CASE WHEN FASE IN ('', 'None', '\N') THEN NULL ELSE FASE END AS fase,
    CASE WHEN SECUENCIA IN ('', 'None', '\N') THEN NULL ELSE SECUENCIA END AS secuencia,
    CASE WHEN CORRELATIV IN ('', 'None', '\N') THEN NULL ELSE CORRELATIV END AS correlativo,
    CASE WHEN COD_DOC IN ('', 'None', '\N') THEN NULL ELSE COD_DOC END AS cod_doc,
    CASE WHEN NUM_DOC IN ('', 'None', '\N') THEN NULL ELSE NUM_DOC END AS num_doc,
    CAST(FECHA_DOC AS DATE) AS fecha_doc,
    CASE WHEN MONEDA IN ('', 'None', '\N') THEN NULL ELSE MONEDA END AS moneda,
    CAST(TIPO_CAMBI AS DECIMAL(19, 6)) AS tipo_cambio,
    CAST(MONTO AS DECIMAL(19, 2)) AS monto,
    CAST(MONTO_SALD AS DECIMAL(19, 2)) AS monto_saldo,
    CAST(MONTO_NACI AS DECIMAL(19, 2)) AS monto_nacional,
    CAST(MONTO_EXTR AS DECIMAL(19, 2)) AS monto_extranjero,
    CAST(FECHA_ING AS DATE) AS fecha_ing,
    CASE WHEN USUARIO_IN IN ('', 'None', '\N') THEN NULL ELSE USUARIO_IN END AS usuario_ing,
    CAST(FECHA_MOD AS DATE) AS fecha_mod,
    CASE WHEN USUARIO_MO IN ('', 'None', '\N') THEN NULL ELSE USUARIO_MO END AS usuario_mod,
    CASE WHEN NUM_RECORD IN ('', 'None', '\N') THEN NULL ELSE NUM_RECORD END AS num_record,
    CASE WHEN SERIE_DOC IN ('', 'None', '\N') THEN NULL ELSE SERIE_DOC END AS serie_doc,
    CAST(NULL AS VARCHAR) AS ano_proceso,
    CAST(NULL AS VARCHAR) AS mes_proceso,
    CAST(NULL AS VARCHAR) AS dia_proceso,
    CASE WHEN GRUPO IN ('', 'None', '\N') THEN NULL ELSE GRUPO END AS grupo,
    CASE WHEN EDICION IN ('', 'None', '\N') THEN NULL ELSE EDICION END AS edicion,
    CASE WHEN ANO_CTA_CT IN ('', 'None', '\N') THEN NULL ELSE ANO_CTA_CT END AS ano_cta_cte,
    CASE WHEN BANCO IN ('', 'None', '\N') THEN NULL ELSE BANCO END AS banco,
    CASE WHEN CTA_CTE IN ('', 'None', '\N') THEN NULL ELSE CTA_CTE END AS cta_cte,
    CAST(FECHA_AUTO AS DATE) AS fecha_autorizacion,
    CASE WHEN COD_MENSA IN ('', 'None', '\N') THEN NULL ELSE COD_MENSA END AS cod_mensa,
    CASE WHEN ESTADO_CTB IN ('', 'None', '\N') THEN NULL ELSE ESTADO_CTB END AS estado_ctb,
    CASE WHEN ESTADO_CT2 IN ('', 'None', '\N') THEN NULL ELSE ESTADO_CT2 END AS estado_ctb_anterior,
    CASE WHEN ESTADO IN ('', 'None', '\N') THEN NULL ELSE ESTADO END AS estado,
    CASE WHEN ESTADO_ANT IN ('', 'None', '\N') THEN NULL ELSE ESTADO_ANT END AS estado_anterior,
    CAST(NULL AS VARCHAR) AS estado_envio,
    CASE WHEN ARCHIVO IN ('', 'None', '\N') THEN NULL ELSE ARCHIVO END AS archivo,
    CASE WHEN REG_MULTIP IN ('', 'None', '\N') THEN NULL ELSE REG_MULTIP END AS reg_multiple,
    CASE WHEN CTA_BCO_EJ IN ('', 'None', '\N') THEN NULL ELSE CTA_BCO_EJ END AS cta_bco_ejec,
    CASE WHEN FLG_INTERF IN ('', 'None', '\N') THEN NULL ELSE FLG_INTERF END AS flg_interfase,
    CASE WHEN IND_CONTAB IN ('', 'None', '\N') THEN NULL ELSE IND_CONTAB END AS ind_contabiliza,
    CAST(TIPO_CAMB2 AS DECIMAL(19, 6)) AS tipo_cambio_ps,
    CAST(NULL AS VARCHAR) AS sec_proceso,
    CASE WHEN COD_DOC_B IN ('', 'None', '\N') THEN NULL ELSE COD_DOC_B END AS cod_doc_b,
    CAST(FECHA_DOC_ AS DATE) AS fecha_doc_b,
    CASE WHEN NUM_DOC_B IN ('', 'None', '\N') THEN NULL ELSE NUM_DOC_B END AS num_doc_b,
    CAST(FECHA_BD_O AS DATE) AS fecha_bd_oracle,
    CASE WHEN MES_AFECTA IN ('', 'None', '\N') THEN NULL ELSE MES_AFECTA END AS mes_afectacion_calendario,
    CASE WHEN SECUENCIA_ IN ('', 'None', '\N') THEN NULL ELSE SECUENCIA_ END AS secuencia_solicitud,
    CAST(FECHA_CREA AS DATE) AS fecha_creacion_clt,
    CAST(FECHA_MODI AS DATE) AS fecha_modificacion_clt,
    CASE WHEN USUARIO_CR IN ('', 'None', '\N') THEN NULL ELSE USUARIO_CR END AS usuario_creacion_clt,
    CASE WHEN USUARIO_M2 IN ('', 'None', '\N') THEN NULL ELSE USUARIO_M2 END AS usuario_modificacion_clt,
    CAST(FECHA_AUT2 AS DATE) AS fecha_autorizacion_giro,
    CASE WHEN VERIFICA_1 IN ('', 'None', '\N') THEN NULL ELSE VERIFICA_1 END AS verifica_1
FROM expediente_secuencia
WHERE regexp_full_match(ANO_EJE, '[0-9]{4}')
