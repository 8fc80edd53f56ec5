-- Staging rows of expediente_fase: every four-digit year, mapped columns, null tokens as null.
SELECT
    CASE WHEN ANO_EJE IN ('', 'None', '\N') THEN NULL ELSE ANO_EJE END AS ano_eje,
    CASE WHEN SEC_EJEC IN ('', 'None', '\N') THEN NULL ELSE SEC_EJEC END AS sec_ejec,
    CASE WHEN EXPEDIENTE IN ('', 'None', '\N') THEN NULL ELSE EXPEDIENTE END AS expediente,
    CASE WHEN CICLO IN ('', 'None', '\N') THEN NULL ELSE CICLO END AS ciclo,
    CASE WHEN FASE IN ('', 'None', '\N') THEN NULL ELSE FASE END AS fase,
    CASE WHEN SECUENCIA IN ('', 'None', '\N') THEN NULL ELSE SECUENCIA END AS secuencia,
    CASE WHEN SECUENCIA2 IN ('', 'None', '\N') THEN NULL ELSE SECUENCIA2 END AS secuencia_padre,
    CASE WHEN SECUENCIA_ IN ('', 'None', '\N') THEN NULL ELSE SECUENCIA_ END AS secuencia_anterior,
    CASE WHEN MES_CTB IN ('', 'None', '\N') THEN NULL ELSE MES_CTB END AS mes_ctb,
    CAST(MONTO_NACI AS DECIMAL(19, 2)) AS monto_nacional,
    CAST(MONTO_SALD AS DECIMAL(19, 2)) AS monto_saldo,
    CASE WHEN ORIGEN IN ('', 'None', '\N') THEN NULL ELSE ORIGEN END AS origen,
    CASE WHEN FUENTE_FIN IN ('', 'None', '\N') THEN NULL ELSE FUENTE_FIN END AS fuente_financ,
    CAST(MEJOR_FECH AS DATE) AS mejor_fecha,
    CASE WHEN TIPO_ID IN ('', 'None', '\N') THEN NULL ELSE TIPO_ID END AS tipo_id,
    CASE WHEN RUC IN ('', 'None', '\N') THEN NULL ELSE RUC END AS ruc,
    CASE WHEN TIPO_PAGO IN ('', 'None', '\N') THEN NULL ELSE TIPO_PAGO END AS tipo_pago,
    CASE WHEN TIPO_RECUR IN ('', 'None', '\N') THEN NULL ELSE TIPO_RECUR END AS tipo_recurso,
    CASE WHEN TIPO_COMPR IN ('', 'None', '\N') THEN NULL ELSE TIPO_COMPR END AS tipo_compromiso,
    CASE WHEN ORGANISMO IN ('', 'None', '\N') THEN NULL ELSE ORGANISMO END AS organismo,
    CASE WHEN PROYECTO IN ('', 'None', '\N') THEN NULL ELSE PROYECTO END AS proyecto,
    CASE WHEN ESTADO IN ('', 'None', '\N') THEN NULL ELSE ESTADO END AS estado,
    CAST(NULL AS VARCHAR) AS estado_envio,
    CASE WHEN ARCHIVO IN ('', 'None', '\N') THEN NULL ELSE ARCHIVO END AS archivo,
    CASE WHEN TIPO_GIRO IN ('', 'None', '\N') THEN NULL ELSE TIPO_GIRO END AS tipo_giro,
    CASE WHEN TIPO_FINAN IN ('', 'None', '\N') THEN NULL ELSE TIPO_FINAN END AS tipo_financiamiento,
    CASE WHEN COD_DOC_RE IN ('', 'None', '\N') THEN NULL ELSE COD_DOC_RE END AS cod_doc_ref,
    CAST(FECHA_DOC_ AS DATE) AS fecha_doc_ref,
    CASE WHEN NUM_DOC_RE IN ('', 'None', '\N') THEN NULL ELSE NUM_DOC_RE END AS num_doc_ref,
    CASE WHEN CERTIFICAD IN ('', 'None', '\N') THEN NULL ELSE CERTIFICAD END AS certificado,
    CASE WHEN CERTIFICA2 IN ('', 'None', '\N') THEN NULL ELSE CERTIFICA2 END AS certificado_secuencia,
    CASE WHEN SEC_EJEC_R IN ('', 'None', '\N') THEN NULL ELSE SEC_EJEC_R END AS sec_ejec_ruc
FROM expediente_fase
WHERE regexp_full_match(ANO_EJE, '[0-9]{4}')
